"""Schemas for the lake's two datasets (price bars and the company listing) and for job input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

# ``time`` is timezone-naive exchange time. Lineage timestamps are UTC strings that sort chronologically.
BAR_TYPES = {
    "time": TimestampNTZType(),
    **dict.fromkeys(PRICES, DoubleType()),
    "volume": LongType(),
}
LISTING_TYPES = {"symbol": StringType(), "organ_name": StringType()}
LINEAGE_TYPES = {
    "_ingested_at": StringType(),
    "_source": StringType(),
    "_batch_id": StringType(),
}


@dataclass(frozen=True, eq=False)
class Dataset:
    """A dataset's schemas, key and partitioning, shared by writers, readers and Silver builds."""

    name: str
    raw_schema: StructType
    bronze_schema: StructType
    bronze_partition_by: tuple[str, ...]
    key: tuple[str, ...]
    values: tuple[str, ...]
    silver_partition_by: tuple[str, ...]

    @property
    def precedence(self) -> tuple[str, ...]:
        """Ordering columns for deduplicating Bronze rows by key: the latest load wins, and value columns break ties."""
        return ("_ingested_at", "_batch_id", *self.values)

    @property
    def silver_columns(self) -> tuple[str, ...]:
        """Columns exposed by the Silver table."""
        return (*self.key, *self.values, "source", "ingested_at")


OHLCV = Dataset(
    name="ohlcv",
    raw_schema=build_schema(**BAR_TYPES),
    bronze_schema=build_schema(
        **BAR_TYPES,
        **LINEAGE_TYPES,
        _symbol=StringType(),
        ingest_date=StringType(),
        symbol=StringType()
    ),
    bronze_partition_by=("ingest_date", "symbol"),
    key=("symbol", "time"),
    values=BAR_VALUES,
    silver_partition_by=("symbol",),
)

SYMBOLS = Dataset(
    name="symbols",
    raw_schema=build_schema(**LISTING_TYPES),
    bronze_schema=build_schema(
        **LISTING_TYPES, **LINEAGE_TYPES, ingest_date=StringType()
    ),
    bronze_partition_by=("ingest_date",),
    key=("symbol",),
    values=("organ_name",),
    silver_partition_by=(),
)

DATASETS = {dataset.name: dataset for dataset in (OHLCV, SYMBOLS)}

# A queued load. ``symbols`` is the raw comma-separated input, and the date range is inclusive.
RUN_SCHEMA = build_schema(
    run_id=LongType(),
    started_at=TimestampType(),
    symbols=StringType(),
    start_date=DateType(),
    end_date=DateType(),
    bar_interval=StringType(),
    symbol_limit=IntegerType(),
    force_reload=BooleanType(),
    source=StringType(),
    sleep_seconds=DoubleType(),
)

# A request rejected by the provider.
FAILURE_SCHEMA = build_schema(
    run_id=LongType(), symbol=StringType(), is_quota=BooleanType(), message=StringType()
)

MANIFEST_FILE_SCHEMA = build_schema(file_path=StringType(), json_text=StringType())

# A single trade. Replayed trades are exact duplicates.
TRADE_SCHEMA = build_schema(
    trade_id=LongType(),
    symbol=StringType(),
    time=TimestampNTZType(),
    price=DoubleType(),
    volume=LongType(),
    received_at=TimestampType(),
)
