"""Read an export: a folder of flat ``NAME.parquet`` tables holding a lake, its provider's feed and its queued work.

The functions in each package's ``queries`` module take such a folder and treat it as read-only. Those that run a
job with side effects use their own temporary lake.
"""

import logging
import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType

from candlelake import datasets
from candlelake.datasets import BAR_TYPES, LISTING_TYPES, OHLCV, SYMBOLS, build_schema
from candlelake.lake import Lake
from candlelake.session import new_scratch_folder

log = logging.getLogger(__name__)

# Query defaults: the export date, the first ingest date of the export's last full week,
# and the name of the feed's provider.
RUN_DATE = date(2025, 6, 30)
LAST_WEEK_START = "2025-06-23"
SOURCE = "FEEDA"

SCHEMAS = {
    "bronze_ohlcv": OHLCV.bronze_schema,
    "bronze_symbols": SYMBOLS.bronze_schema,
    "legacy_ohlcv": build_schema(
        time_ns=LongType(),
        **{
            field.name: field.dataType
            for field in OHLCV.bronze_schema
            if field.name != "time"
        },
    ),
    "manifest_files": datasets.MANIFEST_FILE_SCHEMA,
    "feed_bars": build_schema(
        symbol=StringType(),
        bar_interval=StringType(),
        **BAR_TYPES,
        match_count=LongType(),
    ),
    "feed_listing": build_schema(**LISTING_TYPES, board=StringType()),
    "feed_faults": datasets.FAILURE_SCHEMA,
    "ingest_runs": datasets.RUN_SCHEMA,
    "basket_members": build_schema(
        basket=StringType(), pos=IntegerType(), symbol=StringType()
    ),
    "trade_ticks": datasets.TRADE_SCHEMA,
    "metric_requests": build_schema(request_id=LongType(), json_text=StringType()),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def working_lake(spark: SparkSession, archive: str | None = None) -> Lake:
    """Create a lake that is deleted when the application exits, optionally with an export as its Bronze archive.

    In a shared catalog, the lake gets unique namespaces to avoid name collisions with other applications.
    """
    lake_id = secrets.token_hex(8)
    suffix = (
        ""
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        else f"_{lake_id}"
    )
    lake = Lake(
        new_scratch_folder(spark), f"bronze{suffix}", f"silver{suffix}", archive
    )
    log.info("Working in %s", lake)
    return lake
