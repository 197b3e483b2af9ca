"""Helpers for building small test tables. All symbols, companies, prices and messages in the tests are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlelake.sources.export import SCHEMAS

Record = dict[str, Any]


def parse_datetime(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def parse_utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def weekdays(start_date: str, end_date: str) -> list[date]:
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    days = (start + timedelta(offset) for offset in range((end - start).days + 1))
    return [day for day in days if day.weekday() < 5]


def make_price_fields(close: float | None = 10.0, **overrides: Any) -> Record:
    return {
        "open": close,
        "high": close,
        "low": close,
        "close": close,
        "volume": 100,
    } | overrides


def make_lineage_fields(
    load_date: str,
    load_time: str = "08:30:00",
    source: str = "FEEDA",
    suffix: str = "00000000",
) -> Record:
    batch_id = (
        f"{load_date.replace('-', '')}T{load_time[:8].replace(':', '')}Z-{suffix}"
    )
    return {
        "_ingested_at": f"{load_date}T{load_time}+00:00",
        "_source": source,
        "_batch_id": batch_id,
        "ingest_date": load_date,
    }


def make_bar(
    symbol: str,
    time: str | None,
    load_date: str = "2025-06-10",
    close: float | None = 10.0,
    **overrides: Any,
) -> Record:
    """Build a Bronze OHLCV record."""
    return {
        "symbol": symbol,
        "_symbol": symbol,
        "time": parse_datetime(time),
        **make_price_fields(close),
        **make_lineage_fields(load_date),
        **overrides,
    }


def make_listing_row(
    symbol: str | None,
    company_name: str | None,
    load_date: str = "2025-06-10",
    **overrides: Any,
) -> Record:
    """Build a Bronze listing record."""
    return {
        "symbol": symbol,
        "organ_name": company_name,
        **make_lineage_fields(load_date),
        **overrides,
    }


def make_feed_row(
    symbol: str, time: str | None, close: float | None = 10.0, **overrides: Any
) -> Record:
    """Build a provider feed record."""
    return {
        "symbol": symbol,
        "bar_interval": "1D",
        "time": parse_datetime(time),
        **make_price_fields(close),
        "match_count": 7,
        **overrides,
    }


def make_run(
    run_id: int, symbols: str, start_time: str = "2025-06-30T09:00", **overrides: Any
) -> Record:
    """Build a record for a queued ingestion run."""
    defaults = {
        "start_date": date(2025, 6, 25),
        "end_date": date(2025, 6, 30),
        "bar_interval": "1D",
        "source": "FEEDA",
    }
    return (
        {
            "run_id": run_id,
            "symbols": symbols,
            "started_at": parse_utc_datetime(start_time),
            "force_reload": False,
        }
        | defaults
        | overrides
    )


def make_fault(
    run_id: int, symbol: str, is_quota: bool = False, message: str = "refused"
) -> Record:
    return {
        "run_id": run_id,
        "symbol": symbol,
        "is_quota": is_quota,
        "message": message,
    }


def manifest(
    name: str,
    items: list[Record] | None,
    created_at: str | None = None,
    **overrides: Any,
) -> Record:
    """Build a manifest file record, omitting top-level JSON fields that are ``None``."""
    params = {
        "start": "2024-01-01",
        "end": "2025-06-30",
        "interval": "1D",
        "source": "FEEDA",
        "sleep_seconds": 3,
    }
    body = {
        "dataset": "ohlcv",
        "batch_id": name,
        "created_at": created_at,
        "params": params,
        "items": items,
    } | overrides
    json_text = json.dumps(
        {key: value for key, value in body.items() if value is not None},
        indent=2,
        ensure_ascii=False,
    )
    return {"file_path": f"_manifests/ohlcv/{name}.json", "json_text": json_text}


def table(spark: SparkSession, name: str, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame from records using the schema of the named export table."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[name], records), SCHEMAS[name])


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, (dict(zip(schema.names, row)) for row in rows)), schema
    )


def write_export(folder: Path, **tables: list[Record]) -> str:
    """Write a Parquet export, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def get_data_file_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of each Parquet data file under a folder, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*.parquet")
    }


def _to_arrow_table(schema: StructType, records: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))
