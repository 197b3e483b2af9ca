"""Lineage column expressions that link a Bronze row to its ingestion batch."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    format_string,
    hour,
    lit,
    minute,
    pmod,
    replace,
    second,
    shiftright,
    unix_micros,
    xxhash64,
)

from candlelake.functions.times import format_date, to_utc_ntz


def ingest_date(timestamp: Column) -> Column:
    """Format a load timestamp as a UTC date, such as ``2025-06-30``."""
    return format_date(to_utc_ntz(timestamp))


def ingested_at(timestamp: Column) -> Column:
    """An instant such as ``2025-06-30T09:00:00.000000+00:00``. The fixed width makes text order time order."""
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    return format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        ingest_date(timestamp),
        *_extract_time_fields(timestamp),
        micros,
    )


def batch_id(timestamp: Column, run_id: Column, nonce: str) -> Column:
    """Build a batch ID such as ``20250630T090000Z-5a17c3e9``.

    The suffix is deterministic: the run ID XORed with a mask derived from ``nonce``. Task retries therefore
    produce the same ID, and IDs do not collide even when millions of runs in a queue start in the same second.
    """
    date_prefix = replace(ingest_date(timestamp), lit("-"))
    mask = xxhash64(lit(nonce), shiftright(run_id.cast("long"), 32))
    suffix = mask.bitwiseXOR(run_id).bitwiseAND(0xFFFFFFFF)
    return format_string(
        "%sT%02d%02d%02dZ-%08x", date_prefix, *_extract_time_fields(timestamp), suffix
    )


def batch_ingest_date(batch_id_col: Column) -> Column:
    """Extract the ingest date from a batch ID's prefix."""
    return concat_ws(
        "-",
        batch_id_col.substr(1, 4),
        batch_id_col.substr(5, 2),
        batch_id_col.substr(7, 2),
    )


def _extract_time_fields(timestamp: Column) -> tuple[Column, Column, Column]:
    utc_time = to_utc_ntz(timestamp)
    return hour(utc_time), minute(utc_time), second(utc_time)
