"""Tests for ingesting provider tables into Bronze, batch manifests, and the scheduled daily run."""

import json
import re
import time
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, struct

from candlelake import OHLCV
from candlelake.audit.batches import (
    summarize_daily_health,
    flatten_manifests,
    reconcile,
)
from candlelake.audit.reloads import find_adjusted_histories, compare_with_feed
from candlelake.sources.bronze import read_bronze
from candlelake.sources.manifests import read_manifest_files, write_manifests
from tests.compare import to_sorted_rows
from tests.rows import parse_datetime, make_df, make_run, table

TIMES = ("2025-06-24", "2025-06-25", "2025-06-30T14:00", "2025-07-01", None)


def count_rows_per_symbol(spark, lake):
    return dict(
        to_sorted_rows(read_bronze(spark, lake, OHLCV).groupBy("symbol").count())
    )


def read_manifest(report):
    return json.loads(Path(report.manifest).read_bytes())


def test_large_batch_writes_single_manifest(spark, lake):
    batch_df = make_df(
        spark, "batch_id STRING, created_at STRING", [("b", "now")]
    ).withColumn("params", struct(lit(1)))
    item_exprs = (
        "'b' batch_id",
        "id pos",
        "string(id) symbol",
        "'ok' status",
        "2 row_count",
        "NULL error_text",
    )
    write_manifests(
        batch_df, spark.range(100_001, 0, -1).selectExpr(*item_exprs), lake, OHLCV
    )
    (path,) = Path(lake.manifest_folder(OHLCV)).iterdir()
    manifest = json.loads(path.read_bytes())
    assert [int(item["symbol"]) for item in manifest["items"]] == list(
        range(1, 100_002)
    )
    assert manifest["summary"] == {
        "total": 100_001,
        "ok": 100_001,
        "error": 0,
        "rows": 200_002,
    }
    assert (
        summarize_daily_health(read_manifest_files(spark, lake)).first().batch_count
        == 1
    )
