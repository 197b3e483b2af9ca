"""Compare each query expressible in SQL with its DuckDB equivalent on the sample and edge-case exports."""

import pytest
from candlelake.plans import equivalent_sql as plans_sql
from candlelake.plans import queries as plans
from tests.compare import assert_tables_equal, to_sorted_rows, run_duckdb


def test_compaction_matches_sql_and_writes_one_file_per_small_date_partition(
    spark, export
):
    loads_df = plans.compact_bronze(spark, export)
    assert_tables_equal(
        loads_df.drop("files_in_date"),
        run_duckdb(plans_sql.COMPACTED_LOADS_SQL, export),
    )
    assert set(to_sorted_rows(loads_df.select("files_in_date"))) == {(1,)}
