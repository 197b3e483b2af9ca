import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import length, md5

from candlelake.llm.equivalent_sql import EXACT_DUPLICATE_GROUPS_SQL
from candlelake.llm.exact import drop_exact_duplicates, find_exact_duplicates
from candlelake.llm.queries import exact_duplicate_groups
from tests.compare import assert_tables_equal
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, to_multiset, id_order


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), id_order(row[0]))
    ):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    return groups


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{corpus_dir}/documents.parquet')"
        )
        expected = connection.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_tables_equal(exact_duplicate_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "content_hash", [md5, lambda content: length(content) % 2], ids=["md5", "colliding"]
)
def test_groups_edge_cases_by_content_despite_hash_collisions(awkward, content_hash):
    expected = [
        (
            doc_id,
            members[0][0],
            len(members),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in group_duplicates(EDGE_CASE_ROWS).items()
        for rank, (doc_id, _) in enumerate(members)
    ]
    assert to_multiset(
        find_exact_duplicates(awkward, content_hash=content_hash)
    ) == to_multiset(expected)


def test_keeps_smallest_id_when_prefer_longest_is_false(spark):
    docs = make_documents_df(spark, [(2, "a  b"), (1, "a b"), (3, "A b")])
    result_df = find_exact_duplicates(docs, prefer_longest=False).select(
        "doc_id", "keep_id"
    )
    assert to_multiset(result_df) == to_multiset([(1, 1), (2, 1), (3, 3)])


def test_deduplication_keeps_one_original_row_per_group(awkward):
    deduplicated_df = drop_exact_duplicates(awkward)
    assert deduplicated_df.dtypes == awkward.dtypes
    rows = deduplicated_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        members[0] for members in group_duplicates(EDGE_CASE_ROWS).values()
    )
    assert to_multiset(rows) <= to_multiset(awkward)


def test_empty_input_returns_no_rows(no_documents):
    assert find_exact_duplicates(no_documents).isEmpty()
