import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.texts import EDGE_CASE_ROWS, Row, make_documents_df


@pytest.fixture(scope="session")
def corpus_dir(data_dir: str) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR does not name the tokenizer files"
    )


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> list[Row]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def awkward(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])
