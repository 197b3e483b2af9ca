"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Null text is treated as empty, text is never truncated, and empty
input produces empty output. Every stage except the last preserves its input columns, regardless of their names,
including null values.
"""

from pyspark.sql import DataFrame, SparkSession

from candlelake.llm import queries
from candlelake.llm.corpus import read_table
from candlelake.llm.exact import drop_exact_duplicates
from candlelake.llm.secret_scan import redact_secrets
from candlelake.llm.simhash import drop_near_duplicates
from candlelake.llm.toxicity import drop_toxic
from candlelake.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows, scoring each independently with a lexicon learned from the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs,
        queries.lexicon_from_labels(read_table(spark, sf_dir, "documents"), sf_dir),
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by smallest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_LENGTH, queries.MAX_BIT_DISTANCE)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential in the text with a redaction marker. No rows are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every document and assign each of its chunks a position in a training sequence."""
    return queries.sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
