"""Synthetic documents for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

Row = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """key row hash content count fingerprint component_id block bucket unit train score spans serial length
    offset sequence_id ids words toxic place clean a.b""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ché ñe über".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_changes: int = 1) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"changed{seed}"
    return " ".join(words)


_PASSAGE = generate_text(1, 70)

EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "one"),
    (5, "One  TWO"),
    (6, _PASSAGE),
    (6, _PASSAGE),
    (7, _PASSAGE.replace(" ", "  ")),
    (8, f"{generate_text(2, 30)} {_PASSAGE} {generate_text(3, 30)}"),
    (8, generate_text(4, 50)),
    (None, _PASSAGE),
    (None, generate_text(5, 40)),
    (None, generate_text(5, 40)),
    (None, None),
    (
        -9,
        "ΟΔΟΣ İstanbul e\u0301 ǅ ß 漢字かな 🙂 a\u00a0b \u2003c\n \u00a0d\x85e\x1cf\x00g  it's 12 345 END ",
    ),
    (10, " a  <|endoftext|> b<|endoftext|>\n <|startoftext|>c <b> \n\n  d\r\n"),
    (11, "a" * 5_000),
    (12, "ab" * 300 + "a" * 70 + "\x00" * 80),
    (13, "\x00" * 60),
    (2**62, generate_text(6, 30_000)),
    (14, mutate_text(generate_text(6, 30_000), 0)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string")
    extra_columns = {
        name: when(col("doc_id") % 2 == 0, name) for name in CONFLICTING_COLUMN_NAMES
    }
    return docs_df.withColumns(
        {"n_chars": length("text").cast("long"), **extra_columns}
    )


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert the rows to tuples and count the occurrences of each."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
