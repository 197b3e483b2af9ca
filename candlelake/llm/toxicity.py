"""Lexicon-based toxicity scoring, and lexicon training from labelled documents."""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    log,
    regexp_count,
    when,
    xxhash64,
)

from candlelake.llm.arrays import slice_batches
from candlelake.llm.blocks import unpack_messages
from candlelake.llm.corpus import sanitized_text
from candlelake.llm.lexicon import Lexicon, normalize_text, length_scale
from candlelake.operators.ranking import max_row_per_key
from candlelake.session import materialize, ship_package

THRESHOLD = 0.5

# Word prefixes of these lengths are also candidate terms, so that one term can cover a word's inflections.
_STEM_LENGTHS = range(4, 9)
_MIN_DOCUMENTS = 3
_MIN_LIFT = 8
_BYTES_PER_BATCH = 1 << 20


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, scored from 0 to 1 by length-normalized matches in the full text.

    Texts with no matches, including null and empty ones, are scored from the lexicon's bias alone. Rows with null or
    duplicate ids are scored normally, other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _score_column(docs, lexicon).alias("score"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_toxicity`` scores below the threshold, unchanged and without a shuffle."""
    return docs.where(_score_column(docs, lexicon) < threshold)


def _score_column(docs: DataFrame, lexicon: Lexicon) -> Column:
    @arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.score(text.as_py()) for text in texts], pa.float64())

    ship_package(docs.sparkSession)
    return toxicity_udf(sanitized_text())


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = (),
    sample_size: int = 30_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Learn terms, weights and additional exceptions from ``labels``, which has ``doc_id`` and ``toxic`` columns.

    Up to ``sample_size`` labelled documents are sampled by id hash and deduplicated by text. Among the words and stems
    with high lift in toxic text, the ``max_terms`` most significant are weighted by logistic regression, which drops
    those that only co-occur with toxic terms. A bigram that contains a term but appears only in clean documents
    becomes an exception. Labels with a null id or value are ignored; duplicate ids use the maximum label and text.
    Unless the sample has both toxic and clean words, the lexicon is empty and rejects nothing.
    """
    ship_package(docs.sparkSession)
    sample = materialize(_sample_labelled_docs(docs, labels, sample_size))
    num_words = dict(
        sample.groupBy("toxic").agg(F.sum(regexp_count("text", lit(" ")) - 1)).collect()
    )
    if not (num_words.get(True) and num_words.get(False)):
        return Lexicon({}, tuple(exceptions))
    toxic = col("toxic_documents")
    clean = col("clean_documents")
    lift = (col("toxic_occurrences") / num_words[True]) / (
        (col("clean_occurrences") + 0.5) / num_words[False]
    )
    high_lift = _count_phrases(sample, _extract_words_and_stems).where(
        (toxic >= _MIN_DOCUMENTS) & (lift >= _MIN_LIFT)
    )
    terms = dict.fromkeys(
        _drop_redundant_stems(
            _collect_top_phrases(high_lift, toxic * log(lift), max_terms)
        ),
        0.0,
    )
    base_lexicon = Lexicon(terms, tuple(exceptions))
    bigrams = _count_phrases(
        sample, lambda folded: _extract_context_bigrams(base_lexicon, folded)
    )
    clean_bigrams = _collect_top_phrases(
        bigrams.where((clean >= _MIN_DOCUMENTS) & (toxic == 0)), clean, max_terms
    )
    candidate_lexicon = Lexicon(
        terms, (*exceptions, *(row.phrase for row in clean_bigrams))
    )
    weights, bias = _fit_logistic_regression(
        _extract_features(sample, candidate_lexicon), len(terms)
    )
    pruned_lexicon = Lexicon(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0}
    )
    learned_exceptions = (
        row.phrase for row in clean_bigrams if pruned_lexicon.matches(f" {row.phrase} ")
    )
    return Lexicon(pruned_lexicon.weights, (*exceptions, *learned_exceptions), bias)


def _sample_labelled_docs(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Return a sample of ``(doc_id, toxic, text)`` with normalized text. Only the sampled labels are broadcast."""

    @arrow_udf("string")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        return pa.array([normalize_text(text.as_py()) for text in texts], pa.string())

    valid = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sampled = (
        valid.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(size)
    )
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(materialize(sampled)), "doc_id"
    )
    deduped = max_row_per_key(texts, ["doc_id"], ["toxic", "text"]).withColumn(
        "hash", xxhash64("text")
    )
    return max_row_per_key(deduped, ["hash"], ["toxic", "doc_id", "text"]).withColumn(
        "text", normalize_udf("text")
    )


def _count_phrases(
    sample: DataFrame, extract_phrases: Callable[[str], list[str]]
) -> DataFrame:
    """Count ``toxic_documents``, ``toxic_occurrences`` and their ``clean_`` counterparts for each ``phrase``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BYTES_PER_BATCH):
            phrases = pa.array(
                [extract_phrases(text) for text in batch["text"].to_pylist()],
                pa.list_(pa.string()),
            )
            rows = unpack_messages(
                pa.table(
                    {
                        "phrase": phrases,
                        "toxic": batch["toxic"],
                        "row": np.arange(len(batch)),
                    }
                )
            )
            groups = rows.group_by(["phrase", "toxic"], use_threads=False)
            counts = groups.aggregate([("row", "count_distinct"), ("row", "count")])
            yield from counts.rename_columns(
                ["phrase", "toxic", "documents", "occurrences"]
            ).to_batches()

    sums = (
        F.sum(when(col("toxic") == label, col(metric)).otherwise(0)).alias(
            f"{prefix}_{metric}"
        )
        for prefix, label in (("toxic", True), ("clean", False))
        for metric in ("documents", "occurrences")
    )
    partial = sample.mapInArrow(
        count_partition,
        "phrase string, toxic boolean, documents long, occurrences long",
    )
    return partial.groupBy("phrase").agg(*sums)


def _collect_top_phrases(counts: DataFrame, score: Column, limit: int) -> list[Row]:
    """Collect the top phrases by ``score``, materializing first so per-partition candidates merge on an executor."""
    return sorted(
        materialize(counts.orderBy(score.desc(), "phrase").limit(limit)).collect()
    )


def _extract_words_and_stems(folded: str) -> list[str]:
    words = folded.split()
    return words + [
        word[:length] + "*"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    ]


def _drop_redundant_stems(candidates: list[Row]) -> list[str]:
    """Drop a stem if one word or longer stem covers nearly all its toxic matches, as it only adds false positives."""
    counts = {row.phrase: row.toxic_occurrences for row in candidates}
    pairs = (
        (term.removesuffix("*")[:length] + "*", term)
        for term in counts
        for length in _STEM_LENGTHS
    )
    redundant = {
        stem
        for stem, term in pairs
        if stem != term and counts[term] >= 0.9 * counts.get(stem, 0)
    }
    return [term for term in counts if term not in redundant]


def _extract_context_bigrams(lexicon: Lexicon, folded: str) -> list[str]:
    """Return the bigrams that each matched word forms with the previous word and with the next word."""
    bigrams = []
    for _, start, end in lexicon.matches(folded):
        end = folded.index(" ", end - 1)
        if start > 0:
            bigrams.append(folded[folded.rindex(" ", 0, start) + 1 : end])
        if end + 1 < len(folded):
            bigrams.append(folded[start + 1 : folded.index(" ", end + 1)])
    return bigrams


def _extract_features(sample: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Return each sampled document's label and sparse features: term indices and length-normalized counts."""
    term_index = {term: index for index, term in enumerate(lexicon.weights)}

    def vectorize(folded: str) -> dict[str, list]:
        counts = Counter(term_index[term] for term, _, _ in lexicon.matches(folded))
        scale = length_scale(folded)
        return {
            "term": list(counts),
            "value": [count / scale for count in counts.values()],
        }

    @arrow_udf("term array<int>, value array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        fields = {"term": pa.list_(pa.int32()), "value": pa.list_(pa.float64())}
        return pa.array([vectorize(text.as_py()) for text in texts], pa.struct(fields))

    vectors = sample.select(
        "doc_id", "toxic", features_udf("text").alias("found")
    ).select("doc_id", "toxic", "found.*")
    return vectors.toArrow().sort_by("doc_id")


def _fit_logistic_regression(
    features: pa.Table,
    num_terms: int,
    l1: float = 0.1,
    l2: float = 0.02,
    epochs: int = 400,
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with projected Adam.

    Weights are constrained to be non-negative, and the bias is capped so that it cannot reject a document by itself.
    """
    labels = features["toxic"].to_numpy()
    entries = unpack_messages(
        features.select(["term", "value"]).append_column(
            "row", pa.array(range(len(labels)))
        )
    )
    term, value, row = (column.to_numpy() for column in entries.columns)
    params = np.append(np.zeros(num_terms), -3.0)
    first_moment = np.zeros(num_terms + 1)
    second_moment = np.zeros(num_terms + 1)
    for epoch in range(epochs):
        weights, bias = params[:-1], params[-1]
        errors = (
            0.5
            + 0.5
            * np.tanh((bias + np.bincount(row, weights[term] * value, len(labels))) / 2)
            - labels
        )
        gradient = np.append(
            np.bincount(term, errors[row] * value, num_terms) + l1 + l2 * weights,
            errors.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        params -= (
            0.2 * (1 - epoch / epochs) * first_moment / (np.sqrt(second_moment) + 1e-9)
        )
        params = np.append(params[:-1].clip(min=0), min(params[-1], -1))
    return params[:-1], float(params[-1])
