"""Language models that score a text by summing over its units, such as words or byte n-grams.

A model is a distributed table with one row per distinct unit. A bounded number of its most frequent rows, including
every hot key, is broadcast. All other units are looked up with a join, so the sums are exact regardless of the
table's size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from candlelake.llm.arrays import (
    list_array,
    sizes_to_offsets,
    release_memory,
    slice_batches,
)
from candlelake.llm.corpus import sanitized_text
from candlelake.session import materialize, ship_package

# Splits each text in an array into a non-empty list of units.
Splitter = Callable[[pa.Array], pa.ListArray]

# Token appended to every text. Words are lowercased, so none can collide with it.
END_OF_TEXT = "END"

_CHUNK_BYTES = 1 << 20
_MAX_BUFFERED_COUNTS = 1 << 20
_LONGEST_BROADCAST_UNIT = 64


@dataclass(frozen=True)
class UnitModel:
    """A model whose ``table`` holds every corpus ``unit``, its ``occurrences``, and the columns named in ``values``."""

    split: Splitter
    table: DataFrame
    values: tuple[str, ...]


def count_units(
    docs: DataFrame, train: Column, split: Splitter, unit_type: str
) -> DataFrame:
    """Return ``(unit, count, occurrences)``: each unit's frequency in rows where ``train`` is true, and in all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_counts = []
        for batch in slice_batches(batches, _CHUNK_BYTES):
            buffered_counts.append(
                _count_batch_units(
                    split(batch["text"]), batch["train"].to_numpy(zero_copy_only=False)
                )
            )
            if sum(map(len, buffered_counts)) > _MAX_BUFFERED_COUNTS:
                buffered_counts = [_merge_counts(buffered_counts)]
                if len(buffered_counts[0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield from buffered_counts.pop().to_batches()
        if buffered_counts:
            yield from _merge_counts(buffered_counts).to_batches()
        buffered_counts.clear()
        release_memory()

    ship_package(docs.sparkSession)
    texts = docs.select(
        sanitized_text().alias("text"), train.eqNullSafe(True).alias("train")
    )
    partial_counts = texts.mapInArrow(
        count_partition, f"unit {unit_type}, count long, occurrences long"
    )
    return materialize(
        partial_counts.groupBy("unit").agg(
            *(F.sum(name).alias(name) for name in ("count", "occurrences"))
        )
    )


def _count_batch_units(units: pa.ListArray, train_mask: np.ndarray) -> pa.Table:
    encoded = units.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    train_counts = np.bincount(
        indices[np.repeat(train_mask, units.value_lengths())], minlength=vocab_size
    )
    return pa.table(
        {
            "unit": encoded.dictionary,
            "count": train_counts,
            "occurrences": np.bincount(indices),
        }
    )


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(partial_counts).group_by("unit", use_threads=False)
    return groups.aggregate([("count", "sum"), ("occurrences", "sum")]).rename_columns(
        partial_counts[0].column_names
    )


def fit_unigram_model(
    docs: DataFrame, train: Column, smoothing: float = 0.5
) -> tuple[UnitModel, int]:
    """Fit a unigram baseline model and return it with the number of training tokens.

    Its values are ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the log10 probability, with
    additive ``smoothing`` over the vocabulary plus one out-of-vocabulary entry). Tokens are the ASCII-lowercased words
    of a text, followed by an end-of-text token.
    """
    counts = count_units(docs, train, _tokenize, "string")
    count_col = col("count")
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum(count_col), lit(0)), count_if(count_col > 0)
    ).first()
    value_columns = {
        "n_tokens": lit(1),
        "n_known": (count_col > 0).cast("int"),
        "base_score": log10(
            (count_col + smoothing) / (total_tokens + smoothing * (vocab_size + 1))
        ),
    }
    return (
        UnitModel(_tokenize, counts.withColumns(value_columns), tuple(value_columns)),
        total_tokens,
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    terminated_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts), END_OF_TEXT, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated_texts))


def score_documents(
    docs: DataFrame, models: Sequence[UnitModel], broadcast_units: int = 1 << 19
) -> DataFrame:
    """Return each row's ``doc_id`` and the sums of each model's values over all units in its text.

    The models must be built from a table that includes these documents, though not necessarily as training rows. Null
    text is treated as empty. Rows with null or duplicate ids are scored normally, other columns are ignored, and empty
    input produces no rows. ``broadcast_units`` caps the units broadcast per model and does not affect the result.
    """
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        [_collect_most_frequent_units(model, broadcast_units) for model in models]
    )
    splitters = [model.split for model in models]

    def score_frequent_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _CHUNK_BYTES):
            columns = {"doc_id": batch["doc_id"]}
            for model_index, (split, lookup) in enumerate(
                zip(splitters, broadcast_lookups.value)
            ):
                sums, rare_units = _look_up_units(split(batch["text"]), lookup)
                columns |= sums | {f"rare_{model_index}": rare_units}
            yield pa.record_batch(columns)

    schema = [f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"]
    for model_index, model in enumerate(models):
        schema += [f"{name} double" for name in model.values]
        schema += [
            f"rare_{model_index} array<{model.table.schema['unit'].dataType.simpleString()}>"
        ]
    partial_scores = docs.select("doc_id", sanitized_text().alias("text")).mapInArrow(
        score_frequent_units, ", ".join(schema)
    )
    partial_scores = materialize(
        partial_scores.withColumn("serial", monotonically_increasing_id())
    )
    value_columns = [name for model in models for name in model.values]
    score_terms = partial_scores.select("serial", "doc_id", *value_columns)
    for model_index, model in enumerate(models):
        rare_units = partial_scores.select(
            "serial", explode(f"rare_{model_index}").alias("unit")
        ).join(model.table, "unit")
        score_terms = score_terms.unionByName(
            rare_units.select("serial", *model.values), allowMissingColumns=True
        )
    sums = (F.sum(name).alias(name) for name in value_columns)
    return (
        score_terms.groupBy("serial")
        .agg(F.max("doc_id").alias("doc_id"), *sums)
        .drop("serial")
    )


def _collect_most_frequent_units(model: UnitModel, limit: int) -> pd.DataFrame:
    """Collect values for up to ``limit`` short units, indexed by unit. A histogram finds the cutoff without a sort."""
    short_units = model.table.where(
        octet_length(col("unit").cast("string")) <= _LONGEST_BROADCAST_UNIT
    )
    frequency_bin = floor(8 * log2("occurrences"))
    histogram = sorted(
        short_units.groupBy(frequency_bin).count().collect(), reverse=True
    )
    top_bins = [
        bin_id
        for (bin_id, _), cumulative_count in zip(
            histogram, np.cumsum([size for _, size in histogram])
        )
        if cumulative_count <= limit
    ]
    frequent_units = short_units.where(frequency_bin.isin(top_bins)).select(
        "unit", *model.values
    )
    return frequent_units.toArrow().to_pandas().set_index("unit").astype(float).copy()


def _look_up_units(
    units: pa.ListArray, lookup: pd.DataFrame
) -> tuple[dict[str, np.ndarray], pa.ListArray]:
    """For each text, return the summed values of the units found in ``lookup`` and a list of the unmatched units."""
    encoded = units.flatten().dictionary_encode()
    offsets = sizes_to_offsets(units.value_lengths())
    indices = encoded.indices.to_numpy()
    rows = lookup.index.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))
    values = np.zeros((len(lookup.columns), len(rows)))
    values[:, rows >= 0] = lookup.to_numpy()[rows[rows >= 0]].T
    sums = {
        name: np.add.reduceat(column.take(indices), offsets[:-1])
        for name, column in zip(lookup.columns, values)
    }
    unmatched = np.flatnonzero((rows < 0).take(indices))
    return sums, list_array(
        encoded.dictionary.take(indices[unmatched]), np.searchsorted(unmatched, offsets)
    )
