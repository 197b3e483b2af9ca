"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision has a separate tree for every bit prefix, and the
tree branches on the preceding bytes. A node mixes its own Krichevsky-Trofimov (KT) estimate with that of its children,
weighted by the likelihood of the training text under each. These probabilities depend on counts rather than order, so
counting n-grams in parallel produces the same tree as a sequential pass over the corpus.

An n-gram is packed into an integer: the predicted byte is the most significant, followed by the preceding bytes,
nearest first. A node is also an integer: a leading 1, the bit prefix, then its context. Dropping a node's least
significant byte gives its parent.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftright

from candlelake.errors import UsageError
from candlelake.llm.arrays import flatten_to_bytes, list_array
from candlelake.llm.scoring import UnitModel, count_units, score_documents
from candlelake.session import materialize

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
BOUNDARY = b"\xff"

_STEM_BYTES = 2
_CHUNK_DECISIONS = 1 << 19


def compute_code_lengths(
    docs: DataFrame,
    is_train: Column,
    depth: int = 5,
    baselines: tuple[UnitModel, ...] = (),
) -> DataFrame:
    """Fit on the rows where ``is_train`` is true, and return ``(doc_id, score, bits_per_byte)`` for every row.

    ``score`` is the log10 probability of the ASCII-lowercased text and its end marker, given contexts of up to
    ``depth`` bytes. The end marker counts as a byte, so a null or empty text has length one. Without training rows,
    every byte costs eight bits. The values of the ``baselines`` are summed in the same pass and appended as columns.
    Null and duplicate ids, extra columns and empty input are handled as in ``score_documents``.
    """
    scores = score_documents(
        docs, [fit_context_tree_model(docs, is_train, depth), *baselines]
    )
    bits_per_byte = -col("score") * math.log2(10) / col("n_symbols")
    baseline_columns = (name for model in baselines for name in model.values)
    return scores.select(
        "doc_id", "score", bits_per_byte.alias("bits_per_byte"), *baseline_columns
    )


def fit_context_tree_model(docs: DataFrame, is_train: Column, depth: int) -> UnitModel:
    """Fit a model whose ``score`` is the log10 of the weighted probability of each n-gram in ``docs``.

    The subtree under each two-byte context (a *stem*) is weighted in a single task. Its size is bounded by the alphabet,
    however frequent the stem is. Only the 65,280 possible nodes of one-byte contexts are collected to the driver.
    """
    if not _STEM_BYTES <= depth <= 6:
        raise UsageError("a context has 2 to 6 bytes")
    split = partial(_extract_ngrams, depth=depth)
    counts = count_units(docs, is_train, split, "long")
    stem = shiftright("unit", 8 * (depth - _STEM_BYTES)) % 256**_STEM_BYTES
    # Stem sizes are heavily skewed. Range partitioning balances the tasks, whereas hash partitioning would not.
    by_stem = counts.withColumn("stem", stem).repartitionByRange("stem").groupBy("stem")

    def compute_stem_weights(ngrams: pa.Table) -> pa.Table:
        return pa.concat_tables(
            pa.table(vars(levels[-1])) for _, _, levels in _iter_subtrees(ngrams, depth)
        )

    stems = by_stem.applyInArrow(
        compute_stem_weights,
        "nodes long, zeros double, ones double, log_weighted double, share double",
    )
    sums = (
        stems.groupBy(shiftright("nodes", 8))
        .sum("zeros", "ones", "log_weighted")
        .toArrow()
    )
    depth_one_level = _Level.of(*(column.to_numpy() for column in sums.columns))
    top_levels = [depth_one_level, depth_one_level.parents()]

    def predict(ngrams: pa.Table) -> pa.Table:
        bit_probabilities = (
            _compute_bit_probabilities(leaves, bits, [*levels, *top_levels])
            for leaves, bits, levels in _iter_subtrees(ngrams, depth)
        )
        score = sum(
            np.log10(probabilities).sum(axis=0) for probabilities in bit_probabilities
        )
        return ngrams.select(["unit", "occurrences"]).append_column(
            "score", pa.array(score)
        )

    table = materialize(
        by_stem.applyInArrow(predict, "unit long, occurrences long, score double")
    )
    return UnitModel(
        split, table.withColumn("n_symbols", lit(1)), ("score", "n_symbols")
    )


def _extract_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Return one n-gram per byte of each text, plus one for its end marker."""
    content = pc.ascii_lower(texts).cast(pa.binary())
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(BOUNDARY * depth, content, BOUNDARY, b"")
    )
    windows = np.ndarray(
        len(data), "<i8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )
    is_within_text = np.ones(len(data), bool)
    is_within_text[(offsets[1:, None] - np.arange(1, depth + 1)).ravel()] = False
    return list_array(
        (windows & (256 ** (depth + 1) - 1))[is_within_text],
        offsets - depth * np.arange(len(offsets)),
    )


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree depth, in ascending order. ``share`` is the mixture weight of a node's own KT estimate."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        zeros: np.ndarray,
        ones: np.ndarray,
        log_children: np.ndarray | None,
    ) -> "_Level":
        """Build a level by summing entries per node. Leaves have no children and use only their KT estimate."""
        nodes, inverse = np.unique(nodes, return_inverse=True)
        zeros = np.bincount(inverse, zeros)
        ones = np.bincount(inverse, ones)
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if log_children is None:
            return cls(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
        log_total = np.logaddexp(log_kt, np.bincount(inverse, log_children))
        return cls(
            nodes, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
        )

    def parents(self) -> "_Level":
        return _Level.of(self.nodes >> 8, self.zeros, self.ones, self.log_weighted)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct), float)[inverse]


def _iter_subtrees(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_Level]]]:
    """Yield the n-grams' leaves, bits and tree levels up to the stem, for each chunk of the eight bit positions."""
    symbols, contexts = np.divmod(ngrams["unit"].to_numpy(), 256**depth)
    counts = ngrams["count"].to_numpy()
    for bit_positions in np.array_split(
        np.arange(8)[:, None], min(8, 1 + 8 * len(ngrams) // _CHUNK_DECISIONS)
    ):
        leaves = ((256 + symbols) >> (8 - bit_positions)) * 256**depth + contexts
        bits = (symbols >> (7 - bit_positions)) % 2 == 1
        levels = [
            _Level.of(
                leaves.ravel(), (counts * ~bits).ravel(), (counts * bits).ravel(), None
            )
        ]
        for _ in range(depth - _STEM_BYTES):
            levels.append(levels[-1].parents())
        yield leaves, bits, levels


def _compute_bit_probabilities(
    leaves: np.ndarray, bits: np.ndarray, levels: list[_Level]
) -> np.ndarray:
    """Compute each bit's probability by mixing estimates along the path from its leaf to the root."""
    probabilities = np.zeros(leaves.shape)
    for height, level in enumerate(levels):
        indices = np.searchsorted(level.nodes, leaves >> (8 * height))
        zeros = level.zeros[indices]
        ones = level.ones[indices]
        weight = level.share[indices]
        probabilities = (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * probabilities
        )
    return probabilities
