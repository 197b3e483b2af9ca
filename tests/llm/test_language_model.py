import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from candlelake.llm.context_tree import compute_code_lengths
from candlelake.llm.queries import language_model_scores
from candlelake.llm.scoring import score_documents, fit_unigram_model
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, id_order, generate_text


class SequentialTree:
    """Reference context-tree weighting (CTW): process one bit at a time, updating the nodes on its context path."""

    def __init__(self, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.own = defaultdict(float)
        self.children = defaultdict(float)
        self.weighted = defaultdict(float)

    def read(self, text, learn):
        """Return the log10 probability of a text, accumulated from the update each bit would make to the root."""
        content = b"\xff" * self.depth + (text or "").encode().lower() + b"\xff"
        log_prob = 0.0
        for pos in range(self.depth, len(content)):
            bits = f"{content[pos]:08b}"
            for bit_index, bit in enumerate(map(int, bits)):
                path = [
                    (bits[:bit_index], content[pos - size : pos])
                    for size in range(self.depth, -1, -1)
                ]
                log_prob += self._step(path, bit, learn)
        return log_prob / math.log(10)

    def _step(self, path, bit, learn):
        delta = 0.0
        for node in path:
            own = self.own[node] + math.log(
                (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            )
            children = self.children[node] + delta
            shift = max(own, children)
            weighted = (
                own
                if node == path[0]
                else shift
                + math.log((math.exp(own - shift) + math.exp(children - shift)) / 2)
            )
            delta = weighted - self.weighted[node]
            if learn:
                self.own[node], self.children[node], self.weighted[node] = (
                    own,
                    children,
                    weighted,
                )
                self.counts[node][bit] += 1
        return delta


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(rows, is_training):
    counts = Counter(
        token
        for doc_id, text in rows
        if is_training(doc_id)
        for token in tokenize(text)
    )
    normalizer = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        yield doc_id, len(freqs), sum(map(bool, freqs)), sum(
            math.log10((freq + 0.5) / normalizer) for freq in freqs
        )


def assert_close(actual, expected):
    actual, expected = (
        sorted((id_order(row[0]), row[1:]) for row in rows)
        for rows in (actual, expected)
    )
    assert actual == [
        (doc_id, pytest.approx(values, rel=1e-9)) for doc_id, values in expected
    ]


def test_query_matches_unigram_reference_and_compresses_held_out_text(
    spark, corpus_dir, corpus
):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    scores = language_model_scores(spark, corpus_dir).collect()
    baseline = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores
    ]
    assert_close(baseline, reference_unigram_scores(corpus, is_training))
    assert all(row.held_out != is_training(row.doc_id) for row in scores)
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    held_out_bpb = sorted(row.bits_per_byte for row in scores if row.held_out)
    assert held_out_bpb[len(held_out_bpb) // 2] < 2.5


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, data_dir):
    held_out_df = language_model_scores(spark, f"{data_dir}/sf0.1").where("held_out")
    gain_per_token = (F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")
    assert held_out_df.agg(gain_per_token).first()[0] > 0.1


@pytest.mark.parametrize("depth", [2, 4, 5, 6])
def test_distributed_ctw_matches_sequential_reference(spark, depth):
    rows = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 1000]
    tree = SequentialTree(depth)
    for doc_id, text in rows:
        if doc_id is not None and doc_id % 2 == 0:
            tree.read(text, learn=True)
    scores_df = compute_code_lengths(
        make_documents_df(spark, rows), col("doc_id") % 2 == 0, depth
    ).select("doc_id", "score")
    assert_close(
        scores_df.collect(),
        [(doc_id, tree.read(text, learn=False)) for doc_id, text in rows],
    )


@pytest.mark.parametrize("broadcast_units", [0, 50])
def test_scores_are_independent_of_broadcast_size(awkward, broadcast_units):
    model, _ = fit_unigram_model(awkward, col("doc_id") < 100)
    expected = reference_unigram_scores(
        EDGE_CASE_ROWS, lambda doc_id: doc_id is not None and doc_id < 100
    )
    assert_close(score_documents(awkward, [model], broadcast_units).collect(), expected)


def test_out_of_distribution_text_costs_more_bits_per_byte(spark):
    rows = [
        (1, generate_text(1, 3000)),
        (2, generate_text(2, 100)),
        (3, generate_text(2, 100)[::-1]),
    ]
    bits_per_byte = dict(
        compute_code_lengths(make_documents_df(spark, rows), col("doc_id") == 1)
        .drop("score")
        .collect()
    )
    assert 2 * bits_per_byte[2] < bits_per_byte[3]


def test_untrained_model_uses_eight_bits_per_byte(awkward):
    expected = [
        (doc_id, -(len((text or "").encode()) + 1) * math.log10(256), 8)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_close(compute_code_lengths(awkward, lit(False)).collect(), expected)


def test_empty_input(no_documents):
    baseline, train_tokens = fit_unigram_model(no_documents, lit(True))
    assert (
        train_tokens == 0
        and compute_code_lengths(
            no_documents, lit(True), baselines=(baseline,)
        ).isEmpty()
    )
