"""All insults in this module are synthetic test data."""

import math
import random
import zlib

import pyarrow.parquet as pq
import pytest

from candlelake.llm.lexicon import Lexicon, normalize_text
from candlelake.llm.queries import toxicity_predictions
from candlelake.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_multiset,
    generate_text,
)

LEXICON = Lexicon(
    {"silly goose": 3.0, "toad": 2.0, "nincompoop*": 2.0},
    ("cane toad", "toad in the hole"),
    bias=-4.0,
)


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You TOAD, toad!", ["toad", "toad"]),
        ("t0@d 70ad", ["toad", "toad"]),
        ("ТОАD ｔｏａｄ to\u200bad 𝐭𝐨𝐚𝐝", ["toad"] * 4),
        ("$1l1y \n-- g00s3", ["silly goose"]),
        ("slily goose, toads, atoad, töad", []),
        ("nincompoopery", ["nincompoop*"]),
        ("a c4ne toad in the hole, you toad", ["toad"]),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_and_skips_exception_phrases(text, terms):
    assert [term for term, *_ in LEXICON.matches(normalize_text(text))] == terms


def test_normalization_preserves_numbers():
    assert normalize_text("455 and $70, but 4ss") == " 455 and $70 but ass "


def test_match_weight_decreases_with_document_length():
    scores = [
        LEXICON.score("toad" + " word" * (n_words - 1)) for n_words in (25, 100, 400)
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(4 - weight)) for weight in (4, 2, 1)]
    )


def test_query_classifies_held_out_documents_accurately(spark, corpus_dir, corpus):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    rows = toxicity_predictions(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(doc_id for doc_id, _ in corpus)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 2 * confusion[1, 0]
        and confusion[0, 0] >= 30 * confusion[0, 1]
    )


def test_learns_terms_and_exception_phrases(spark):
    def make_text(seed, phrase):
        return f"{generate_text(seed, 20)} {phrase} {generate_text(-seed, 20)}"

    rng = random.Random(0)
    phrases = [
        rng.choice(["toad", "toad toad", "ninnyhammer", "ninnyish"]) for _ in range(60)
    ]
    phrases += ["cane toad"] * 8 + [""] * 300
    docs_df = make_documents_df(
        spark,
        [(i, make_text(i, phrase)) for i, phrase in enumerate(phrases)] + [(400, None)],
    )
    labels = [(i, int(i < 60)) for i in range(401)] + [
        (None, 1),
        (0, 0),
        (70, None),
        (999, 1),
    ]
    lexicon = learn_lexicon(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert "cane toad" in lexicon.exceptions
    predictions = [
        lexicon.score(make_text(1000, phrase)) > 0.5
        for phrase in ("t0ad", "ninnyness", "cane toad", "toady")
    ]
    assert predictions == [True, True, False, False]


def test_edge_case_rows(spark):
    toxic_rows = [
        (20, "toad!"),
        (20, "toad!"),
        (None, generate_text(1, 20_000) + " toad" * 40),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS + toxic_rows)
    expected = [
        (doc_id, LEXICON.score(text or ""))
        for doc_id, text in EDGE_CASE_ROWS + toxic_rows
    ]
    assert to_multiset(score_toxicity(docs_df, LEXICON)) == to_multiset(expected)
    assert to_multiset(drop_toxic(docs_df, LEXICON)) == to_multiset(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("labels", [[], [(6, 1)], [(6, 1), (1, 0)]])
def test_drops_no_documents_with_insufficient_labels(spark, awkward, labels):
    lexicon = learn_lexicon(
        awkward, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert drop_toxic(awkward, lexicon).count() == len(EDGE_CASE_ROWS)


def test_empty_input(no_documents):
    assert score_toxicity(no_documents, LEXICON).isEmpty()
