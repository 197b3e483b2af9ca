"""All credentials in this module are synthetic test data."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from statistics import NormalDist

import pytest

from candlelake.llm.queries import secret_spans
from candlelake.llm.randomness import ENCODINGS, filter_random_tokens, with_p_values
from candlelake.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, to_multiset

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
KEY = "".join(random.Random(0).choices(string.ascii_letters + string.digits, k=32))
LEAKS = [
    (20, f'🙂 é token = "{HEX}" and {ACCESS}, {ACCESS[:-1]} {HEX[:23]}'),
    (
        21,
        "PassWord:abcdef secret=abcde token=token =abcdefg API_KEY' : 'a.b/c+d=' to\u212aen=abcdefgh",
    ),
    (21, f"{HEX}{ACCESS}{HEX}"),
    (None, f"apikey={ACCESS}"),
    (22, f"é {KEY}== and ThisIsJustAVeryLongClassName2 or keitlichenlichkeitbeung"),
    (23, "é passwd=hunter22 " * 5000),
]
WORDS = "get set user account report factory handler request session config parser manager value index total".split()


def reference_regex_scan(text, whole_matches=False):
    spans = (
        (match.start(0 if whole_matches else group), priority, kind, match.end())
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return tuple((kind, start, end) for start, _, kind, end in sorted(spans))


def score_tokens(spark, tokens):
    return with_p_values(
        spark.createDataFrame([(token,) for token in tokens], "token string")
    )


def test_query_matches_regex_reference(spark, corpus_dir, corpus):
    rows_by_id = {row.doc_id: row for row in secret_spans(spark, corpus_dir).collect()}
    assert len(rows_by_id) == len(corpus)
    for doc_id, text in corpus:
        spans, row = [
            ":".join(map(str, span))
            for span in reference_regex_scan(text, whole_matches=True)
        ], rows_by_id[doc_id]
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == spans
        assert bool(row.spans) == bool(spans)


def test_assignment_span_starts_at_name_and_min_length_applies_to_value(
    spark, tmp_path
):
    make_documents_df(spark, [(1, f'🙂 token = "{HEX}" password=short')]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    row = secret_spans(spark, str(tmp_path)).first()
    spans = "assign:2:43,hex:11:43"
    assert row[1:] == (1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)


def test_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + LEAKS + LEAKS[:1]
    actual = find_secrets(make_documents_df(spark, rows)).collect()
    spans = [
        (row.doc_id, tuple(span[:3] for span in row.spans if span.kind != "random"))
        for row in actual
    ]
    assert to_multiset(spans) == to_multiset(
        (doc_id, reference_regex_scan(text)) for doc_id, text in rows
    )
    assert [
        tuple(span) for row in actual if row.doc_id == 22 for span in row.spans
    ] == [("random", 2, 36, 3, 37)]


def test_flags_random_keys_in_every_encoding_but_not_structured_tokens(spark):
    rng = random.Random(0)
    keys = {
        "".join(rng.choices(encoding.alphabet, k=size))
        for encoding in ENCODINGS
        for size in (20, 32, 64) * 30
    }
    names = [[word.title() for word in rng.sample(WORDS, 5)] for _ in range(150)]
    structured = {f"{sep.join(name)}{sep}2" for name in names for sep in ("", "_", "/")}
    structured |= {
        "ab12" * 8,
        "a1" * 16,
        "0" * 30 + "ff",
        "0123456789abcdefghijklmnopqrstuv",
    }
    flagged = {
        row.token
        for row in filter_random_tokens(
            score_tokens(spark, keys | structured), 0.01
        ).collect()
    }
    assert len(flagged & keys) > 0.97 * len(keys)
    assert len(flagged & structured) < 0.05 * len(structured)


def test_encodings_and_p_values_match_hand_computed_results(spark):
    tokens = [
        "0f" * 12,
        "A2Z3" * 6,
        "A0Z1" * 6,
        "a1+B" * 6,
        "1234" * 6,
        "word" * 6,
        "a1+_" * 6,
        None,
    ]
    rows = {row.token: row for row in score_tokens(spark, tokens).collect()}
    assert [rows[token].encoding for token in tokens] == [
        "hex",
        "base32",
        "upper base36",
        "base64",
        *[None] * 4,
    ]
    # The 24 characters alternate between the first and last of the 16 hex symbols, 10 of which are digits.
    row = rows[tokens[0]]
    p_pair = (100 + 36) / 256
    p_triple = (1000 + 216) / 4096
    runs_z = (
        23
        * p_pair
        / math.sqrt(23 * p_pair * (1 - p_pair) + 44 * (p_triple - p_pair**2))
    )
    uniformity_z = ((168 / 15) ** (1 / 3) - 1 + 2 / 135) / math.sqrt(2 / 135)
    z_scores = [
        -NormalDist().inv_cdf(p)
        for p in (row.p_serial / 2, row.p_runs / 2, row.p_symbols)
    ]
    assert z_scores == pytest.approx(
        [math.sqrt(23) * 7.5**2 / 21.25, runs_z, uniformity_z], abs=0.01
    )
    assert row.p_value == 4 * row.p_serial


def test_threshold_is_computed_per_length_over_distinct_tokens(spark):
    short_ps = [0.009, *[0.5] * 9]
    long_ps = [0.009, *[1e-9] * 9]
    rows = [
        (f"{i:0{size}}", "hex", p)
        for size, ps in ((20, short_ps), (40, long_ps))
        for i, p in enumerate(ps)
    ]
    df = spark.createDataFrame(
        rows + rows[:1] * 500, "token string, encoding string, p_value double"
    )
    assert Counter(
        len(row.token) for row in filter_random_tokens(df, 0.02).collect()
    ) == {20: 510}


def test_redaction_merges_spans_and_preserves_other_text(spark):
    redacted_texts = [
        f'🙂 é token = "#" and #, {ACCESS[:-1]} {HEX[:23]}',
        "PassWord:# secret=abcde token=token =abcdefg API_KEY' : '#' to\u212aen=abcdefgh",
        "#",
        "apikey=#",
        "é # and ThisIsJustAVeryLongClassName2 or keitlichenlichkeitbeung",
        "é passwd=# " * 5000,
    ]
    hex_redactions = {11: "#", 12: "#" + "\x00" * 80}
    edge_case_rows = [
        (doc_id, hex_redactions.get(doc_id, text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected_df = make_documents_df(
        spark,
        edge_case_rows
        + [(doc_id, text) for (doc_id, _), text in zip(LEAKS, redacted_texts)] * 2,
    )
    redacted_df = redact_secrets(
        make_documents_df(spark, EDGE_CASE_ROWS + LEAKS * 2), "#"
    )
    assert redacted_df.dtypes == expected_df.dtypes and to_multiset(
        redacted_df
    ) == to_multiset(expected_df)


def test_empty_input(no_documents):
    assert find_secrets(no_documents).isEmpty()
