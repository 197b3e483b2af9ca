import hashlib
import struct

import pytest
from tokenizers import Tokenizer

from candlelake import UsageError
from candlelake.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, bpe_round_trip
from candlelake.llm.vocabulary import Vocabulary
from candlelake.llm.word_bpe import decode, encode
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, to_multiset

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(WORD_VOCABULARY)


def reference_tokenize(vocabulary, rows):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_bpe_round_trip_matches_reference_tokenizer(
    spark, vocabulary, corpus_dir, corpus
):
    expected = [
        (
            doc_id,
            len(packed_ids) // 4,
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, packed_ids, text in reference_tokenize(vocabulary, corpus)
    ]
    assert to_multiset(bpe_round_trip(spark, corpus_dir)) == to_multiset(expected)


@pytest.mark.parametrize("block_words", [1 << 23, 100])
def test_edge_cases_match_reference_tokenizer(awkward, vocabulary, block_words):
    decoded_rows = decode(
        encode(awkward, vocabulary, block_words), vocabulary
    ).collect()
    actual = [(row.doc_id, bytes(row.packed_ids), row.decoded) for row in decoded_rows]
    assert to_multiset(actual) == to_multiset(
        reference_tokenize(vocabulary, EDGE_CASE_ROWS)
    )


def test_readable_decoding_restores_original_text(spark, vocabulary):
    text = "déjà vu 漢字 🙂 unbelievablewordiness"
    encoded_df = encode(make_documents_df(spark, [(1, text)]), vocabulary)
    assert decode(encoded_df, vocabulary, readable=True).first().decoded == text


def test_decode_skips_null_and_unknown_ids_and_preserves_other_columns(
    spark, vocabulary
):
    (hello_ids,) = vocabulary.encode(["hello"])
    rows = [(None, "a", None), ([], None, 1), ([None, 10**6, *hello_ids, -1], "c", 2)]
    decoded_df = decode(
        spark.createDataFrame(rows, "ids array<int>, row string, decoded int"),
        vocabulary,
    )
    assert to_multiset(decoded_df) == to_multiset(
        [("a", ""), (None, ""), ("c", "hello</w>")]
    )


def test_only_distinct_words_and_their_ids_are_shuffled(awkward, vocabulary, capsys):
    decode(encode(awkward, vocabulary), vocabulary).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_encode_rejects_whitespace_preserving_vocabulary(awkward):
    with pytest.raises(UsageError):
        encode(awkward, Vocabulary.load(BYTE_VOCABULARY))


def test_empty_input_returns_no_rows(no_documents, vocabulary):
    assert decode(encode(no_documents, vocabulary), vocabulary).isEmpty()
