"""Byte-level BPE for a batch of texts, encoding each distinct word of the batch once."""

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlelake.errors import UsageError
from candlelake.llm import arrays
from candlelake.llm.vocabulary import Vocabulary

_CHUNK_BYTES = 1 << 20
_DISTINCT_CHUNK_BYTES = 1 << 17
_WORDS_PER_CALL = 64


def require_byte_level(vocabulary: Vocabulary) -> None:
    """Raise ``UsageError`` if the vocabulary's tokens may span words or do not preserve the input bytes."""
    settings = json.loads(vocabulary.definition)
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if settings.get("normalizer") or not is_plain_byte_level:
        raise UsageError("this is not a plain byte-level vocabulary")


def encode_texts(
    batch: pa.RecordBatch, vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Tokenize the ``text`` column in chunks, yielding each chunk with its flat token ids and their offsets."""
    chunks = list(arrays.slice_by_text_bytes(batch, _CHUNK_BYTES))
    words, word_offsets = zip(
        *(
            _split_words(chunk["text"], _build_word_start_mask(vocabulary))
            for chunk in chunks
        )
    )
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    distinct_chunks = arrays.slice_by_size(
        encoded.dictionary, pc.binary_length(encoded.dictionary), _DISTINCT_CHUNK_BYTES
    )
    ids_by_word = pa.chunked_array(
        [_encode_words(word_chunk, vocabulary) for word_chunk in distinct_chunks],
        pa.list_(pa.uint32()),
    )
    ids_by_word = ids_by_word.combine_chunks()
    for chunk, offsets, base_offset in zip(
        chunks,
        word_offsets,
        arrays.sizes_to_offsets([len(word_chunk) for word_chunk in words]),
    ):
        yield chunk, *arrays.concatenate_lists(
            ids_by_word, arrays.list_array(encoded.indices, base_offset + offsets)
        )


@lru_cache(maxsize=1)
def _build_word_start_mask(vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of the byte values for which a preceding space always starts a token.

    These are the bytes that begin neither a whitespace character nor a special token.
    """
    spaces = (
        character for character in map(chr, range(0x10000)) if character.isspace()
    )
    special_tokens = (
        token.content
        for token in vocabulary.tokenizer.get_added_tokens_decoder().values()
    )
    return ~np.isin(
        np.arange(256), [text.encode()[0] for text in chain(spaces, special_tokens)]
    )


@lru_cache(maxsize=1)
def _get_token_byte_lengths(vocabulary: Vocabulary) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    sizes = {token_id: len(piece) for token_id, piece in vocabulary.pieces().items()}
    added_tokens = vocabulary.tokenizer.get_added_tokens_decoder()
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in added_tokens.items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _split_words(
    texts: pa.Array, word_start_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries, returning the words and the index of each text's first word."""
    data, offsets = arrays.flatten_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[word_start_mask[data[spaces + 1]]]] = True
    # A trailing space does not start a word, regardless of the next text's first byte.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return each word's token ids. Words are concatenated at guaranteed token boundaries to reduce tokenizer calls."""
    data, offsets = arrays.flatten_to_bytes(words)
    starts = offsets[:-1]
    joins_previous = (np.diff(offsets) > 1) & (data[starts] == ord(" "))
    joins_previous &= _build_word_start_mask(vocabulary)[
        data.take(starts + 1, mode="clip")
    ]
    joins_previous[::_WORDS_PER_CALL] = False
    strings = arrays.binary_array(
        data, np.append(starts[~joins_previous], len(data))
    ).cast(pa.string())
    ids = np.fromiter(
        chain.from_iterable(vocabulary.encode(strings.to_pylist())), np.uint32
    )
    return arrays.list_array(
        ids,
        np.searchsorted(
            arrays.sizes_to_offsets(_get_token_byte_lengths(vocabulary)[ids]), offsets
        ),
    )
