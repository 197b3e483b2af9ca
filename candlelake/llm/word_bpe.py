"""BPE encoding via a table of distinct words, and decoding via a join with the token piece table.

Spark splits the texts into words. Each block of documents dictionary-encodes its words as indices (slots), and its
dictionary is hash-partitioned into buckets. Each distinct word in the corpus is then tokenized once, in its bucket.
The token ids are shuffled back to the blocks and joined to the original word positions.
"""

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from candlelake.errors import UsageError
from candlelake.llm import arrays
from candlelake.llm.blocks import numbered, write_bucketed_by_block, pack_messages
from candlelake.llm.corpus import WHITE_SPACE, sanitized_text
from candlelake.llm.vocabulary import Vocabulary
from candlelake.session import core_count, ship_package

_TEXT_BYTES_PER_BUCKET = 8 << 20
_WORD_BYTES_PER_BATCH = 1 << 16
_WORD_BATCH_SIZE = 1 << 17

# Join this many token ids to their pieces per row, since per-row overhead exceeds the cost of a lookup.
_IDS_PER_ROW = 16


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_words: int = 1 << 23
) -> DataFrame:
    """Tokenize each row's full text into ``(doc_id, ids, packed_ids)``, with the packed ids as little-endian int32.

    The ids match the ``tokenizers`` library's output without added special tokens, for any vocabulary that discards
    whitespace between words. Null, empty and blank texts produce no ids. Rows with a null or duplicate integer
    ``doc_id`` are encoded normally, other columns are ignored, and empty input returns no rows.
    """
    spaced_ids, *word_ids = vocabulary.encode([f" one{WHITE_SPACE}two ", "one", "two"])
    if spaced_ids != [token_id for ids in word_ids for token_id in ids]:
        raise UsageError(
            "this vocabulary encodes white space, so its texts cannot be split into words"
        )
    ship_package(docs.sparkSession)
    total_bytes = docs.agg(F.sum(octet_length(sanitized_text()))).first()[0] or 0
    num_buckets = max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET), core_count(docs.sparkSession)
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in arrays.slice_by_size(
                batch, batch["words"].value_lengths(), block_words
            )
        )
        for block, chunk in numbered(chunks):
            yield from _index_and_bucket_words(chunk, block, num_buckets).to_batches()
            arrays.release_memory()

    def encode_bucket(messages: pa.Table) -> pa.Table:
        return messages.select(["block", "bucket"]).append_column(
            "ids", _encode_words(messages["words"], vocabulary)
        )

    words = docs.select(
        col("doc_id").cast("long"),
        split(sanitized_text(), f"[{WHITE_SPACE}]+").alias("words"),
    )
    schema = "block long, doc_id long, slot array<int>, bucket long, words string"
    blocks = write_bucketed_by_block(words.mapInArrow(index_partition, schema))
    words_by_bucket = (
        blocks.where(isnotnull("bucket"))
        .select("block", "bucket", "words")
        .groupBy("bucket")
    )
    token_ids = words_by_bucket.applyInArrow(
        encode_bucket, "block long, bucket long, ids array<int>"
    )
    cogrouped = (
        blocks.drop("words").groupBy("block").cogroup(token_ids.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        _join_by_position, "doc_id long, ids array<int>, packed_ids binary"
    )


def _index_and_bucket_words(docs: pa.RecordBatch, block: int, buckets: int) -> pa.Table:
    """Return one row per document with its word slots, and one message per bucket with its distinct words and slots."""
    encoded = docs["words"].flatten().dictionary_encode()
    # Both orderings improve compression: frequent words get the lowest slots, and each message's words are sorted.
    word_slots = np.argsort(
        np.argsort(-np.bincount(encoded.indices), kind="stable")
    ).astype(np.int32)
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    slots = arrays.list_array(
        pa.array(word_slots).take(encoded.indices),
        arrays.sizes_to_offsets(docs["words"].value_lengths()),
    )
    doc_rows = pa.table(
        {"block": pa.repeat(block, len(docs)), "doc_id": docs["doc_id"], "slot": slots}
    )
    words = encoded.dictionary.take(order)
    hashes = np.fromiter(
        map(zlib.crc32, words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.int64,
    )
    messages = pack_messages(
        {"bucket": hashes % buckets, "word": words, "slot": word_slots[order]},
        "bucket",
        block=block,
    )
    messages = messages.append_column(
        "words", pc.binary_join(messages["word"], " ")
    ).drop_columns("word")
    return pa.concat_tables([doc_rows, messages], promote_options="default")


def _encode_words(messages: pa.ChunkedArray, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode each string of single-space-separated words as a flat list of token ids, with -1 terminating each word."""
    messages = pc.split_pattern(arrays.to_contiguous(messages), " ")
    encoded = messages.flatten().dictionary_encode()
    chunks = arrays.slice_by_size(
        encoded.dictionary, pc.binary_length(encoded.dictionary), _WORD_BYTES_PER_BATCH
    )
    terminated_ids = (
        [[*ids, -1] for ids in vocabulary.encode(words.to_pylist())] for words in chunks
    )
    ids_by_word = pa.concat_arrays(
        [pa.array(ids, pa.list_(pa.int32())) for ids in terminated_ids]
    )
    word_indices = arrays.list_array(
        encoded.indices, arrays.sizes_to_offsets(messages.value_lengths())
    )
    return arrays.list_array(*arrays.concatenate_lists(ids_by_word, word_indices))


def _join_by_position(block: pa.Table, answers: pa.Table) -> pa.Table:
    is_message = pc.is_valid(block["bucket"])
    slots = pc.list_flatten(block.filter(is_message).sort_by("bucket")["slot"])
    flat_ids = pc.list_flatten(answers.sort_by("bucket")["ids"]).to_numpy()
    sizes = np.diff(np.flatnonzero(flat_ids < 0), prepend=-1) - 1
    by_slot = arrays.list_array(
        flat_ids[flat_ids >= 0], arrays.sizes_to_offsets(sizes)
    ).take(pc.sort_indices(slots))
    docs = block.filter(pc.invert(is_message))
    tables = []
    for chunk in arrays.slice_by_size(
        docs, pc.list_value_length(docs["slot"]), _WORD_BATCH_SIZE
    ):
        ids, offsets = arrays.concatenate_lists(
            by_slot, arrays.to_contiguous(chunk["slot"])
        )
        packed = arrays.binary_array(ids.astype("<i4", copy=False), offsets)
        tables.append(
            pa.table(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": arrays.list_array(ids, offsets),
                    "packed_ids": packed,
                }
            )
        )
    arrays.release_memory()
    return pa.concat_tables(tables)


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Replace ``ids`` with a ``decoded`` text column, overwriting any column of that name and keeping the others.

    Pieces are joined with spaces, matching the ``tokenizers`` library's output for a vocabulary without a decoder. If
    ``readable`` is set, byte-level pieces are merged into words instead. Null and unknown ids are skipped, and a null
    or empty list decodes to an empty string. The piece table is no larger than the tokenizer file, so it is broadcast,
    which avoids a shuffle and keeps each document's rows contiguous and in order.
    """
    spark, text = encoded.sparkSession, col("text")
    ship_package(spark)
    pieces = broadcast(spark.createDataFrame(_build_piece_table(vocabulary, readable)))
    rows = encoded.withColumn("decoded", lit("")).select(
        struct("*").dropFields("ids").alias("row"), "ids"
    )
    starts = sequence(lit(1), greatest(size("ids"), lit(1)), lit(_IDS_PER_ROW))
    runs = posexplode(
        transform(starts, lambda start: F.slice("ids", start, _IDS_PER_ROW))
    ).alias("run", "ids")
    joined = rows.select("row", runs).withColumn(
        "row", when(col("run") == 0, col("row"))
    )
    for position in range(_IDS_PER_ROW):
        lookup = pieces.toDF(f"id_{position}", f"piece_{position}")
        joined = joined.join(
            lookup, get("ids", position) == col(f"id_{position}"), "left"
        )
    run_text = concat(
        *(coalesce(f"piece_{position}", lit(b"")) for position in range(_IDS_PER_ROW))
    )
    schema = StructType(
        [joined.schema["row"], StructField("text", BinaryType())]
    ).toNullable()
    assembled = (
        joined.select("row", run_text.alias("text"))
        .to(schema)
        .mapInArrow(_concatenate_runs, schema)
    )
    decoded = make_valid_utf8(text.cast("string")) if readable else text.cast("string")
    return assembled.select(
        col("row").withField("decoded", rtrim(decoded)).alias("row")
    ).select("row.*")


def _build_piece_table(vocabulary: Vocabulary, readable: bool) -> pa.Table:
    """Build a lookup table from token id to decoded bytes, including any trailing space."""
    pieces = vocabulary.pieces()
    if readable:
        word_suffix = vocabulary.tokenizer.model.end_of_word_suffix or " "
        byte_decoder = _byte_alphabet()
        texts = [
            piece.replace(word_suffix, " ").translate(byte_decoder).encode("latin-1")
            for piece in pieces.values()
        ]
    else:
        texts = [f"{piece} ".encode() for piece in pieces.values()]
    return pa.table({"id": pa.array(list(pieces), pa.int32()), "piece": texts})


def _byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up to the space and non-printable bytes they represent in byte-level vocabularies."""
    return dict(
        enumerate(
            (
                byte
                for byte in range(256)
                if byte == ord(" ") or not chr(byte).isprintable()
            ),
            256,
        )
    )


def _concatenate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the ``text`` of consecutive rows per document. A non-null ``row`` starts a new document."""
    arrays.release_memory()
    buffer = []
    for batch in batches:
        doc_starts = pc.indices_nonzero(batch["row"].is_valid())
        if len(doc_starts):
            last_start = doc_starts[-1].as_py()
            yield from _assemble_documents([*buffer, batch.slice(0, last_start)])
            buffer, batch = [], batch.slice(last_start)
        buffer.append(batch)
    yield from _assemble_documents(buffer)


def _assemble_documents(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if any(map(len, batches)):
        runs = pa.concat_batches(batches)
        doc_starts = pc.indices_nonzero(runs["row"].is_valid()).to_numpy()
        data, offsets = arrays.flatten_to_bytes(runs["text"])
        texts = arrays.binary_array(data, np.append(offsets[doc_starts], len(data)))
        yield pa.record_batch({"row": runs["row"].take(doc_starts), "text": texts})
