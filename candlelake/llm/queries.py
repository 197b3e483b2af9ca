"""Queries that run the operators with production settings over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from candlelake.llm import packing, word_bpe
from candlelake.llm.context_tree import compute_code_lengths
from candlelake.llm.corpus import in_fold, read_table
from candlelake.llm.exact import find_exact_duplicates
from candlelake.llm.lexicon import Lexicon
from candlelake.llm.neighbours import VectorIndex
from candlelake.llm.repeats import RepeatIndex
from candlelake.llm.scoring import fit_unigram_model
from candlelake.llm.secret_scan import KINDS, RANDOM, find_secrets
from candlelake.llm.simhash import find_near_duplicates
from candlelake.llm.toxicity import THRESHOLD, learn_lexicon, score_toxicity
from candlelake.llm.vocabulary import Vocabulary

SHINGLE_LENGTH, MAX_BIT_DISTANCE = 3, 2
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 0
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

# The fold (20% of the documents) held out from training for each model.
LANGUAGE_MODEL_FOLD, TOXICITY_FOLD = 1, 0


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id among its near duplicates."""
    components_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_LENGTH, MAX_BIT_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", format_string("%016x", "fingerprint")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context tree model and a unigram baseline, both fitted on the 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(LANGUAGE_MODEL_FOLD)
    baseline, train_tokens = fit_unigram_model(docs, ~held_out)
    return compute_code_lengths(docs, ~held_out, baselines=(baseline,)).select(
        "doc_id",
        held_out.alias("held_out"),
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, min_length: int = 50
) -> DataFrame:
    """Remove passages seen in earlier documents, returning per-document counts and a digest of the remaining text."""
    return (
        RepeatIndex(read_table(spark, data_dir, "documents"), min_length)
        .deduplicated()
        .select(
            "doc_id",
            "n_bytes",
            (col("n_bytes") - octet_length("kept")).alias("n_removed"),
            size("removed").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_step: int = 50, k: int = 5
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of those whose id is a multiple of ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(
        vectors.where(col("vec_id") % query_step == 0), k
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(WORD_VOCABULARY, tokenizer_dir)
    encoded_df = word_bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        "ids",
    )
    return (
        word_bpe.decode(encoded_df, vocabulary)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matches as ``kind:start:end``, with counts and a digest of the pattern-based matches."""

    def filter_spans_by_kind(*names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = [kind.name for kind in KINDS if kind != RANDOM]
    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_spans_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in pattern_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(*pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return sequence_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def sequence_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their checksum."""
    vocabulary = Vocabulary.load(BYTE_VOCABULARY, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(
        docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("packed_ids")).drop("packed_ids"),
        SEQUENCE_TOKENS,
    )


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, using a lexicon fitted on the 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, lexicon_from_labels(docs, data_dir))
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        in_fold(TOXICITY_FOLD).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def lexicon_from_labels(docs: DataFrame, data_dir: str) -> Lexicon:
    return learn_lexicon(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").where(
            ~in_fold(TOXICITY_FOLD)
        ),
    )
