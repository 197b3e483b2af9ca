"""Detect and redact credentials using regex patterns and randomness tests. No Python runs on the executors."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from candlelake.llm.corpus import (
    select_texts_by_row_key,
    evaluate_once,
    wrap_rows_with_key,
    sanitized_text,
)
from candlelake.llm.randomness import filter_random_tokens, with_p_values
from candlelake.operators.joins import join_on_keys, with_bloom_filter_flag
from candlelake.session import materialize


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group`` is the secret. It must end the match and have ``min_length`` or more characters."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1


RANDOM = SecretPattern("random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")

# Spans with the same start offset are listed in this order.
KINDS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
    RANDOM,
)


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, whole_matches: bool = False
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, listing the secrets in its full text by start offset, then kind.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the byte offsets ``start_byte``
    and ``end_byte``. Spans of the same kind are leftmost, non-overlapping matches; different kinds may overlap.
    ``random`` spans are tokens that pass the tests in ``randomness``, whose thresholds are computed over all documents.
    Null or empty text has no spans. Rows with null or duplicate ids are scanned normally, other columns are ignored,
    and empty input produces no rows. Only the matches are shuffled, never the texts.

    An assignment's span covers only its value. With ``whole_matches``, it starts at the key name instead.
    """
    doc_matches = materialize(
        _extract_matches(docs).withColumn("serial", monotonically_increasing_id())
    )
    token = when(col("kind") == RANDOM.name, rtrim("secret", lit("=")))
    candidates = materialize(
        with_p_values(
            _locate_secrets(doc_matches, whole_matches).withColumn("token", token)
        )
    )
    secrets = candidates.where(isnull("token")).unionByName(
        filter_random_tokens(candidates, false_discovery_rate)
    )
    span = struct("kind", "start", "end", "start_byte", "end_byte").alias("span")
    spans = secrets.groupBy("serial").agg(
        array_sort(collect_list(struct("start", "place", span))).alias("sorted")
    )
    return doc_matches.join(spans, "serial", "left").select(
        "doc_id", coalesce("sorted.span", array()).alias("spans")
    )


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Extract each text's matches by kind, with end offsets relative to the end of that kind's previous match."""
    text = col("text")
    match_columns = {
        kind.name: regexp_extract_all(text, lit(kind.pattern), 0) for kind in KINDS
    }

    def build_match_array(kind: SecretPattern) -> Column:
        def build_match_struct(match: Column, gap: Column) -> Column:
            return struct(
                lit(kind.name).alias("kind"),
                lit(kind.min_length).alias("min_length"),
                regexp_extract(match, kind.pattern, kind.group).alias("secret"),
                length(match).alias("match_length"),
                (length(gap) + length(match)).alias("characters"),
                (octet_length(gap) + octet_length(match)).alias("bytes"),
            )

        gaps = F.slice(split(text, kind.pattern), 1, size(kind.name))
        return when(
            size(kind.name) > 0, zip_with(kind.name, gaps, build_match_struct)
        ).otherwise(array())

    texts = docs.select("doc_id", sanitized_text().alias("text")).withColumns(
        match_columns
    )
    return texts.select(
        "doc_id", concat(*map(build_match_array, KINDS)).alias("matches")
    )


def _locate_secrets(doc_matches: DataFrame, whole_matches: bool) -> DataFrame:
    """Return one row per secret with its offsets. Matches are ASCII, so their byte and character lengths are equal."""
    cumulative_window = (
        Window.partitionBy("serial", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exploded = doc_matches.select(
        "serial", posexplode("matches").alias("place", "each")
    )
    matches = exploded.select("serial", "place", "each.*")
    with_end_offsets = matches.withColumns(
        {
            "end": F.sum("characters").over(cumulative_window),
            "end_byte": F.sum("bytes").over(cumulative_window),
        }
    )
    secrets = with_end_offsets.where(length("secret") >= col("min_length"))
    span_length = col("match_length") if whole_matches else length("secret")
    return secrets.withColumns(
        {"start": col("end") - span_length, "start_byte": col("end_byte") - span_length}
    )


def redact_secrets(
    docs: DataFrame, marker: str = "[SECRET]", false_discovery_rate: float = 0.01
) -> DataFrame:
    """Replace each contiguous range flagged by ``find_secrets`` with ``marker``, preserving all rows and columns.

    Texts without secrets, including nulls, are unchanged. If ``n_chars`` is present, it is updated for redacted texts.
    """
    secret_spans = find_secrets(
        select_texts_by_row_key(docs), false_discovery_rate
    ).where(size("spans") > 0)
    secret_spans = materialize(secret_spans.toDF("key", "spans").distinct())
    keyed_rows = with_bloom_filter_flag(wrap_rows_with_key(docs), secret_spans, "key")
    candidates = join_on_keys(
        keyed_rows.where("suspect"), secret_spans, ["key"], "left"
    )
    text_bytes = make_valid_utf8(col("row.text").cast("string")).cast("binary")
    redacted_text = evaluate_once(
        text_bytes, lambda text: _redact_spans(text, col("spans"), marker)
    )
    updated_row = col("row").withField("text", col("clean"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("clean").cast(docs.schema["n_chars"].dataType)
        )
    redacted_rows = candidates.withColumn(
        "clean", when(isnotnull("spans"), redacted_text)
    )
    redacted_rows = redacted_rows.select(
        when(isnull("clean"), col("row")).otherwise(updated_row).alias("row")
    )
    return (
        keyed_rows.where("NOT suspect")
        .select("row.*")
        .union(redacted_rows.select("row.*"))
    )


def _redact_spans(text_bytes: Column, spans: Column, marker: str) -> Column:
    """Replace spans with ``marker``, merging those that overlap or are adjacent.

    With starts and ends sorted independently, text is retained exactly where an end precedes the next start.
    """
    starts = array_append(
        array_sort(spans["start_byte"]), length(text_bytes).cast("long")
    )
    ends = array_prepend(array_sort(spans["end_byte"]), lit(0).cast("long"))
    gaps = zip_with(
        ends,
        starts,
        lambda gap_start, gap_end: struct(
            gap_start.alias("low"), (gap_end - gap_start).alias("size")
        ),
    )
    retained_gaps = F.filter(
        gaps,
        lambda gap, index: (gap["size"] > 0) | (index == 0) | (index == size(spans)),
    )
    parts = transform(
        retained_gaps,
        lambda gap: text_bytes.substr(gap["low"] + 1, gap["size"]).cast("string"),
    )
    return array_join(parts, marker)
