"""Statistical tests that distinguish random tokens from words and identifiers, using only column expressions.

Each test's null hypothesis is that a token's characters were drawn uniformly at random from its encoding's alphabet.
Tokens for which it is rejected are filtered out, and the rest are treated as likely secret keys.
"""

import math
import string
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    cbrt,
    coalesce,
    col,
    count_distinct,
    desc,
    exp,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log10,
    log2,
    position,
    regexp_count,
    replace,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from candlelake.llm.corpus import evaluate_once

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase

# Character classes for the runs test. Words and identifiers switch class less often than keys do.
_CHARACTER_CLASSES = (_DIGITS, _LOWER, _UPPER, "+/_-")

# Pooled categories for a second uniformity test, since the per-character test has little power on short tokens.
_VOWELS = "aeiou"
_POOLS = (_DIGITS, _VOWELS, "".join(sorted(set(_LOWER) - set(_VOWELS))), _UPPER, "+/_-")

# P-values are floored at a minimum and rounded up to log-scale buckets, with this many steps per power of ten.
_STEPS_PER_DECADE, _LEAST_P_VALUE = 20, 1e-30


@dataclass(frozen=True)
class Encoding:
    name: str
    alphabet: str

    def shares(self, groups: tuple[str, ...]) -> list[float]:
        return [
            len(set(group) & set(self.alphabet)) / len(self.alphabet)
            for group in groups
        ]


# Supported key encodings, ordered by ascending alphabet size.
ENCODINGS = (
    Encoding("hex", _DIGITS + "abcdef"),
    Encoding("upper hex", _DIGITS + "ABCDEF"),
    Encoding("base32", _UPPER + "234567"),
    Encoding("base36", _DIGITS + _LOWER),
    Encoding("upper base36", _DIGITS + _UPPER),
    Encoding("base62", _UPPER + _LOWER + _DIGITS),
    Encoding("base64", _UPPER + _LOWER + _DIGITS + "+/"),
    Encoding("base64url", _UPPER + _LOWER + _DIGITS + "_-"),
)


def with_p_values(tokens: DataFrame) -> DataFrame:
    """Add the ``encoding`` of each ``token``, the p-value of each test, and the Bonferroni-combined ``p_value``.

    The encoding is the first whose alphabet contains all the token's characters. The encoding and p-values are null for
    numbers, words with no digit or camelCase boundary, null tokens and tokens that match no known alphabet.
    """
    token = col("token")
    encoding = col("encoding")
    is_candidate = token.rlike("[A-Za-z]") & token.rlike("[0-9]|[a-z][A-Z]")
    encoding_matches = (
        when(token.rlike(rf"\A[{enc.alphabet}]+\z"), _build_encoding_struct(enc))
        for enc in ENCODINGS
    )
    tests = {
        "p_symbols": _symbol_uniformity_p_value(token, encoding),
        "p_pools": _pool_uniformity_p_value(token, encoding),
        "p_runs": _runs(token, encoding),
        "p_serial": _serial_correlation_p_value(token, encoding),
    }
    tested_df = tokens.withColumn(
        "encoding", when(is_candidate, coalesce(*encoding_matches))
    )
    tested_df = tested_df.withColumns(
        {name: when(encoding.isNotNull(), test) for name, test in tests.items()}
    )
    combined_p_value = when(
        encoding.isNotNull(), least(len(tests) * least(*tests), lit(1.0))
    )
    return tested_df.withColumns(
        {"p_value": combined_p_value, "encoding": encoding["name"]}
    )


def _build_encoding_struct(encoding: Encoding) -> Column:
    class_probs = encoding.shares(_CHARACTER_CLASSES)
    pool_probs = encoding.shares(_POOLS)
    fields = {
        "name": encoding.name,
        "alphabet": encoding.alphabet,
        "pools": pool_probs,
        "pools_used": sum(prob > 0 for prob in pool_probs),
        "two_alike": sum(prob**2 for prob in class_probs),
        "three_alike": sum(prob**3 for prob in class_probs),
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _symbol_uniformity_p_value(token: Column, encoding: Column) -> Column:
    """Return the chi-squared p-value for all characters of the alphabet being equally frequent."""
    length = F.length(token)
    alphabet_size = F.length(encoding["alphabet"])
    counts = transform(
        split(encoding["alphabet"], ""),
        lambda symbol: length - F.length(replace(token, symbol)),
    )
    sum_of_squares = aggregate(
        counts, lit(0.0), lambda acc, count: acc + F.pow(count, 2)
    )
    return _chi_squared_tail(
        sum_of_squares * alphabet_size / length - length, alphabet_size - 1
    )


def _pool_uniformity_p_value(token: Column, encoding: Column) -> Column:
    """Return the chi-squared p-value for each character pool occurring in proportion to its share of the alphabet."""
    length = F.length(token)
    counts = (regexp_count(token, lit(f"[{pool}]")) for pool in _POOLS)
    terms = (
        try_divide(F.pow(count, 2), length * encoding["pools"][pool])
        for pool, count in enumerate(counts)
    )
    return _chi_squared_tail(
        reduce(add, map(zeroifnull, terms)) - length, encoding["pools_used"] - 1
    )


def _runs(token: Column, encoding: Column) -> Column:
    """Return the two-sided runs test p-value for the number of transitions between character classes."""
    num_pairs = F.length(token) - 1
    p_pair = encoding["two_alike"]
    p_triple = encoding["three_alike"]
    transitions = (
        regexp_count(
            token,
            lit("|".join(f"[{char_class}]+" for char_class in _CHARACTER_CLASSES)),
        )
        - 1
    )
    variance = num_pairs * p_pair * (1 - p_pair) + 2.0 * (num_pairs - 1) * (
        p_triple - p_pair * p_pair
    )
    return 2 * _normal_tail(
        F.abs(transitions - num_pairs * (1 - p_pair)) / sqrt(variance)
    )


def _serial_correlation_p_value(token: Column, encoding: Column) -> Column:
    """Return the two-sided p-value for lag-1 serial correlation between the characters' alphabet indices."""
    alphabet_size = F.length(encoding["alphabet"])

    def sum_lagged_products(token_bytes: Column) -> Column:
        def get_centred_index(pos: Column) -> Column:
            return (
                position(
                    token_bytes.substr(pos, lit(1)).cast("string"), encoding["alphabet"]
                )
                - (alphabet_size + 1) / 2
            )

        positions = sequence(lit(2), F.length(token_bytes))
        return aggregate(
            positions,
            lit(0.0),
            lambda acc, pos: acc + get_centred_index(pos - 1) * get_centred_index(pos),
        )

    product_sum = evaluate_once(token.cast("binary"), sum_lagged_products)
    return 2 * _normal_tail(
        F.abs(product_sum)
        / ((alphabet_size * alphabet_size - 1) / 12 * sqrt(F.length(token) - 1))
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail probability, following Wilson and Hilferty (1931)."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z: Column) -> Column:
    """Approximate the standard normal tail P(Z > z) to within 0.3%, following Börjesson and Sundberg (1979)."""

    def compute_tail(value: Column) -> Column:
        denominator = 0.661 * F.abs(value) + 0.339 * sqrt(value * value + 5.51)
        tail_prob = exp(-value * value / 2) / (math.sqrt(2 * math.pi) * denominator)
        return when(value >= 0, tail_prob).otherwise(1 - tail_prob)

    return evaluate_once(z, compute_tail)


def filter_random_tokens(
    tested_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Keep the rows from ``with_p_values`` that have an encoding and are not rejected as non-random.

    The Benjamini-Hochberg procedure limits the expected fraction of rejected tokens that are actually random to
    ``false_discovery_rate``. It runs separately for each encoding and power-of-two length band, so that highly
    significant long tokens do not set the threshold for short ones. Each distinct token counts once. Thresholds are
    computed from a fixed-size histogram of the p-values to avoid sorting them.
    """
    group_keys = ["encoding", "length_band"]
    p_value_bucket = floor(
        -_STEPS_PER_DECADE * log10(greatest("p_value", lit(_LEAST_P_VALUE)))
    )
    bucket_cols = {
        "length_band": floor(log2(F.length("token"))),
        "surprise": p_value_bucket,
    }
    bucketed_df = tested_df.where(isnotnull("encoding")).withColumns(bucket_cols)
    histogram_df = bucketed_df.groupBy(*group_keys, "surprise").agg(
        count_distinct("token").alias("tokens")
    )
    window = Window.partitionBy(*group_keys)
    cumulative_fraction = F.sum("tokens").over(
        window.orderBy(desc("surprise"))
    ) / F.sum("tokens").over(window)
    is_significant = (
        F.pow(10.0, -col("surprise") / _STEPS_PER_DECADE)
        <= false_discovery_rate * cumulative_fraction
    )
    flagged_df = histogram_df.withColumn("bar", when(is_significant, col("surprise")))
    thresholds_df = flagged_df.groupBy(*group_keys).agg(F.min("bar").alias("bar"))
    joined_df = bucketed_df.join(broadcast(thresholds_df), group_keys)
    return joined_df.where(isnull("bar") | (col("surprise") < col("bar"))).select(
        *tested_df.columns
    )
