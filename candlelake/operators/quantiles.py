"""Exact medians of groups that are too large to hold in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, median, percentile_approx

from candlelake.operators.joins import join_on_keys


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the exact median of each group's non-null values, averaging the middle two for an even count.

    Spark's ``median`` holds every distinct value of a group in one task. To limit memory use, ``percentile_approx``
    first finds bounds on either side of the median, with a margin of a few times its rank error. Clamping values to
    these bounds preserves the median and leaves only about ``8 / accuracy`` of the values distinct.
    """
    df = df.select(*keys, value_col).where(col(value_col).isNotNull())
    margin = min(4 / accuracy, 0.5)
    bounds_df = df.groupBy(*keys).agg(
        percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_ends"
        )
    )
    clamped = least(greatest(col(value_col), col("_ends")[0]), col("_ends")[1])
    return (
        join_on_keys(df, bounds_df, keys)
        .groupBy(*keys)
        .agg(median(clamped).alias(output_col))
    )
