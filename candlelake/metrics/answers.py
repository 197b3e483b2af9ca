"""Execute metric requests by translating measures and dimensions into column expressions for Spark to plan."""

import operator
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    concat,
    desc_nulls_last,
    inline,
    lit,
    lower,
    struct,
    when,
)

from candlelake.functions.intervals import GRAINS, period_start
from candlelake.functions.times import within_dates
from candlelake.functions.values import all_of, any_of
from candlelake.lake import Lake
from candlelake.metrics.models import Measure
from candlelake.metrics.requests import Filter, MetricRequest, parse_request
from candlelake.plans.silver import read_silver

SORT_DIRECTIONS = {"asc": asc_nulls_last, "desc": desc_nulls_last}

_COMPARISONS = {
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}


def query_metrics(
    spark: SparkSession, lake: Lake, request: str | Mapping[str, Any]
) -> DataFrame:
    """Execute a JSON request against the lake's Silver tables. Raises ``RequestError`` if it is invalid."""
    parsed = parse_request(request)
    return execute_request(read_silver(spark, lake, parsed.model.dataset), parsed)


def execute_request(silver: DataFrame, request: MetricRequest) -> DataFrame:
    """Return one row per combination of dimension values, or exactly one row if the request has no dimensions."""
    filtered = silver.where(all_of(map(_filter_to_predicate, request.filters)))
    group_keys = [
        (
            period_start(col(dimension.column), GRAINS[grain]).alias(dimension.column)
            if grain
            else dimension.column
        )
        for dimension, grain in request.dimensions.items()
    ]
    if request.measures:
        result = filtered.groupBy(*group_keys).agg(
            *(measure.aggregate() for measure in request.measures)
        )
    else:
        result = filtered.select(*group_keys).distinct()
    if request.order or request.limit is not None:
        sort_keys = [
            SORT_DIRECTIONS[direction](name)
            for name, direction in request.full_order.items()
        ]
        result = result.orderBy(*sort_keys) if sort_keys else result
    return result if request.limit is None else result.limit(request.limit)


def _filter_to_predicate(test: Filter) -> Column:
    values = [
        (
            lit(value.isoformat()).cast("timestamp_ntz")
            if isinstance(value, datetime)
            else lit(value)
        )
        for value in test.values
    ]
    return build_predicate(test.operator, col(test.dimension.column), values)


def build_predicate(operator_name: str, column: Column, values: list[Column]) -> Column:
    """Build the predicate for a filter operator. Null values match only ``notSet``."""
    match operator_name:
        case "equals":
            return column.isin(values)
        case "notEquals":
            return ~column.isin(values)
        case "contains":
            return any_of(lower(column).contains(lower(value)) for value in values)
        case "inDateRange":
            return within_dates(column, *values)
        case "set":
            return column.isNotNull()
        case "notSet":
            return column.isNull()
    return _COMPARISONS[operator_name](column, values[0])


def aggregate_at_levels(
    df: DataFrame,
    measures: Collection[Measure],
    levels: Mapping[str, Mapping[str, Column]],
    level_col: str,
    preaggregate_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Aggregate the measures at several levels of detail (grouping sets) in a single pass over ``df``.

    Each level maps its output columns to expressions; the columns of other levels are null, and ``level_col`` holds
    the level's name. A level without columns is a grand total, which produces a row even if ``df`` is empty. If all
    levels derive from a coarse ``preaggregate_by`` grouping, its groups are replicated per level instead of the rows.
    """
    columns = dict.fromkeys(name for level in levels.values() for name in level)
    partials = partial_aggregate_at_levels(
        df, measures, levels, level_col, preaggregate_by
    )
    return partials.select(level_col, *columns, *map(Measure.from_parts, measures))


def merge_partial_aggregates(measures: Collection[Measure]) -> list[Column]:
    """Return the expressions that merge the measures' partial aggregates across rows or groups."""
    parts = (part for measure in measures for part in measure.parts().items())
    return [
        call_function(function, col(name)).alias(name) for name, (function, _) in parts
    ]


def partial_aggregate_at_levels(
    df: DataFrame,
    measures: Collection[Measure],
    levels: Mapping[str, Mapping[str, Column]],
    level_col: str,
    preaggregate_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Like ``aggregate_at_levels``, but return partial aggregates so that groups can be merged further."""
    parts = {
        name: part for measure in measures for name, part in measure.parts().items()
    }
    merge_exprs = merge_partial_aggregates(measures)
    df = df.withColumns({name: value for name, (_, value) in parts.items()})
    if preaggregate_by:
        df = df.groupBy(*preaggregate_by).agg(*merge_exprs)

    columns = list(dict.fromkeys(name for level in levels.values() for name in level))
    grouping_sets = [
        struct(
            lit(name).alias(level_col),
            *(level.get(column, lit(None)).alias(column) for column in columns),
        )
        for name, level in levels.items()
    ]
    exploded = df.select(inline(array(*grouping_sets)), *parts)
    return (
        _with_total_placeholders(exploded, levels, level_col)
        .groupBy(level_col, *columns)
        .agg(*merge_exprs)
    )


def partial_aggregate_by_columns(
    df: DataFrame,
    measures: Collection[Measure],
    levels: Mapping[str, set[str]],
    level_col: str,
) -> DataFrame:
    """Like ``partial_aggregate_at_levels``, but for levels defined as sets of column names.

    A level that is a strict subset of another is rolled up from the finer level's partial aggregates.
    """
    finest = [
        name
        for name, level in levels.items()
        if not any(level < other for other in levels.values())
    ]
    expressions = {
        name: {column: col(column) for column in sorted(levels[name])}
        for name in finest
    }
    partials = partial_aggregate_at_levels(df, measures, expressions, level_col)
    coarser = {name: level for name, level in levels.items() if name not in finest}
    if not coarser:
        return partials
    columns = sorted(set().union(*levels.values()))

    def build_rollup_keys(name: str) -> Column:
        source = min(
            (other for other in finest if levels[name] < levels[other]),
            key=lambda other: len(levels[other]),
        )
        values = (
            (col(column) if column in levels[name] else lit(None)).alias(column)
            for column in columns
        )
        return when(
            col(level_col) == source, array(struct(lit(name).alias(level_col), *values))
        ).otherwise(array())

    parts = [name for measure in measures for name in measure.parts()]
    exploded = partials.select(inline(concat(*map(build_rollup_keys, coarser))), *parts)
    rollups = (
        _with_total_placeholders(exploded, coarser, level_col)
        .groupBy(level_col, *columns)
        .agg(*merge_partial_aggregates(measures))
    )
    return partials.unionByName(rollups)


def _with_total_placeholders(
    df: DataFrame, levels: Mapping[str, Collection[str]], level_col: str
) -> DataFrame:
    """Add a null placeholder row, ignored by aggregates, per grand total so that its group exists for empty input."""
    for total_level in (name for name, level in levels.items() if not level):
        placeholder = df.sparkSession.range(1, numPartitions=1).select(
            lit(total_level).alias(level_col)
        )
        df = df.unionByName(placeholder, allowMissingColumns=True)
    return df
