"""Answering a whole table of saved requests with one pass over each Silver table.

The requests stay data. There are groups for each set of columns that some request slices or filters by, and each
request is joined to its set. So neither the plan nor the number of jobs grows with the number of requests. Only the
finest sets are summed up from Silver, and the others from their groups.
"""

import json
import logging
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    explode_outer,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlelake.functions.intervals import GRAINS, period_start
from candlelake.metrics.answers import (
    DIRECTIONS,
    condition,
    merged_parts,
    parts_by_columns,
)
from candlelake.metrics.models import MODELS, Dimension, Model
from candlelake.metrics.requests import OPERATORS, RequestError, parse_request
from candlelake.session import materialize, ship_package
from candlelake.sources.parquet import no_rows, write_folder

log = logging.getLogger(__name__)

ANSWER_SCHEMA = """
    request_id BIGINT, status STRING, reason STRING,
    symbol STRING, time TIMESTAMP_NTZ, close DOUBLE, organ_name STRING,
    row_count BIGINT, total_volume BIGINT, avg_close DOUBLE, max_close DOUBLE, min_close DOUBLE
"""

# ``detail`` lists the columns that a request needs, with commas. It is ``refined`` if it has a filter or a grain.
_REVIEW_SCHEMA = """
    reason STRING, model STRING, detail STRING, slices ARRAY<STRING>, outputs ARRAY<STRING>, refined BOOLEAN,
    grain STRING, filters ARRAY<STRUCT<name: STRING, operator: STRING, texts: ARRAY<STRING>>>,
    sort_keys ARRAY<STRUCT<priority: INT, name: STRING, direction: STRING>>, row_limit DOUBLE
"""
_TYPES = {"string": "string", "number": "double", "time": "timestamp_ntz"}

# Groups are joined to the requests, and cut to their limits, in so many shares, and so never all meet in one task.
_SHARES = 256
_JOINED_ON = ["detail", "share"]


def review_requests(saved: DataFrame) -> DataFrame:
    """For each ``(request_id, json_text)``, the ``reason`` why it is rejected, or else what it asks for."""
    ship_package(saved.sparkSession)

    @pandas_udf("string")
    def review(texts: pd.Series) -> pd.Series:
        return pd.Series([json.dumps(_review(text)) for text in texts], dtype="string")

    reviews = saved.select(
        "request_id", from_json(review("json_text"), _REVIEW_SCHEMA).alias("review")
    )
    return reviews.select("request_id", "review.*")


def _review(text: str | None) -> dict[str, object]:
    try:
        request = parse_request(text)
    except RequestError as problem:
        return {"reason": str(problem)}
    slices = [each.column for each in request.dimensions]
    grain = next(filter(None, request.dimensions.values()), None)
    sort_keys = enumerate(
        request.full_order.items() if request.limit is not None else ()
    )
    return {
        "model": request.model.name,
        "detail": ",".join(
            sorted({*slices, *(test.dimension.column for test in request.filters)})
        ),
        "slices": slices,
        "outputs": [measure.output for measure in request.measures],
        "refined": bool(request.filters or grain),
        "grain": grain,
        "filters": [
            {
                "name": test.dimension.column,
                "operator": test.operator,
                "texts": list(map(str, test.values)),
            }
            for test in request.filters
        ],
        "sort_keys": [
            {"priority": place, "name": name, "direction": way}
            for place, (name, way) in sort_keys
        ],
        "row_limit": request.limit,
    }


def answer_saved(
    saved: DataFrame, silver: Mapping[str, DataFrame], rejections: str | None = None
) -> DataFrame:
    """The answers to all requests in ``ANSWER_SCHEMA``, given each model's Silver rows by the model's name.

    Members that a request does not name are null. A rejected request has one row, with its reason. If ``rejections``
    names a new folder, every ``(request_id, reason)`` is stored there too.
    """
    reviewed = materialize(review_requests(saved))
    rejected = reviewed.where(col("reason").isNotNull()).select("request_id", "reason")
    if rejections is not None and (count := write_folder(rejected, rejections)):
        log.warning(
            "%d requests are rejected; the reasons are in %s", count, rejections
        )

    answers = no_rows(saved.sparkSession, StructType.fromDDL(ANSWER_SCHEMA))
    answers = answers.unionByName(
        rejected.withColumn("status", lit("rejected")), allowMissingColumns=True
    )
    # However many requests there are, a model has only so many sets of columns and so many sort keys.
    keyed = reviewed.dropna(subset="model").withColumn(
        "key", explode_outer("sort_keys")
    )
    needs = (
        collect_set("detail"),
        collect_set("key"),
        bool_or("refined"),
        F.count("row_limit"),
    )
    for name, details, sort_keys, any_refined, limits in (
        keyed.groupBy("model").agg(*needs).collect()
    ):
        model = MODELS[name]
        requests = reviewed.where(col("model") == name)
        rows = _answer_model(
            model, silver[name], requests, sorted(details), any_refined
        )
        rows = _within_limits(rows, sorted(sort_keys)) if limits else rows
        answers = answers.unionByName(
            rows.drop("sort_keys", "row_limit"), allowMissingColumns=True
        )
    return answers


def _answer_model(
    model: Model, rows: DataFrame, requests: DataFrame, details: list[str], refine: bool
) -> DataFrame:
    levels = {detail: set(filter(None, detail.split(","))) for detail in details}
    used = [
        each
        for each in model.dimensions.values()
        if any(each.column in level for level in levels.values())
    ]
    measures = model.measures.values()
    groups = parts_by_columns(rows, measures, levels, "detail")
    # Unlike a remainder, a mask is never null. The join's test for nulls would keep the roll-up from reusing a shuffle.
    share = xxhash64("detail", *(each.column for each in used)).bitwiseAND(_SHARES - 1)
    groups = groups.withColumn("share", share)
    groups = groups.join(
        requests.withColumn("share", explode(sequence(lit(0), lit(_SHARES - 1)))),
        _JOINED_ON,
    )
    if refine:
        refined = _refined(
            groups.where("refined"), requests.where("refined"), model, used
        )
        groups = groups.where("NOT refined").select(refined.columns).union(refined)
    return groups.select(
        "request_id",
        "sort_keys",
        "row_limit",
        lit("ok").alias("status"),
        *(dimension.column for dimension in used),
        *(
            when(array_contains("outputs", each.output), each.from_parts()).alias(
                each.output
            )
            for each in measures
        ),
    )


def _refined(
    groups: DataFrame, requests: DataFrame, model: Model, dimensions: list[Dimension]
) -> DataFrame:
    """Filter each request's groups and merge them into its slices. A total keeps its row even if nothing passes."""

    def sliced(dimension: Dimension) -> Column:
        value = col(dimension.column)
        grains = GRAINS if dimension.kind == "time" else {}
        periods = (
            when(col("grain") == grain, period_start(value, unit))
            for grain, unit in grains.items()
        )
        return when(
            array_contains("slices", dimension.column), coalesce(*periods, value)
        ).alias(dimension.column)

    passing = groups.where(
        forall(
            "filters",
            lambda test: coalesce(*(_passes(test, each) for each in dimensions)),
        )
    )
    with_totals = passing.unionByName(
        requests.where(size("slices") == 0), allowMissingColumns=True
    )
    by_slice = with_totals.groupBy(
        "request_id", "outputs", "sort_keys", "row_limit", *map(sliced, dimensions)
    )
    return by_slice.agg(*merged_parts(model.measures.values()))


def _passes(test: Column, dimension: Dimension) -> Column:
    """Whether a group passes a filter, or null if the filter is on another dimension."""
    column = col(dimension.column)
    values = test["texts"].cast(f"array<{_TYPES[dimension.kind]}>")

    def holds(operator: str, count: int | None) -> Column:
        if count is not None:
            return condition(
                operator, column, [values[place] for place in range(count)]
            )
        quantifier = forall if operator == "notEquals" else exists
        return quantifier(values, lambda value: condition(operator, column, [value]))

    suitable = {
        name: count
        for name, (count, kinds) in OPERATORS.items()
        if dimension.kind in kinds
    }
    cases = (
        when(test["operator"] == name, holds(name, count))
        for name, count in suitable.items()
    )
    return when(test["name"] == dimension.column, coalesce(*cases))


def _within_limits(rows: DataFrame, sort_keys: list[tuple[int, str, str]]) -> DataFrame:
    """Keep the first rows of the requests that have a limit. A sort key is null for the requests that lack it."""
    order = [col("request_id")]
    for priority, name, direction in sort_keys:
        key = get("sort_keys", priority)
        applies = (key["name"] == name) & (key["direction"] == direction)
        order.append(DIRECTIONS[direction](when(applies, col(name))))
    limited = rows.where(isnotnull("row_limit"))
    for share in ([pmod(xxhash64(*rows.columns), _SHARES)], []):
        place = row_number().over(
            Window.partitionBy("request_id", *share).orderBy(*order)
        )
        limited = (
            limited.withColumn("place", place)
            .where(col("place") <= col("row_limit"))
            .drop("place")
        )
    return rows.where(isnull("row_limit")).union(limited)
