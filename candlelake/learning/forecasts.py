"""Next-day forecasts. Models are trained on dates before a cutoff and tested on dates on or after it.

To prevent look-ahead leakage, each row's features use only strictly earlier dates for the same symbol.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    lag,
    lit,
    log1p,
    row_number,
    when,
)

from candlelake.analytics.daily import symbol_history_window, with_returns
from candlelake.session import materialize

log = logging.getLogger(__name__)

MIN_HISTORY_DAYS = 20

# A move is large if the ratio of the close to the previous close is outside this range.
QUIET_RANGE = (0.97, 1.03)

# Clip absolute returns at this value so that one bad price does not dominate a symbol's features.
MOVE_CEILING = 0.1


@dataclass(frozen=True, eq=False)
class Forecast:
    """Test set predictions, with the mean squared errors of the model and a naive baseline on that set."""

    rows: DataFrame
    model_error: float | None
    baseline_error: float | None


def log_volume() -> Column:
    return log1p(greatest("volume", lit(0)))


def forecast_volumes(days: DataFrame, cutoff: date) -> Forecast:
    """Forecast daily log volume by linear regression on its moving averages. The baseline is the previous day's value."""
    labelled = days.select("symbol", "trade_date", log_volume().alias("actual"))
    labelled = labelled.withColumn(
        "baseline", lag("actual").over(symbol_history_window())
    )
    train, test = _build_train_test_sets(
        labelled, {"actual": (20, 1, 2, 5, 60, None)}, ["actual", "baseline"], cutoff
    )
    if train.isEmpty():
        predicted = col("features")[0]
    else:
        predicted = _fit_linear_expression(
            LinearRegression(labelCol="actual", regParam=1e-3, solver="normal"), train
        )
    predictions = test.withColumn("predicted", predicted).drop("features")
    return _evaluate_forecast(
        predictions, col("actual"), col("predicted"), col("baseline")
    )


def forecast_large_moves(days: DataFrame, cutoff: date) -> Forecast:
    """Predict large-move probability by logistic regression on recent moves. The baseline is the training base rate."""
    close_ratio = col("close") / col("prev_close")
    labelled = (
        with_returns(days)
        .withColumns(
            {
                "large_move": ~close_ratio.between(*QUIET_RANGE),
                "size": F.abs("daily_return"),
            }
        )
        .withColumn("label", col("large_move").cast("double"))
        .withColumn(
            "size",
            when(col("size") > MOVE_CEILING, MOVE_CEILING).otherwise(col("size")),
        )
    )
    train, test = _build_train_test_sets(
        labelled,
        {"label": (None, 20), "size": (1, 5, 20, None)},
        ["large_move", "label"],
        cutoff,
    )
    base_rate = train.agg(avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        probability = col("features")[0]
    else:
        probability = 1 / (
            1
            + exp(
                -_fit_linear_expression(
                    LogisticRegression(regParam=1e-3, tol=1e-4), train
                )
            )
        )
    predictions = test.select(
        "symbol", "trade_date", "large_move", probability.alias("probability")
    )
    return _evaluate_forecast(
        predictions,
        col("large_move").cast("double"),
        col("probability"),
        lit(base_rate).cast("double"),
    )


def _build_train_test_sets(
    labelled: DataFrame,
    lookbacks: Mapping[str, tuple[int | None, ...]],
    keep_columns: list[str],
    cutoff: date,
) -> tuple[DataFrame, DataFrame]:
    """Build features for rows with enough history and split them at ``cutoff``, which starts the test set.

    ``lookbacks`` maps columns to moving average window sizes in preceding trading days, with ``None`` for all prior
    history. The first element of ``features`` is the fallback prediction when a model cannot be trained.
    """
    features = [
        avg(name).over(
            symbol_history_window().rowsBetween(
                Window.unboundedPreceding if size is None else -size, -1
            )
        )
        for name, window_sizes in lookbacks.items()
        for size in window_sizes
    ]
    with_features = labelled.withColumns(
        {
            "features": array(*features),
            "day_number": row_number().over(symbol_history_window()),
        }
    )
    samples = materialize(
        with_features.where(col("day_number") > MIN_HISTORY_DAYS).select(
            "symbol", "trade_date", *keep_columns, "features"
        )
    )
    return samples.where(col("trade_date") < cutoff), samples.where(
        col("trade_date") >= cutoff
    )


def _fit_linear_expression(
    estimator: LinearRegression | LogisticRegression, train: DataFrame
) -> Column:
    """Fit a linear model and return it as a native column expression over ``features``, so Spark can use codegen."""
    model = estimator.fit(train.withColumn("features", array_to_vector("features")))
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))


def _evaluate_forecast(
    predictions: DataFrame, actual: Column, predicted: Column, baseline: Column
) -> Forecast:
    errors = predictions.agg(
        avg((predicted - actual) ** 2), avg((baseline - actual) ** 2)
    ).first()
    log.info("Mean squared error on the later period: model %s, baseline %s", *errors)
    return Forecast(predictions, *errors)
