"""Derive calendar-period bars, such as weekly and monthly, from a provider's daily bars."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when
from pyspark.sql.types import IntegralType

from candlelake.datasets import BAR_VALUES
from candlelake.functions.intervals import (
    CALENDAR_UNITS,
    period_start,
    estimate_row_limit,
)
from candlelake.operators.joins import join_on_keys
from candlelake.operators.ranking import max_row_per_key
from candlelake.plans.bars import ohlcv_aggregates
from candlelake.sources.providers import Delivery, Provider


@dataclass(frozen=True, eq=False)
class PeriodProvider:
    """Provider that serves weekly, monthly, quarterly and yearly bars by resampling the ``daily`` provider's bars.

    Each period covers only days within the requested range, and partial periods are included. Daily bars are
    deduplicated by keeping the maximum row. Extra raw columns are summed if they have an integral type and are null
    otherwise. Requests for other intervals are delegated to ``daily``.
    """

    daily: Provider

    @property
    def name(self) -> str:
        return self.daily.name

    @property
    def portion_size(self) -> int | None:
        return self.daily.portion_size

    def fetch(self, requests: DataFrame, staging_dir: str | None = None) -> Delivery:
        return _PeriodDelivery(
            self.daily.fetch(_to_daily_requests(requests), staging_dir)
        )

    def listing(self, spark: SparkSession) -> DataFrame:
        return self.daily.listing(spark)


@dataclass(frozen=True, eq=False)
class _PeriodDelivery:
    daily: Delivery

    @property
    def failures(self) -> DataFrame:
        return self.daily.failures

    def with_row_counts(self, requests: DataFrame) -> DataFrame:
        request_keys = ["run_id", "symbol"]
        counts = (
            self.bars(requests, request_keys)
            .groupBy(request_keys)
            .agg(count("*").alias("row_count"))
        )
        return join_on_keys(requests, counts, request_keys, "left").fillna(
            {"row_count": 0}
        )

    def bars(self, requests: DataFrame, passthrough_cols: list[str]) -> DataFrame:
        is_period = col("bar_interval").isin(*CALENDAR_UNITS)
        interval = col("_asked.bar_interval")
        time = col("time")
        period_requests = requests.where(is_period).withColumn(
            "_asked", struct("run_id", "symbol", "bar_interval")
        )
        series_keys = ["_asked", *passthrough_cols]
        daily_bars = self.daily.bars(
            _to_daily_requests(period_requests), series_keys
        ).where(time.isNotNull())
        extra_fields = daily_bars.drop(*series_keys, "time", *BAR_VALUES).schema
        integral_cols = [
            field.name
            for field in extra_fields
            if isinstance(field.dataType, IntegralType)
        ]
        period = coalesce(
            *(
                when(interval == unit, period_start(time, unit))
                for unit in CALENDAR_UNITS
            )
        )
        period_bars = (
            max_row_per_key(
                daily_bars, [*series_keys, "time"], [*BAR_VALUES, *integral_cols]
            )
            .groupBy(*series_keys, period.alias("time"))
            .agg(
                *ohlcv_aggregates(),
                *(F.sum(name).alias(name) for name in integral_cols)
            )
        )
        other_bars = self.daily.bars(requests.where(~is_period), passthrough_cols)
        return other_bars.unionByName(
            period_bars.drop("_asked"), allowMissingColumns=True
        )


def _to_daily_requests(requests: DataFrame) -> DataFrame:
    daily = requests.replace(list(CALENDAR_UNITS), "1D", "bar_interval")
    return daily.withColumn(
        "row_budget",
        estimate_row_limit(col("start_date"), col("end_date"), col("bar_interval")),
    )
