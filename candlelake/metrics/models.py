"""Metric models that define the measures and dimensions of each Silver table."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, count, lit, try_divide

from candlelake.datasets import OHLCV, SYMBOLS, Dataset


@dataclass(frozen=True)
class Measure:
    """An aggregate of a Silver ``column``, aliased as ``output``."""

    kind: Literal["count", "sum", "avg", "max", "min"]
    column: str | None
    output: str

    def aggregate(self) -> Column:
        """Return the expression that computes this measure directly from Silver rows."""
        if self.kind == "count":
            return count("*").alias(self.output)
        return call_function(self.kind, col(self.column)).alias(self.output)

    def parts(self) -> dict[str, tuple[str, Column]]:
        """Map each partial aggregate's name to its merge function and per-row input expression."""
        if self.kind == "count":
            return {self.output: ("sum", lit(1))}
        value = col(self.column)
        if self.kind == "avg":
            return {
                self.output: ("sum", value),
                f"{self.output}_count": ("sum", value.isNotNull().cast("int")),
            }
        return {self.output: (self.kind, value)}

    def from_parts(self) -> Column:
        """Return the expression that computes the final value from the merged partial aggregates."""
        if self.kind == "count":
            return coalesce(self.output, lit(0)).alias(self.output)
        if self.kind == "avg":
            return try_divide(self.output, f"{self.output}_count").alias(self.output)
        return col(self.output)


@dataclass(frozen=True)
class Dimension:
    """A Silver column to group or filter by."""

    column: str
    kind: Literal["string", "number", "time"]


@dataclass(frozen=True, eq=False)
class Model:
    """The measures and dimensions of one Silver table. Requests reference them as ``Model.member``."""

    name: str
    dataset: Dataset
    measures: Mapping[str, Measure]
    dimensions: Mapping[str, Dimension]


BARS_MODEL = Model(
    name="Ohlcv",
    dataset=OHLCV,
    measures={
        "count": Measure("count", None, "row_count"),
        "totalVolume": Measure("sum", "volume", "total_volume"),
        "avgClose": Measure("avg", "close", "avg_close"),
        "maxClose": Measure("max", "close", "max_close"),
        "minClose": Measure("min", "close", "min_close"),
    },
    dimensions={
        "symbol": Dimension("symbol", "string"),
        "time": Dimension("time", "time"),
        "close": Dimension("close", "number"),
    },
)

COMPANIES_MODEL = Model(
    name="Symbols",
    dataset=SYMBOLS,
    measures={"count": Measure("count", None, "row_count")},
    dimensions={
        "symbol": Dimension("symbol", "string"),
        "organName": Dimension("organ_name", "string"),
    },
)

MODELS = {model.name: model for model in (BARS_MODEL, COMPANIES_MODEL)}
