"""Parse metric requests and validate them against the models.

A request is a JSON object with at least one measure or dimension. Everything else is optional::

    {"measures": ["Ohlcv.totalVolume"],
     "dimensions": ["Ohlcv.symbol"],
     "timeDimensions": [{"dimension": "Ohlcv.time", "granularity": "month", "dateRange": ["2025-01-01", "2025-06-30"]}],
     "filters": [{"member": "Ohlcv.close", "operator": "gte", "values": [10]}],
     "order": {"Ohlcv.totalVolume": "desc"},
     "limit": 5}
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from candlelake.errors import UsageError
from candlelake.functions.intervals import GRAINS
from candlelake.metrics.models import MODELS, Dimension, Measure, Model

_ALL_KINDS = ("string", "number", "time")

# Maps each filter operator to its number of values (None for one or more) and its supported dimension kinds.
OPERATORS = {
    "equals": (None, _ALL_KINDS),
    "notEquals": (None, _ALL_KINDS),
    "contains": (None, ("string",)),
    "gt": (1, ("number", "time")),
    "gte": (1, ("number", "time")),
    "lt": (1, ("number", "time")),
    "lte": (1, ("number", "time")),
    "inDateRange": (2, ("time",)),
    "set": (0, _ALL_KINDS),
    "notSet": (0, _ALL_KINDS),
}


class RequestError(UsageError):
    """Raised when a metric request is invalid."""


@dataclass(frozen=True)
class Filter:
    dimension: Dimension
    operator: str
    values: tuple[Any, ...]


@dataclass(frozen=True)
class MetricRequest:
    """A validated request. ``dimensions`` maps each dimension to its time grain, or to ``None`` for exact values."""

    model: Model
    measures: tuple[Measure, ...]
    dimensions: Mapping[Dimension, str | None]
    filters: tuple[Filter, ...]
    order: Mapping[str, str]
    limit: int | None

    @property
    def full_order(self) -> dict[str, str]:
        """Sort direction per output column, with dimensions as tiebreakers so that limits are deterministic."""
        return {
            **self.order,
            **{
                dim.column: "asc"
                for dim in self.dimensions
                if dim.column not in self.order
            },
        }


def parse_request(request: str | Mapping[str, Any] | None) -> MetricRequest:
    """Parse and validate a request given as a JSON string or a mapping. Repeated members are deduplicated."""
    body = _parse_body(request)
    resolver = _MemberResolver()
    measures = [
        resolver.measure(name) for name in _get_typed_list(body, "measures", str)
    ]
    dimensions = dict.fromkeys(
        resolver.dimension(name) for name in _get_typed_list(body, "dimensions", str)
    )
    filters = [
        _parse_filter(
            resolver.dimension(entry.get("member")),
            entry.get("operator"),
            entry.get("values", []),
        )
        for entry in _get_typed_list(body, "filters", Mapping)
    ]
    for entry in _get_typed_list(body, "timeDimensions", Mapping):
        dimension = resolver.dimension(entry.get("dimension"))
        grain = entry.get("granularity")
        if dimension.kind != "time" or grain not in (None, *GRAINS):
            raise RequestError(f"{entry['dimension']} has no granularity {grain!r}")
        if grain is not None:
            dimensions[dimension] = grain
        if "dateRange" in entry:
            filters.append(_parse_filter(dimension, "inDateRange", entry["dateRange"]))
    if not measures and not dimensions:
        raise RequestError("the request has no measure and no dimension")

    limit = body.get("limit")
    if limit is not None and (type(limit) is not int or limit < 0):
        raise RequestError(f"the limit is not a count: {limit!r}")
    order = _parse_order(body.get("order") or {}, resolver, [*measures, *dimensions])
    return MetricRequest(
        resolver.model,
        tuple(dict.fromkeys(measures)),
        dimensions,
        tuple(filters),
        order,
        limit,
    )


class _MemberResolver:
    """Resolves member names and checks that they all belong to the same model."""

    model: Model | None = None

    def find(self, name: Any) -> Measure | Dimension:
        model_name, _, member_name = str(name).partition(".")
        model = MODELS.get(model_name)
        member = model and {**model.measures, **model.dimensions}.get(member_name)
        if member is None:
            raise RequestError(f"unknown member {name!r}")
        if self.model not in (None, model):
            raise RequestError(
                f"the request mixes the models {self.model.name} and {model.name}"
            )
        self.model = model
        return member

    def measure(self, name: Any) -> Measure:
        if not isinstance(member := self.find(name), Measure):
            raise RequestError(f"{name} is a dimension, not a measure")
        return member

    def dimension(self, name: Any) -> Dimension:
        if not isinstance(member := self.find(name), Dimension):
            raise RequestError(f"{name} is a measure, not a dimension")
        return member


def _parse_body(request: str | Mapping[str, Any] | None) -> Mapping[str, Any]:
    try:
        body = json.loads(request) if isinstance(request, str) else request
    except (ValueError, RecursionError) as exc:
        raise RequestError(f"the request is not valid JSON: {exc}") from exc
    if not isinstance(body, Mapping):
        raise RequestError("the request is not a JSON object")
    return body


def _get_typed_list(body: Mapping[str, Any], key: str, entry_type: type) -> list[Any]:
    entries = [] if body.get(key) is None else body[key]
    if not isinstance(entries, list) or not all(
        isinstance(entry, entry_type) for entry in entries
    ):
        raise RequestError(
            f"{key} is not a list of {'names' if entry_type is str else 'objects'}"
        )
    return entries


def _parse_filter(dimension: Dimension, operator: Any, values: Any) -> Filter:
    arity, supported_kinds = OPERATORS.get(str(operator), (None, ()))
    if dimension.kind not in supported_kinds:
        raise RequestError(f"a {dimension.kind} dimension has no operator {operator!r}")
    if not isinstance(values, list) or (
        not values if arity is None else len(values) != arity
    ):
        raise RequestError(
            f"{operator} takes a list of {'one or more' if arity is None else arity} values"
        )
    parse_time = (
        date.fromisoformat if operator == "inDateRange" else datetime.fromisoformat
    )
    parse_value = {"string": str, "number": float, "time": parse_time}[dimension.kind]
    try:
        return Filter(dimension, operator, tuple(map(parse_value, values)))
    except (TypeError, ValueError, OverflowError) as exc:
        raise RequestError(f"bad value for {dimension.column}: {exc}") from exc


def _parse_order(
    order: Any, resolver: _MemberResolver, requested: list[Measure | Dimension]
) -> dict[str, str]:
    """Return the sort direction per output column, in priority order."""
    if not isinstance(order, Mapping):
        raise RequestError("order is not an object")
    directions = {}
    for name, direction in order.items():
        member = resolver.find(name)
        if member not in requested or direction not in ("asc", "desc"):
            raise RequestError(f"cannot order by {name} {direction}")
        directions[member.output if isinstance(member, Measure) else member.column] = (
            direction
        )
    return directions
