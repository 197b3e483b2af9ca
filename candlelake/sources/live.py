"""A provider that calls a rate-limited API from the executors."""

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any, Protocol

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, sha2, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from candlelake.datasets import OHLCV, SYMBOLS, build_schema
from candlelake.errors import UsageError
from candlelake.session import materialize, new_scratch_folder
from candlelake.sources.task_folder import TaskFolder

Records = pd.DataFrame | Sequence[Mapping[str, Any]]

# ``called_at`` and ``free_at`` (when the lane may call again) are null for requests that needed no API call.
CALL_SCHEMA = build_schema(
    run_id=LongType(),
    symbol=StringType(),
    answer_id=StringType(),
    lane=IntegerType(),
    called_at=DoubleType(),
    free_at=DoubleType(),
    row_count=LongType(),
    is_quota=BooleanType(),
    message=StringType(),
)

_ARGUMENTS = ("symbol", "start_date", "end_date", "bar_interval", "row_budget")

INTERRUPTED_CALL_MESSAGE = "the task was lost while this call was under way"
REVERSED_RANGE_MESSAGE = "the range ends before it starts"


class QuotaExceeded(Exception):
    """Raised by a client when it hits the provider's rate limit."""


class Client(Protocol):
    """Adapter around a vendor library for one API key. Must be picklable, because it is sent to an executor."""

    def bars(
        self, symbol: str, start: date, end: date, interval: str, count: int
    ) -> Records:
        """Return the last ``count`` bars for a symbol between ``start`` and ``end``."""

    def listing(self) -> Records:
        """Return all listed companies."""


class Clock:
    """Injectable wrapper around wall-clock time and sleep."""

    def now(self) -> float:
        return time.time()

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


@dataclass(frozen=True, eq=False)
class LiveProvider:
    """Calls a provider's API within its rate limit, at most once per request.

    Rate limits apply per API key, so each of the ``clients`` gets one lane: a task that processes its share of each
    run's requests sequentially, sleeping between calls. On a rate limit error, the lane skips the rest of that run and
    backs off for ``quota_seconds``. Requests for the same bars share one response. ``extra_columns`` declares the types
    of additional raw columns; undeclared columns are stored as strings.

    Each response is persisted on arrival, and long request lists land in chunks of ``calls_per_portion`` calls per
    key, so a killed load loses at most its in-flight calls.
    """

    name: str
    clients: Sequence[Client]
    extra_columns: StructType = field(default_factory=StructType)
    quota_seconds: float = 60.0
    calls_per_portion: int = 200
    clock: Clock = field(default_factory=Clock)
    _free_at: dict[int, float] = field(default_factory=dict, init=False, repr=False)

    @property
    def portion_size(self) -> int:
        return self.calls_per_portion * len(self.clients)

    def fetch(
        self, requests: DataFrame, cache_folder: str | None = None
    ) -> "LiveDelivery":
        spark = requests.sparkSession
        if spark.conf.get("spark.speculation", "false") == "true":
            raise UsageError(
                "turn spark.speculation off: two copies of a lane would call at twice the pace"
            )
        response_cache = TaskFolder(spark, cache_folder or new_scratch_folder(spark))
        lane = _Lane(
            self,
            TaskFolder(spark, new_scratch_folder(spark)),
            response_cache,
            dict(self._free_at),
        )
        # Store an empty response so the folder has a schema even if every call fails.
        lane.store_answer("none", [])
        num_lanes = len(self.clients)
        cache_key = sha2(to_json(struct(*_ARGUMENTS)), 224)
        calls = materialize(
            requests.repartitionById(
                num_lanes,
                pmod(F.hash("run_id").cast("long") + col("pos"), num_lanes).cast("int"),
            )
            .sortWithinPartitions("started_at", "run_id", "pos")
            .select(
                "run_id",
                "pos",
                *_ARGUMENTS,
                "sleep_seconds",
                cache_key.alias("answer_id"),
            )
            .mapInArrow(lane.work_through, CALL_SCHEMA)
        )
        self._free_at.update(calls.groupBy("lane").max("free_at").dropna().collect())
        return LiveDelivery(calls, response_cache.path)

    def listing(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            to_raw_table(self.clients[0].listing(), SYMBOLS.raw_schema)
        )


@dataclass(frozen=True, eq=False)
class LiveDelivery:
    """The persisted result of a fetch. ``calls`` has one ``CALL_SCHEMA`` row per processed request."""

    calls: DataFrame
    answers_folder: str

    @property
    def failures(self) -> DataFrame:
        return self.calls.where(col("message").isNotNull()).select(
            "run_id", "symbol", "is_quota", "message"
        )

    def with_row_counts(self, requests: DataFrame) -> DataFrame:
        return requests.join(
            self.calls.select("run_id", "symbol", "row_count"),
            ["run_id", "symbol"],
            "left",
        )

    def bars(self, requests: DataFrame, passthrough_columns: list[str]) -> DataFrame:
        responses = requests.sparkSession.read.parquet(
            self.answers_folder, mergeSchema=True
        )
        processed_requests = requests.join(
            self.calls.select("run_id", "symbol", "answer_id"), ["run_id", "symbol"]
        )
        keyed_requests = processed_requests.select(
            col("answer_id").alias("_answer_id"),
            struct(*passthrough_columns).alias("_request"),
        )
        joined = responses.join(keyed_requests, "_answer_id").drop("_answer_id")
        return joined.withColumns(
            {name: col("_request")[name] for name in passthrough_columns}
        ).drop("_request")


@dataclass
class _Lane:
    """The executor-side worker of a fetch.

    A write-ahead record is stored in ``receipts`` before each call and updated afterwards. When Spark retries a
    lost task, the lane replays these records instead of calling the API again. An interrupted call is reported
    as failed and left for the next load to retry.
    """

    provider: LiveProvider
    receipts: TaskFolder
    answers: TaskFolder
    free_at: dict[int, float]

    def work_through(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rate_limited_run_id = None
        for batch in batches:
            calls = []
            for request in batch.to_pylist():
                if request["run_id"] != rate_limited_run_id:
                    calls.append(self._answer_once(request))
                    rate_limited_run_id = (
                        request["run_id"] if calls[-1]["is_quota"] else None
                    )
            yield pa.RecordBatch.from_pylist(calls, to_arrow_schema(CALL_SCHEMA))

    def _answer_once(self, request: dict[str, Any]) -> dict[str, Any]:
        request_key = f"{request['run_id']}-{request['pos']}"
        lane_id = TaskContext.get().partitionId()
        call = {key: request[key] for key in ("run_id", "symbol", "answer_id")} | {
            "lane": lane_id,
            "is_quota": False,
        }
        if request["row_budget"] is None:
            return call | {"message": REVERSED_RANGE_MESSAGE}
        call_json = self.receipts.get(request_key)
        if call_json is None:
            if cached_response := self.answers.get(f"{request['answer_id']}.parquet"):
                return call | {
                    "row_count": pq.read_metadata(
                        pa.BufferReader(cached_response)
                    ).num_rows
                }
            clock = self.provider.clock
            delay = max(0.0, request["sleep_seconds"])
            clock.sleep(max(0.0, self.free_at.get(lane_id, 0.0) - clock.now()))
            call |= {"called_at": clock.now(), "free_at": clock.now() + delay}
            self.receipts.put(
                request_key,
                json.dumps(call | {"message": INTERRUPTED_CALL_MESSAGE}).encode(),
            )
            call |= self._call(self.provider.clients[lane_id], request)
            call["free_at"] = clock.now() + max(
                delay, self.provider.quota_seconds if call["is_quota"] else 0.0
            )
            self.receipts.put(request_key, call_json := json.dumps(call).encode())
        call = json.loads(call_json)
        self.free_at[lane_id] = call["free_at"]
        return call

    def _call(self, client: Client, request: dict[str, Any]) -> dict[str, Any]:
        try:
            records = client.bars(*(request[key] for key in _ARGUMENTS))
            return {"row_count": self.store_answer(request["answer_id"], records)}
        except (QuotaExceeded, SystemExit) as exc:
            # Some vendor libraries report a rate limit by exiting the process.
            return {"is_quota": True, "message": str(exc)}
        except Exception as exc:
            return {"message": str(exc)}

    def store_answer(self, cache_key: str, records: Records) -> int:
        table = to_raw_table(
            records, StructType([*OHLCV.raw_schema, *self.provider.extra_columns])
        )
        buffer = pa.BufferOutputStream()
        pq.write_table(
            table.append_column("_answer_id", pa.repeat(cache_key, len(table))), buffer
        )
        self.answers.put(f"{cache_key}.parquet", buffer.getvalue().to_pybytes())
        return len(table)


def to_raw_table(records: Records, schema: StructType) -> pa.Table:
    """Convert a response to an Arrow table: the ``schema`` columns cast to their types, then all others as strings.

    Nanosecond timestamps, which Spark cannot read, are floored to microseconds. A value that cannot be cast to
    its declared type raises an error, which fails only that request.
    """
    # The object dtype keeps integers from becoming floats in a column that is missing from some records.
    pdf = (
        records
        if isinstance(records, pd.DataFrame)
        else pd.DataFrame(records, dtype=object)
    )
    columns = {}
    for column in to_arrow_schema(schema):
        values = (
            pa.array(pdf[column.name])
            if column.name in pdf and len(pdf)
            else pa.nulls(len(pdf))
        )
        if pa.types.is_timestamp(values.type):
            values = pc.floor_temporal(pc.local_timestamp(values), unit="microsecond")
        columns[column.name] = values.cast(column.type)
    for name in pdf.columns.difference(schema.names, sort=False):
        columns[str(name)] = pa.array(pdf[name].astype("string"), pa.string())
    return pa.table(columns)
