"""Spark session defaults, scoped tuning, and shared scratch storage for intermediate results."""

import io
import math
import tempfile
import threading
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, spark_partition_id, when, xxhash64

from candlelake.errors import UsageError
from candlelake.sources import files

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A bar takes twenty times its Parquet size in sort memory, so Spark's default 128 MB splits are too large.
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_SETTINGS = {
    _MAX_PARTITION_BYTES_KEY: "16m",
    "spark.sql.files.openCostInBytes": "256k",
}

# Sorting this many bars takes about 100 MB, regardless of file compression. Their shuffle size is smallest when they
# are ordered by time, as a hot symbol's bars are in the shuffle before a write.
ROWS_PER_SORT = 500_000
_SHUFFLE_BYTES_PER_SORT = "12m"
_BYTES_WORTH_A_COUNT = 1 << 20
_SPLITS_WORTH_A_COUNT = 4

# A task may exceed ROWS_PER_SORT up to this limit, which fits a row group of the size that Arrow writes.
_MAX_ROWS_PER_SORT = 1_200_000

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_shipping = threading.Lock()
_tuning = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
# For each bounded setting: the session's original value, followed by the bounds of all active contexts.
_conf_bounds: dict[tuple[SparkSession, str], list[str | None]] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. Results do not depend on them, so any session works."""
    spark = (
        SparkSession.builder.appName("candlelake")
        .config(map=DEFAULT_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )
    for key, value in (_listing_settings(spark) | _SMALL_SPLIT_SETTINGS).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Like ``overridden``, but skip settings that are explicitly set on the session.

    Contexts may overlap across threads. Each setting is reference-counted and unset when its last context exits.
    """
    with _tuning:
        acquired_keys = [
            key
            for key in settings
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            _conf_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _tuning:
            for key in acquired_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def _bounded_conf(
    spark: SparkSession, key: str, bound: str, strictest: Callable[..., str | None]
) -> Iterator[None]:
    """Temporarily set a size or count to the ``strictest`` of ``bound``, the session value and other active bounds."""
    parse_byte_string = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes

    def apply_strictest_bound() -> None:
        if (
            value := strictest(
                filter(None, bounds), key=parse_byte_string, default=None
            )
        ) is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

    with _tuning:
        bounds = _conf_bounds.setdefault((spark, key), [spark.conf.get(key, None)])
        bounds.append(bound)
        apply_strictest_bound()
    try:
        yield
    finally:
        with _tuning:
            del bounds[bounds.index(bound, 1)]
            apply_strictest_bound()
            if len(bounds) == 1:
                del _conf_bounds[spark, key]


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Run partition discovery as one job with a few tasks per core, instead of one task per folder."""
    return tuned(spark, _listing_settings(spark))


def _listing_settings(spark: SparkSession) -> dict[str, str]:
    return {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "8",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * core_count(spark)
        ),
    }


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap input splits at a size a task can sort in a few hundred megabytes, overriding any larger session setting."""
    with _bounded_conf(
        spark,
        _MAX_PARTITION_BYTES_KEY,
        _SMALL_SPLIT_SETTINGS[_MAX_PARTITION_BYTES_KEY],
        min,
    ), tuned(spark, _SMALL_SPLIT_SETTINGS):
        yield


def count_rows_per_split(rows: DataFrame) -> list[int]:
    """Return the row count of each non-empty input split when scanning with ``small_splits``."""
    with small_splits(rows.sparkSession):
        return [
            row_count
            for _, row_count in rows.groupBy(spark_partition_id()).count().collect()
        ]


@contextmanager
def bounded_sorts(
    rows: DataFrame, key: Sequence[str] = (), sizes: Sequence[int] | None = None
) -> Iterator[DataFrame]:
    """Yield the scanned ``rows`` prepared for a sort by ``key``, so larger tables get more tasks, not larger ones.

    Scans and shuffles get one task per ``ROWS_PER_SORT`` rows, and AQE coalesces small partitions and splits skewed
    ones to about that size. A split cannot be smaller than a Parquet row group, so input with large row groups is
    repartitioned before sorting. If ``sizes`` is omitted, ``count_rows_per_split`` is run unless the table is tiny.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    with small_splits(spark):
        num_splits = rows.select("*").rdd.getNumPartitions()
        if sizes is None:
            is_tiny = (
                num_splits < min(num_cores, _SPLITS_WORTH_A_COUNT)
                or _estimate_size_bytes(rows) <= _BYTES_WORTH_A_COUNT
            )
            sizes = [] if is_tiny else count_rows_per_split(rows)
        num_tasks = math.ceil(sum(sizes) / ROWS_PER_SORT)
        num_shuffle_partitions = max(
            num_tasks, num_splits, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        with (
            (
                _bounded_conf(spark, _MIN_PARTITION_NUM_KEY, str(num_tasks), max)
                if num_tasks > num_cores
                else nullcontext()
            ),
            _bounded_conf(
                spark, _INITIAL_PARTITION_NUM_KEY, str(num_shuffle_partitions), max
            ),
            _bounded_conf(
                spark, _ADVISORY_PARTITION_SIZE_KEY, _SHUFFLE_BYTES_PER_SORT, min
            ),
        ):
            if num_tasks > num_cores and _has_oversized_partition(sizes):
                sizes = count_rows_per_split(rows)
            yield (
                _repartition_with_skew_handling(
                    rows, key or rows.columns, max(num_tasks, num_cores)
                )
                if _has_oversized_partition(sizes)
                else rows
            )


def _has_oversized_partition(sizes: Sequence[int]) -> bool:
    return any(row_count > _MAX_ROWS_PER_SORT for row_count in sizes)


def _repartition_with_skew_handling(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition by key, so that a window over the key needs no additional shuffle.

    Rows of skewed partitions are instead spread over all partitions, salted with a hash of their values and input
    split. The window then prunes them within each partition and shuffles the remaining rows.
    """
    partition_id = pmod(F.hash(*key), num_partitions)
    skewed_partition_ids = [
        index
        for index, row_count in rows.groupBy(partition_id).count().collect()
        if row_count > _MAX_ROWS_PER_SORT
    ]
    salt = (
        [
            when(
                partition_id.isin(skewed_partition_ids),
                xxhash64(*rows.columns, spark_partition_id()),
            )
        ]
        if skewed_partition_ids
        else []
    )
    return rows.repartition(num_partitions, *key, *salt)


def _estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which for a scan is the total size of its files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def core_count(spark: SparkSession) -> int:
    """Return the number of task slots, using the shuffle partition count as an estimate under dynamic allocation."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true":
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.sparkContext.defaultParallelism


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder for intermediate results: ``spark.checkpoint.dir``, which every executor can reach."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not spark_context.master.startswith("local"):
            raise UsageError(
                "set spark.checkpoint.dir to a folder that all executors can read and write"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="candlelake-"))
        checkpoint_dir = spark_context.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new temporary folder under the checkpoint folder. It lasts until the application ends."""
    return files.new_temp_folder(spark, get_checkpoint_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table that survives executor loss and lasts until the application ends."""
    return _write_and_reload(rows, new_scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table on exit. Intended for jobs that run repeatedly."""
    with files.working_folder(
        rows.sparkSession, get_checkpoint_folder(rows.sparkSession)
    ) as folder:
        yield _write_and_reload(rows, folder)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed on the executors."""
    package_path = Path(__file__).parent
    zip_name = f"{package_path.name}-sources.zip"
    is_zipped = not package_path.is_dir()
    with _shipping:
        if is_zipped or any(
            path.endswith(zip_name) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_file in sorted(package_path.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_path.parent))
        path = files.qualify_path(spark, f"{new_scratch_folder(spark)}/{zip_name}")
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
