"""Storage paths and catalog table names for a lake."""

from dataclasses import dataclass

from candlelake.datasets import Dataset


@dataclass(frozen=True)
class Lake:
    """A lake under ``root``, which may be any URI that Spark can read and write.

    ::

        bronze/ohlcv/ingest_date=D/symbol=S/     raw bars, one partition per load
        bronze/symbols/ingest_date=D/            raw listing snapshots
        bronze/_manifests/DATASET/BATCH.json     one audit manifest per batch
        bronze/_answers/LOAD/ATTEMPT/            live provider responses, used to resume an interrupted load
        bronze/_revised/DATASET/ARCHIVE/N/       archived ingest dates, rewritten to exclude a retracted source
        silver/TABLE/                            deduplicated tables
        summaries/TABLE/                         summary tables maintained by streaming queries
        facts/TABLE/                             deduplicated facts underlying the summaries
        quarantine/ohlcv/                        bars from retracted sources
        runs/DATE/ATTEMPT/STEP.json              outcome of each step of a daily run
        checkpoints/JOB/                         streaming checkpoints

    A lake can be bootstrapped from an ``archive``, such as an export or a compacted copy: a directory with historical
    Bronze rows in the large tables ``bronze_ohlcv.parquet`` and ``bronze_symbols.parquet``. The archive is read in
    place and never modified. An ingest date partition in the lake supersedes all archived rows for that date.
    """

    root: str
    bronze_namespace: str = "bronze"
    silver_namespace: str = "silver"
    archive: str | None = None

    def path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))

    def bronze_folder(self, dataset: Dataset) -> str:
        return self.path("bronze", dataset.name)

    def manifest_folder(self, dataset: Dataset) -> str:
        return self.path("bronze", "_manifests", dataset.name)

    def checkpoint(self, job: str) -> str:
        return self.path("checkpoints", job)

    def bronze_table(self, dataset: Dataset) -> str:
        return f"{self.bronze_namespace}.{dataset.name}"

    def silver_table(self, dataset: Dataset) -> str:
        return f"{self.silver_namespace}.{dataset.name}"
