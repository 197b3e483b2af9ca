import subprocess
import sys
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from candlelake import UsageError
from candlelake.session import (
    materialize,
    materialized,
    overridden,
    get_checkpoint_folder,
    tuned,
)
from candlelake.sources import files
from candlelake.sources.task_folder import get_s3_options


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_cluster_requires_shared_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(UsageError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_materialized_deletes_only_its_own_table_on_exit(spark):
    persistent_df = materialize(spark.range(3))
    paths_before = set(Path(get_checkpoint_folder(spark)).iterdir())
    with materialized(persistent_df) as temp_df:
        assert temp_df.count() == 3
    assert set(Path(get_checkpoint_folder(spark)).iterdir()) == paths_before


def test_temp_lake_is_deleted_on_application_exit(tmp_path):
    script = f"""if True:
        from candlelake.session import build_session
        from candlelake.sources import export, files
        spark = build_session({{"spark.master": "local[1]", "spark.checkpoint.dir": "{tmp_path}"}})
        files.write_bytes(spark, export.working_lake(spark).path("note"), b"")
        spark.stop()
    """
    # Capturing output also waits for the JVM, which holds the pipes open until it exits.
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
    )
    assert not list(tmp_path.rglob("note"))


def test_tuned_keeps_config_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.minPartitionNum"
    with ExitStack() as first_context:
        first_context.enter_context(tuned(spark, {key: "2"}))
        with tuned(spark, {key: "2"}):
            first_context.close()
            assert spark.conf.get(key) == "2"
    assert spark.conf.get(key, None) is None


def test_tuned_respects_explicit_settings_and_restores_config_on_exit(spark):
    explicit_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.files.minPartitionNum"
    with overridden(spark, {explicit_key: "7"}), tuned(
        spark, {explicit_key: "1", unset_key: "2"}
    ):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("7", "2")
    assert spark.conf.get(unset_key, None) is None


def test_control_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "record")
    files.write_bytes(spark, path, b"first")
    with pytest.raises(FileExistsError):
        files.write_bytes(spark, path, b"second")
    assert files.read_bytes(spark, path) == b"first"


def test_task_s3_options_come_from_session_config(spark):
    # The endpoint and credentials are dummy test values.
    conf = {
        "fs.s3a.endpoint": "http://store.invalid:9000",
        "fs.s3a.access.key": "user",
        "fs.s3a.secret.key": "word",
    }
    with overridden(spark, conf):
        options = get_s3_options(spark)
    assert options == {
        "endpoint_override": "http://store.invalid:9000",
        "access_key": "user",
        "secret_key": "word",
    }
