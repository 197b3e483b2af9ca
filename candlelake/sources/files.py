"""Helpers for small control files and folder listings, using the same Hadoop filesystems as Spark.

No function here deletes a caller-supplied path. The two that delete a folder generate its path themselves.
"""

import secrets
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def get_hadoop_setting(spark: SparkSession, name: str) -> str | None:
    """Return a Hadoop setting from the session or the cluster's configuration files."""
    return _hadoop_conf(spark).get(name)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its filesystem scheme."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path as a percent-encoded URI."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a local disk or network mount, rather than in HDFS or an object store."""
    return qualify_path(spark, path).startswith("file:")


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isFile()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch the paths from the JVM as one string, since a Py4J call per path would take longer than the listing.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{secrets.token_hex(8)}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    filesystem, source = _get_filesystem_and_path(spark, path)
    destination = _get_filesystem_and_path(spark, new_path)[1]
    if filesystem.exists(destination):
        raise FileExistsError(new_path)
    if not filesystem.rename(source, destination):
        raise OSError(f"could not rename {path} to {new_path}")


@contextmanager
def working_folder(
    spark: SparkSession, parent: str, hidden: bool = False
) -> Iterator[str]:
    """Yield a unique folder path under ``parent``. The folder is deleted if the block succeeds and kept if it fails.

    A ``hidden`` folder is ignored by readers of ``parent``.
    """
    folder = f"{parent}/{'.' if hidden else ''}work-{secrets.token_hex(8)}"
    yield folder
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.delete(hadoop_path, True)


def new_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under ``parent`` and return its path. The folder is deleted when the application exits."""
    folder = f"{parent}/work-{secrets.token_hex(8)}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder
