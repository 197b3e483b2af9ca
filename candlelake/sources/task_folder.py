"""Read and write explicitly named files from Spark tasks, since Spark's writers cannot set file names."""

import secrets
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import unquote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

from candlelake.session import ship_package
from candlelake.sources import files

_BUFFER_BYTES = 1 << 16

# Maps Hadoop S3A config keys to the equivalent Arrow S3FileSystem options.
_S3_OPTIONS = {
    "fs.s3a.endpoint": "endpoint_override",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
}


def get_s3_options(spark: SparkSession) -> dict[str, str]:
    """Return Arrow S3FileSystem options derived from the session's Hadoop configuration."""
    settings = {
        option: files.get_hadoop_setting(spark, hadoop_key)
        for hadoop_key, option in _S3_OPTIONS.items()
    }
    return {option: value for option, value in settings.items() if value}


class TaskFolder:
    """A serializable handle to a shared folder, which executor tasks access through Arrow."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        files.make_folder(spark, path)
        self.path = path
        self._uri = files.to_uri(spark, path)
        self._s3_options = (
            get_s3_options(spark) if self._uri.startswith("s3a://") else None
        )

    @cached_property
    def _opened(self) -> fs.FileSystem:
        if self._s3_options is None:
            filesystem, folder = fs.FileSystem.from_uri(self._uri)
        else:
            filesystem = fs.S3FileSystem(**self._s3_options)
            folder = unquote(self._uri.removeprefix("s3a://"))
        return fs.SubTreeFileSystem(folder, filesystem)

    @contextmanager
    def writing(self, name: str) -> Iterator[NativeFile]:
        """Write a file atomically via a hidden temporary file, so a failed task never exposes partial output."""
        temp_name = f".draft-{secrets.token_hex(8)}"
        with self._opened.open_output_stream(
            temp_name, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        self._opened.move(temp_name, name)

    def reading(self, name: str) -> NativeFile:
        """Open a file as a raw byte stream, without decompression."""
        return self._opened.open_input_stream(name, compression=None)

    def put(self, name: str, content: bytes) -> None:
        with self.writing(name) as stream:
            stream.write(content)

    def get(self, name: str) -> bytes | None:
        """Return a file's contents, or ``None`` if it does not exist."""
        try:
            with self.reading(name) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def empty_files(self) -> list[str]:
        """List the names of non-hidden, zero-byte files, which Spark's readers skip."""
        empty_names = (
            entry.base_name
            for entry in self._opened.get_file_info(fs.FileSelector(""))
            if entry.size == 0
        )
        return [name for name in empty_names if not name.startswith(("_", "."))]
