"""File and directory operations on any storage Spark can read, via the Hadoop FileSystem API."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_OBJECT_STORE_SCHEMES = {"s3", "s3a", "gs", "wasb", "wasbs"}


class FileSystem:
    """Wrapper around the Hadoop file system at ``location``, for metadata and small I/O only."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = self._hadoop("Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)
        self._scheme = self._fs.getUri().getScheme()

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")

    def is_object_store(self) -> bool:
        """Return whether this is an object store, where directories are moved file by file."""
        return self._scheme in _OBJECT_STORE_SCHEMES

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, for use in path comparisons."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def modified_at(self, path: str) -> float | None:
        """Return a file's modification time in epoch seconds, or None if it does not exist."""
        if not self.exists(path):
            return None
        try:
            return self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000
        except Py4JJavaError as error:
            if _is_java_exception(error, "FileNotFoundException"):
                return None
            raise

    def names_in(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the directory is missing."""
        if not self.exists(directory):
            return []
        statuses = self._fs.listStatus(
            self._path(directory), self._hadoop("GlobFilter")(pattern)
        )
        return sorted(status.getPath().getName() for status in statuses)

    def fingerprint(self, directory: str, pattern: str = "*") -> tuple[int, int]:
        """Return the number of matching files and a hash of their names, sizes and mtimes."""
        if not self.exists(directory):
            return 0, 0
        statuses = self._fs.listStatus(
            self._path(directory), self._hadoop("GlobFilter")(pattern)
        )
        metadata = (
            (f.getPath().getName(), f.getLen(), f.getModificationTime())
            for f in statuses
        )
        return len(statuses), sum(map(hash, metadata))

    def reaches_into(self, pattern: str, directory: str) -> bool:
        """Return whether a path or glob can match a qualified ``directory`` or anything in it."""
        depth = directory.count("/") + 1
        expanded_patterns = self._hadoop("GlobExpander").expand(self.qualified(pattern))
        prefixes = ("/".join(path.split("/")[:depth]) for path in expanded_patterns)
        return any(
            self._hadoop("GlobPattern")(prefix).matches(directory)
            for prefix in prefixes
        )

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        target = self._path(destination)
        if self._fs.exists(target):
            raise FileExistsError(destination)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path(source), target):
            raise OSError(f"Could not move {source} to {destination}")

    def create_note(self, path: str, text: str = "") -> None:
        """Create a small text file, failing if it exists. Only one concurrent writer succeeds."""
        if self._scheme == "file":
            # Hadoop's check-then-create is not atomic for local files, so two runs could succeed.
            local_path = Path(self._fs.pathToFile(self._path(path)).getPath())
            local_path.parent.mkdir(parents=True, exist_ok=True)
            with local_path.open("x", encoding="utf-8") as file:
                file.write(text)
            return
        try:
            self._write(path, text, overwrite=False)
        except Py4JJavaError as error:
            if _is_java_exception(error, "FileAlreadyExistsException"):
                raise FileExistsError(path) from error
            raise

    def write_note(self, path: str, text: str = "") -> None:
        """Create or overwrite a small text file. Assumes a single writer."""
        self._write(path, text, overwrite=True)

    def _write(self, path: str, text: str, overwrite: bool) -> None:
        stream = self._fs.create(self._path(path), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, path: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_bytes(self, path: str, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` of a file, decompressing it based on its extension."""
        codecs = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._fs.getConf()
        )
        codec = codecs.getCodec(self._path(path))
        stream = self._fs.open(self._path(path))
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    @contextmanager
    def temporary_folder(
        self, parent: str, keep: Callable[[], bool] = lambda: False
    ) -> Iterator[str]:
        """Create a directory under ``parent`` and delete it on exit unless ``keep()`` is true."""
        temp_dir = (
            f"{parent}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            if not keep():
                self._fs.delete(self._path(temp_dir), True)


def _is_java_exception(error: Py4JJavaError, class_name: str) -> bool:
    return error.java_exception.getClass().getSimpleName() == class_name
