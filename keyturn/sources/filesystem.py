"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The optimizer's default size estimate for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1


class HadoopPath:
    """A path on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.text = path
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def extent(self) -> tuple[int, int]:
        """Return the file count and total size in bytes at or under this path."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files are added or, if this path is a file, when it is overwritten."""
        (file_count, total_bytes), status = self.extent(), self._fs.getFileStatus(
            self._path
        )
        return f"{file_count}x{total_bytes}x{status.getModificationTime() if status.isFile() else 0:x}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def matches(self, pattern: str) -> list[str]:
        """List the relative paths matching a glob pattern under this directory, which need not exist."""
        statuses = self._fs.globStatus(self._path_type(self._path, pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for status in statuses
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, target: HadoopPath) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"another job has written {target.text} meanwhile")

    def write_text(self, text: str) -> None:
        """Create a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        self._fs.rename(temp_path, self._path)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def set_modified(self, epoch_ms: int) -> None:
        self._fs.setTimes(self._path, epoch_ms, -1)

    def delete_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def delete(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def get_input_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of the input files of ``df``. Not suitable for tables with very many files."""
    return sorted(unquote(uri) for uri in df.inputFiles())


def estimate_input_bytes(df: DataFrame, unknown: int = _UNKNOWN_SIZE) -> int:
    """Estimate the total input size of ``df`` from optimizer statistics.

    Sources without statistics count as ``unknown`` bytes, which defaults to the maximum long value.
    """
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(i).computeStats().sizeInBytes())
        for i in range(leaf_nodes.size())
    )
    return sum(size if size < _UNKNOWN_SIZE else unknown for size in sizes)


def file_identity() -> Column:
    """Return a string column that identifies a row's source file and changes when the file is overwritten."""
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    return F.concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_ms)


def list_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map ``file_identity`` to URI for every non-empty data file at or under ``path``, without opening any."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return dict(files_df.select(file_identity(), "_metadata.file_path").collect())


def list_empty_files(spark: SparkSession, path: str) -> list[str]:
    """List the URIs of zero-byte files at or under ``path``, in the same format as ``list_files``."""
    all_uris = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True
    ).inputFiles()
    return sorted(
        {uri.replace(":///", ":/", 1) for uri in all_uris}
        - set(list_files(spark, path).values())
    )
