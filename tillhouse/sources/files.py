"""File utilities for any file system that Spark supports."""

import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrameWriter, SparkSession


class Location:
    """A file or directory path, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._configuration = spark._jsc.hadoopConfiguration()
        self._system = self._hadoop_path.getFileSystem(self._configuration)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._hadoop_path)

    def modified_at(self) -> float:
        """Return the last modification time in seconds since the Unix epoch."""
        return (
            self._system.getFileStatus(self._hadoop_path).getModificationTime() / 1000
        )

    def age_seconds(self) -> float:
        return time.time() - self.modified_at()

    def mean_file_bytes(self) -> float:
        """Return the size of this file, or the mean size of the files in this directory."""
        summary = self._system.getContentSummary(self._hadoop_path)
        return summary.getLength() / max(summary.getFileCount(), 1)

    def names(self, pattern: str = r"[^_.].*") -> list[str]:
        """List the entries matching ``pattern``, sorted by name. The default skips files that Spark treats as hidden."""
        if not self.is_folder():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in entry_names if re.fullmatch(pattern, name))

    def first_line(self) -> str:
        """Read the file up to the first line feed, inferring the compression codec from its extension."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._configuration)
        codec = codec_factory.getCodec(self._hadoop_path)
        raw_stream = self._system.open(self._hadoop_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return self._java("java.util.Scanner")(stream, "UTF-8").findWithinHorizon(
                "[^\n]*", 0
            )

    def create(self, text: str = "") -> None:
        """Atomically create a small file. Fails if the file already exists."""
        temp_file = Location(
            self.spark, f"{self.path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        with closing(self._system.create(temp_file._hadoop_path, False)) as stream:
            stream.write(text.encode("utf-8"))
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target`` without overwriting. If both are directories, merge the files into ``target``."""
        if target.is_folder() and self.is_folder():
            for name in self.names():
                (self / name).move_to(target / name)
            return
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._hadoop_path.getParent())
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def until_exit(self, prefix: str) -> "Location":
        """Create a unique subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(temp_dir._hadoop_path)
        self._system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def temporary(self, prefix: str) -> Iterator["Location"]:
        """Yield a unique path in this directory and delete it recursively when the context exits."""
        temp_path = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_path
        finally:
            self._system.delete(temp_path._hadoop_path, True)


def write_partitions_to_paths(
    writer: DataFrameWriter,
    root: Location,
    partition_col: str,
    get_path: Callable[[str], Location],
) -> None:
    """Write each value of ``partition_col`` to the directory ``get_path(value)`` under ``root``, in a single job.

    Spark always names partition directories ``column=value``. To support other layouts, the data is written to a
    hidden staging directory and each completed partition is then moved to its target path.
    """
    with root.temporary("_staging") as staging_dir:
        writer.partitionBy(partition_col).save(staging_dir.path)
        for name in staging_dir.names(f"{partition_col}=.*"):
            (staging_dir / name).move_to(get_path(unquote(name.partition("=")[2])))


@contextmanager
def exclusive_lease(folder: Location, lifetime_seconds: float) -> Iterator[None]:
    """Acquire an exclusive lease on ``folder`` for the duration of the context.

    Each job creates its lease file before checking for others, so two jobs can never both acquire the lease.
    A lease left by a killed job blocks other jobs until it expires after ``lifetime_seconds``.
    """
    leases_dir = folder / "_leases"
    with leases_dir.temporary("lease") as lease:
        lease.create()
        for name in leases_dir.names():
            other_lease = leases_dir / name
            if (
                other_lease.path != lease.path
                and other_lease.age_seconds() < lifetime_seconds
            ):
                raise BlockingIOError(f"Another job holds {other_lease.path}.")
        yield
