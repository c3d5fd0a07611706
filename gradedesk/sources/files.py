"""File system operations missing from the DataFrame API, and partition sizing for reads and writes."""

import re
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gradedesk.session import is_partition_coalescing_enabled

_SPLIT_BYTES = 128 * 1024**2
_MIN_TASK_BYTES = 256 * 1024
_MIN_FILES_PER_TASK = 4
# Matches success markers, checksums, contents of hidden folders, and partition directories (which Spark does read).
_IGNORED_PATH_PATTERN = re.compile(r"(^|/)(_SUCCESS$|\.[^/]*\.crc$|[_.][^/]*/|_[^/]*=)")


class Folder:
    """A folder on the cluster's file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        unqualified = self._make_path(path)
        self._system = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(unqualified)

    def _child(self, name: str):
        return self._make_path(self._path, name)

    def existing_uri(self) -> str:
        """Return the fully qualified URI, or raise `FileNotFoundError` if the path doesn't exist."""
        if not self._system.exists(self._path):
            raise FileNotFoundError(self._path.toString())
        return self._path.toString()

    def depth(self) -> int:
        """Return the number of path segments from the file system root to this folder."""
        return self._path.depth()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called `name`."""
        return self._system.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def has_entry_over(self, threshold_bytes: float) -> bool:
        """Return whether any direct child file or subfolder is larger than `threshold_bytes`."""
        entry_sizes = (
            (
                self._system.getContentSummary(entry.getPath()).getLength()
                if entry.isDirectory()
                else entry.getLen()
            )
            for entry in self._system.listStatus(self._path)
        )
        return any(size > threshold_bytes for size in entry_sizes)

    def create(self) -> None:
        """Create the folder and its parents if they don't exist."""
        self._system.mkdirs(self._path)

    def create_temporary_child(self, prefix: str) -> str:
        """Create a unique subfolder that is deleted on application exit, and return its URI."""
        child = self._child(f"{prefix}-{uuid4().hex}")
        self._system.mkdirs(child)
        self._system.deleteOnExit(child)
        return child.toString()

    def names(self) -> list[str]:
        """Return the sorted entry names. Like Spark, this skips names that start with `_` or a dot."""
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def hidden_entries(self) -> list[str]:
        """Return the relative paths that Spark skips as hidden, excluding success markers and checksums."""
        hidden_paths, prefix_length = [], len(self._path.toString()) + 1
        escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self._path.toString())
        for level_glob in (escaped_path + "/*" * depth for depth in count()):
            if not self._system.globStatus(self._make_path(f"{level_glob}/*")):
                break
            hidden_statuses = self._system.globStatus(
                self._make_path(f"{level_glob}/[_.]*")
            )
            hidden_paths += (
                status.getPath().toString()[prefix_length:]
                for status in hidden_statuses
            )
        return [path for path in hidden_paths if not _IGNORED_PATH_PATTERN.search(path)]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically. An existing file is never overwritten."""
        temp_name = f"_{name}.{uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move an entry into `target` with a single rename. An existing entry is never overwritten."""
        destination = target._child(new_name)
        if target.has(new_name):
            raise FileExistsError(destination.toString())
        if not self._system.rename(self._child(name), destination):
            raise OSError(f"could not move {name} to {destination.toString()}")


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance `df` before a write. A heavily filtered scan would otherwise produce one small file per task."""
    return df.hint("rebalance") if is_partition_coalescing_enabled(df) else df


def repartition_if_small(df: DataFrame, source_path: str) -> DataFrame:
    """Repartition `df` evenly if its files at `source_path` are too small to give every core a full split.

    The shuffle only pays off before much more expensive work, such as parsing. It is skipped if each task
    reads several whole files, since the scan is then balanced enough.
    """
    folder = Folder(df.sparkSession, source_path)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    total_bytes = folder.size()
    num_tasks = min(num_cores, total_bytes // _MIN_TASK_BYTES)
    is_skewed = (
        num_tasks > 1
        and total_bytes < num_cores * _SPLIT_BYTES
        and folder.has_entry_over(total_bytes / num_tasks / _MIN_FILES_PER_TASK)
    )
    return df.repartition(num_tasks) if is_skewed else df
