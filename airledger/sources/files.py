"""Directory listing and small-file I/O on any file system accessible to the Spark session."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def address(self) -> str:
        """Return the directory's fully qualified URI, which resolves consistently across cluster nodes."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists. Check the directory itself if no name is given."""
        return self._files.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        statuses = self._files.listStatus(self._resolve(name))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing as a single string to avoid several Py4J round trips per entry.
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry, raising OSError if the destination exists or the rename fails."""
        if self.exists(new_name) or not self._files.rename(
            self._resolve(old_name), self._resolve(new_name)
        ):
            raise OSError(
                f"cannot publish {self.path}/{new_name}; is another job writing there?"
            )

    def read_json(self, name: str) -> dict:
        """Read and parse a small JSON file."""
        stream = self._files.open(self._resolve(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: dict) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._resolve(temp_name))
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


def require_empty_dir(spark: SparkSession, path: str) -> str:
    """Return an output directory's fully qualified URI, raising FileExistsError if it is not empty."""
    directory = HadoopDirectory(spark, path)
    if directory.names():
        raise FileExistsError(f"{path} is not empty")
    return directory.address()


class ProgressLog:
    """An append-only log of job progress in numbered JSON files. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)

    def _notes(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]

    def last(self) -> dict | None:
        """Return the latest entry, or None if the log is empty."""
        log_files = self._notes()
        return self._folder.read_json(log_files[-1]) if log_files else None

    def add(self, entry: dict) -> None:
        """Append an entry that supersedes the previous one."""
        log_files = self._notes()
        sequence_number = (
            int(log_files[-1].removesuffix(".json")) + 1 if log_files else 1
        )
        self._folder.write_json(f"{sequence_number:010d}.json", entry)
