"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible storage."""

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for a path on cluster storage. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so that it resolves consistently on every node."""
        return (
            self._system.makeQualified(self._path_class(self.path))
            .toUri()
            .toASCIIString()
        )

    def beside(self, name: str) -> str:
        """Return the equivalent path under the sibling directory ``name``: ``<parent>/<name>/<basename>``."""
        parent, separator, basename = self.path.rpartition("/")
        return f"{parent}{separator}{name}/{basename}"

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths under this directory that match a glob pattern."""
        statuses = self._system.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def first_file_name(self) -> str:
        """Return the name of the first data file found at or under this path, or an empty string if there is none."""
        files = self._system.listFiles(self._path_class(self.path), True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return ""

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path_class(self.path))

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path_class(self.path))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path_class(self.path)).getLength()

    def rename(self, new_path: str) -> None:
        """Move this file or directory to ``new_path``, which must not already exist."""
        target = self._path_class(str(new_path))
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path_class(self.path), target
        ):
            raise OSError(f"Could not rename {self.path} to {new_path}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set the modification time of a file returned by ``glob``."""
        self._system.setTimes(self._path_class(path), epoch_millis, -1)

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")
