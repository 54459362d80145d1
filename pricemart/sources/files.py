"""Directory operations that Spark's readers and writers lack, for any Hadoop file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return the subdirectory ``name``, whether or not it exists."""
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called ``name``."""
        return self._files.exists(self._entry(name))

    def create(self) -> None:
        """Create the directory if it doesn't exist."""
        self._files.mkdirs(self._path)

    def add_marker(self, name: str) -> None:
        """Create an empty marker file to record that a step has completed."""
        self._files.create(self._entry(name)).close()

    def move_entry(self, name: str, target: "Folder") -> None:
        """Move an entry into ``target``, which must not already contain one with that name."""
        if not self._files.rename(self._entry(name), target._entry(name)):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def discard(self) -> None:
        """Recursively delete a temporary directory. Use only on one the caller just created."""
        self._files.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Like :meth:`discard`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")
