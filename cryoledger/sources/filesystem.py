"""File system helpers for any storage that Spark can access. None of them delete files."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same folder on every node."""
        return self._fs.makeQualified(self._to_path(self.path)).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self / name))

    def names_in(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._fs.listStatus(self._to_path(self / subfolder))
        return sorted(entries[i].getPath().getName() for i in range(len(entries)))

    def stamp(self, name: str) -> tuple[int, ...]:
        """Return the size and modification time of a file or folder, for change detection."""
        if not self.has(name):
            return ()
        path = self._to_path(self / name)
        return (
            self._fs.getContentSummary(path).getLength(),
            self._fs.getFileStatus(path).getModificationTime(),
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._to_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
