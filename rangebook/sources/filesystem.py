"""Hadoop FileSystem wrappers for file operations that the DataFrame API does not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def address(self) -> str:
        """The normalized, fully qualified URI of the folder."""
        return self._fs.makeQualified(self._locate("")).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, pattern: str, last: int | None = None) -> list[str]:
        """List the names matching a glob pattern in sorted order, optionally the ``last`` N."""
        statuses = self._fs.globStatus(self._locate(pattern)) or []
        indices = range(len(statuses))[-last if last else 0 :]
        return [statuses[index].getPath().getName() for index in indices]

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def describe(self, name: str) -> str:
        """Return a file or folder's URI, size and modification time, for change detection."""
        status = self._fs.getFileStatus(self._locate(name))
        size = self.size(name)
        return f"{status.getPath().toString()} ({size} bytes at {status.getModificationTime()})"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._locate(f"{name}.{uuid4().hex}.draft")
        final_path = self._locate(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/rangebook-{uuid4().hex}")
        self._fs.mkdirs(self._locate(""))
        self._fs.deleteOnExit(self._locate(""))

    def remove(self) -> None:
        """Delete the folder and its contents immediately, leaving the parent in place."""
        self._fs.cancelDeleteOnExit(self._locate(""))
        self._fs.delete(self._locate(""), True)
