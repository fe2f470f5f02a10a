"""Path utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder, addressed by a Hadoop URI or a plain path."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the folder doesn't exist."""
        fs, path = self._resolve()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        fs, path = self._resolve()
        _, temp_path = Location(
            self.spark, f"{self.uri}.{uuid.uuid4().hex}.part"
        )._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.uri)


class TemporaryFolder(Location):
    """A uniquely named folder, created under ``parent`` and deleted on application exit."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}")
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def keep_as(self, target: Location) -> None:
        """Atomically rename the folder to ``target`` so readers never see partial output."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise FileExistsError(target.uri)
        fs.cancelDeleteOnExit(path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        fs, path = self._resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
