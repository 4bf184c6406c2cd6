"""Minimal helpers for any file system that Spark supports (HDFS, S3, ...)."""

from pyspark.sql import SparkSession


class UnmanagedFolderError(ValueError):
    """Raised when a destination contains files not managed by this library."""


class Folder:
    """A directory and the small metadata files that jobs store alongside their data."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether the location exists and is a directory."""
        return self._fs.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child matches a glob pattern, without fetching all names."""
        return self.exists() and bool(self._fs.globStatus(self._child(pattern)))

    def read_note(self, name: str) -> str:
        """Read a small metadata file, returning an empty string if it doesn't exist."""
        if not self._fs.exists(self._child(name)):
            return ""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Write a small metadata file, creating the folder if needed."""
        stream = self._fs.create(self._child(name))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def claim(self, marker: str, text: str) -> str:
        """Return the marker file's contents, creating it if the folder is new or empty.

        A non-empty folder without a marker is rejected, so a mistyped path can't overwrite its files.
        """
        if existing_text := self.read_note(marker):
            return existing_text
        if set(self.names()) - {marker}:
            raise UnmanagedFolderError(
                f"{self.location} isn't empty and has no {marker}"
            )
        self.write_note(marker, text)
        return text

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
