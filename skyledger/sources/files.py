"""Folder listing and small text file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._scheme = self._fs.getUri().getScheme()
        if self._scheme == "file":
            # Avoid checksum sidecar files so that files can be replaced atomically.
            self._fs = self._fs.getRawFileSystem()
        self._jvm = spark._jvm

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._path_class(self._path, name))

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def read_text(self, name: str) -> str:
        """Read a file in this folder as text."""
        stream = self._fs.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create or replace a file, so readers never see a partial write."""
        # Object stores expose a file only once it is complete, but don't support atomic renames.
        in_place = self._scheme not in ("file", "hdfs", "viewfs")
        staging_name = name if in_place else f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path_class(self._path, staging_name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._scheme == "file":
            self.rename(staging_name, name)
        elif not in_place:
            overwrite = getattr(
                self._jvm, "org.apache.hadoop.fs.Options$Rename"
            ).values()[1:2]
            context_class = self._jvm.org.apache.hadoop.fs.FileContext
            context = context_class.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(
                *(self._path_class(self._path, file) for file in (staging_name, name)),
                overwrite,
            )

    def rename(self, old: str, new: str) -> None:
        """Rename an entry in this folder."""
        if not self._fs.rename(
            *(self._path_class(self._path, name) for name in (old, new))
        ):
            raise OSError(f"Could not rename {old} to {new} in {self.uri()}")

    def discard(self) -> None:
        """Delete the folder recursively. Use only for scratch folders the running job created."""
        self._fs.delete(self._path, True)
