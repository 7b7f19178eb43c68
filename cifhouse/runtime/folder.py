"""Access to small files and directories through the session's Hadoop FileSystem configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._new_path(str(location))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)
        self.location: str = self._path.toString()

    @property
    def uri(self) -> str:
        """The percent-encoded URI, including the scheme."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the fully qualified paths under this directory that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._child(pattern)) or ()
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write to a temporary file and rename it, so that readers never see a partial write."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        rename_enum = getattr(self.spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileContext")
        context.getFileContext(self._path.toUri(), self._fs.getConf()).rename(
            temp_path, self._child(name), options
        )

    def _child(self, name: str):
        return self._new_path(self._path, name)
