"""File operations that Spark's reader and writer do not cover, for any file system Spark supports."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self.path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self.system = self.path_of(root).getFileSystem(self._settings)

    def qualified(self, name: str) -> str:
        path = self.path_of(name)
        return path.getFileSystem(self._settings).makeQualified(path).toString()

    def exists(self, path: str) -> bool:
        return self.system.exists(self.path_of(path))

    def make_folder(self, path: str) -> None:
        self.system.mkdirs(self.path_of(path))

    def names(self, folder: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self.system.listStatus(self.path_of(folder))
        )

    def has_rows(self, folder: str) -> bool:
        """Return whether any Parquet file in the folder has rows. Reads only footers to avoid a Spark job."""
        return any(
            self._row_count(f"{folder}/{name}")
            for name in self.names(folder)
            if name.endswith(".parquet")
        )

    def _row_count(self, path: str) -> int:
        input_file_class = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_class.open(
                input_file_class.fromPath(self.path_of(path), self._settings)
            )
        ) as reader:
            return reader.getRecordCount()

    def read(self, path: str) -> bytes:
        stream = self.system.open(self.path_of(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically. Raise `FileExistsError` rather than overwrite an existing file."""
        temp_path = self.path_of(f"{path}.{uuid.uuid4().hex}.draft")
        final_path = self.path_of(path)
        stream = self.system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.system.exists(final_path) or not self.system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"Another job wrote {path} first; run this one again."
            )


class UniqueFolder:
    """A folder with a unique, UUID-based name. This is the only kind of path the library deletes."""

    def __init__(self, files: HadoopFileSystem, prefix: str):
        self._files = files
        self.path = f"{prefix}{uuid.uuid4().hex}"
        self.name = self.path.rpartition("/")[2]

    def discard(self) -> None:
        self._files.system.delete(self._files.path_of(self.path), True)
