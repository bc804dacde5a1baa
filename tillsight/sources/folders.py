"""Directory operations on any file system Spark supports: HDFS, object stores or local disk."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A Hadoop FileSystem wrapper for listings, renames and small text files, not table data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, as it appears in Spark's file listings."""
        return self._filesystem.makeQualified(self._locate()).toString()

    def create(self) -> "Folder":
        """Create the directory if it does not exist."""
        self._filesystem.mkdirs(self._locate())
        return self

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._filesystem.exists(self._locate(name))

    def entries(self) -> list[str]:
        """Return the sorted entry names, excluding hidden and marker files."""
        if not self._filesystem.exists(self._locate()):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._filesystem.listStatus(self._locate())
        )
        return sorted(name for name in names if name[0] not in "._")

    def size_bytes(self) -> int:
        """Return the total size of all files in the directory and its subdirectories."""
        return self._filesystem.getContentSummary(self._locate()).getLength()

    def rename(self, old: str, new: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.holds(new) or not self._filesystem.rename(
            self._locate(old), self._locate(new)
        ):
            raise FileExistsError(f"cannot rename {old} to {new} in {self.path}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._filesystem.open(self._locate(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._filesystem.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    @cached_property
    def _filesystem(self):
        hadoop_conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._locate().getFileSystem(hadoop_conf)

    def _locate(self, name: str | None = None):
        return self._java("org.apache.hadoop.fs.Path")(
            (self / name).path if name else self.path
        )

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
