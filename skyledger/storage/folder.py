"""Directory operations on any file system supported by the session's Hadoop configuration."""

import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import PARQUET_DEFAULTS, temporary_settings


@dataclass(frozen=True)
class Folder:
    """A directory path bound to a Spark session. `folder / name` returns a subfolder."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def hadoop_path(self):
        """The path as a Hadoop `Path` object."""
        return self._hadoop("Path")(self.path)

    @cached_property
    def file_system(self):
        """The Hadoop `FileSystem` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        if not self.file_system.mkdirs(self.hadoop_path):
            raise OSError(f"could not create {self.path}")
        return self

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or `[]` if the folder is missing."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(
            self.hadoop_path, self._hadoop("GlobFilter")(pattern)
        )
        # Join the paths in the JVM to fetch them in one Py4J call instead of three per path.
        array_seq = getattr(self.spark._jvm, "scala.collection.immutable.ArraySeq")
        paths = array_seq.unsafeWrapArray(self._hadoop("FileUtil").stat2Paths(entries))
        joined_paths = paths.mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def write_parquet(
        self, df: DataFrame, partition_by: str | None = None, **options
    ) -> None:
        """Write a DataFrame to this path as Parquet. Fails if the folder already exists."""
        with temporary_settings(df.sparkSession, PARQUET_DEFAULTS, override=False):
            df.write.options(**options).parquet(self.path, partitionBy=partition_by)

    def mark(self, name: str) -> None:
        """Create an empty marker file, failing if it exists. Atomic even on object stores."""
        self.file_system.create((self / name).hadoop_path, False).close()

    def put_text(self, name: str, text: str) -> None:
        """Write or overwrite a small text file, atomically if the file system supports it."""
        tmp_path = (self / f"_{uuid.uuid4().hex}").hadoop_path
        target = (self / name).hadoop_path
        self._write_text(tmp_path, text)
        if not self.file_system.rename(tmp_path, target):
            self._write_text(target, text)
            self.file_system.delete(tmp_path, False)

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to `target`, which must not already exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _write_text(self, hadoop_path, text: str) -> None:
        with closing(self.file_system.create(hadoop_path, True)) as stream:
            stream.write(text.encode())

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")
