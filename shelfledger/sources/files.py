"""File utilities for any file system that Spark can access through the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system, with the basic operations that jobs need."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` as UTF-8. The file must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory, failing if ``target`` already exists."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")
