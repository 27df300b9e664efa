"""Directory and small-file operations on any Hadoop file system configured in the Spark session."""

from pyspark.sql import SparkSession


class Location:
    """A Hadoop path such as ``s3a://bucket/key`` or ``hdfs://...``. Paths with no scheme use the default file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self.files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self.files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self.path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The location as a percent-encoded URI."""
        return self.path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self.files.exists(self.path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self.files.listStatus(self.path)
        )

    def make_folder(self) -> None:
        self.files.mkdirs(self.path)

    def move_to(self, target: "Location") -> None:
        """Move this directory to ``target``, which must not already exist."""
        self.files.mkdirs(target.path.getParent())
        if target.exists() or not self.files.rename(self.path, target.path):
            raise OSError(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self.files.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self.path.suffix(".draft")
        stream = self.files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.files.rename(temp_path, self.path):
            raise OSError(f"Could not create {self}")
