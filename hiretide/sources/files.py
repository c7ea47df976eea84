"""Hadoop FileSystem operations that the DataFrame API doesn't provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder at any path Spark supports (`hdfs://`, `s3a://` or a plain path)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_smaller_than(self, limit_bytes: int) -> bool:
        """Return whether the total file size is under the limit. Listing stops at the limit."""
        files = self._files.listFiles(self._path, True)
        while limit_bytes > 0 and files.hasNext():
            limit_bytes -= files.next().getLen()
        return limit_bytes > 0

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self.absolute()}.{uuid4().hex}.pending")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder to `target`, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target.absolute())

    def remove(self) -> None:
        """Delete recursively. Only use on randomly named folders created by the current job."""
        self._files.delete(self._path, True)

    def create_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
