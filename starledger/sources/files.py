"""Read and write small metadata files through Spark's Hadoop FileSystem API."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. Intended for small-file I/O only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named entry in it, exists."""
        return self._system.exists(self._new_path(self / name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this directory."""
        matches = self._system.globStatus(self._new_path(self / pattern)) or ()
        return sorted(
            match.getPath().toString().removeprefix(self / "") for match in matches
        )

    def read_text(self, name: str) -> str:
        """Read a small file in full as UTF-8 text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file in full as bytes."""
        stream = self._system.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file with the same guarantees as `create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it. Never overwrites an existing file."""
        self.rename(self._draft(content, self._system), name)

    def replace_text(self, name: str, text: str) -> None:
        """Overwrite a text file. The write is atomic on file systems that support atomic rename."""
        jvm = self.spark._jvm
        target_path = self._new_path(self / name)
        # Use the raw file system for local paths to skip the checksum file, which would need a second rename.
        fs = (
            self._system.getRawFileSystem()
            if self.path.startswith("file:")
            else self._system
        )
        temp_path = self._new_path(self / self._draft(text.encode(), fs))
        if not fs.rename(temp_path, target_path):
            rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                target_path.toUri(), fs.getConf()
            )
            file_context.rename(temp_path, target_path, options)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file, raising `FileExistsError` if the destination exists or the rename fails."""
        if self.exists(dst) or not self._system.rename(
            self._new_path(self / src), self._new_path(self / dst)
        ):
            raise FileExistsError(self / dst)

    def _draft(self, content: bytes, fs: JavaObject) -> str:
        temp_name = f".draft-{uuid4().hex}"
        stream = fs.create(self._new_path(self / temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        return temp_name


class OwnedFolder(Folder):
    """A uniquely named working directory. This is the only `Folder` type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/work-{uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._new_path(self.path), True)
