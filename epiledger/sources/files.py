"""Small-file operations on any Hadoop-compatible file system."""

from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

_naming_lock = Lock()


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Atomically create a text file, returning False if the path already exists.

        Across applications, creation is exclusive only if rename never overwrites an existing
        file, as on HDFS. Within one application, a lock makes it exclusive on any file system.
        """
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _naming_lock:
            created = not self.exists(path) and self._fs.rename(
                temp_path, self._path(path)
            )
        if not created:
            self._fs.delete(temp_path, False)
        return created


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a digest of file paths, sizes and modification times for a file, directory or glob."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return "{} files, {}".format(*files_df.agg(count("*"), digest).first())


class ManagedFolder:
    """A uniquely named directory under ``parent`` that this run creates and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        fs = FileSystem(spark, parent)
        self._fs, self._folder = fs._fs, fs._path(self.path)
        self._fs.mkdirs(self._folder)

    def remove(self) -> None:
        self._fs.delete(self._folder, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._folder)
