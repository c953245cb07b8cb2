"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files without running a Spark job."""
    spark = df.sparkSession
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    uri_class = getattr(spark._jvm, "java.net.URI")
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    paths = (path_class(uri_class(uri)) for uri in df.inputFiles())
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


class Files:
    """File operations relative to a base directory, using the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = str(base_dir)
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._new_path(self._folder).getFileSystem(hadoop_conf)

    def _path(self, name: str):
        return self._new_path(f"{self._folder}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the file size in bytes, or 0 if the file does not exist."""
        return (
            self._system.getFileStatus(self._path(name)).getLen()
            if self.exists(name)
            else 0
        )

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths matching a glob pattern, in ascending order."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names``, or None, without fetching the rest from the JVM."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def rename(self, name: str, new_name: str) -> None:
        self._system.mkdirs(self._path(new_name).getParent())
        if not self._system.rename(self._path(name), self._path(new_name)):
            raise OSError(f"{self._folder}/{name} could not be renamed to {new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a path. Use only for paths the caller created in this run."""
        self._system.delete(self._path(name), True)

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self._folder}/{name} was written by another job")
