"""Folder operations on any file system configured for Spark: local, HDFS or an object store."""

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

# Run ID included in the name of every folder this run creates, to identify what is safe to delete.
THIS_RUN = uuid4().hex[:16]


def generate_unique_name() -> str:
    """Return a unique folder name prefixed with the current run ID."""
    return f"{THIS_RUN}-{uuid4().hex[:16]}"


class Folder:
    """Hadoop FileSystem wrapper for file operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._location).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._location)

    def remove(self, name: str = ".", at_exit: bool = False) -> None:
        """Delete the folder or a path inside it, immediately or on application exit.

        Raises:
            PermissionError: The path is outside the folders named by `generate_unique_name`
                during this run.
        """
        if THIS_RUN not in f"{self.path}/{name}":
            raise PermissionError(f"{self.path}/{name} was not made by this run")
        if at_exit:
            self._files.deleteOnExit(self._inside(name))
        else:
            self._files.delete(self._inside(name), True)

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to the folder."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, or None."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._inside(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file, overwriting any existing content."""
        stream = self._files.create(self._inside(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically, failing if it already exists."""
        temp_name = f"_{uuid4().hex}"
        self.write_file(temp_name, content)
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a path within the folder, failing if the target already exists."""
        target = self._inside(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._inside(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _inside(self, name: str):
        return self._new_path(self._location, name)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._inside(pattern)) or []


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a temporary folder shared by all executors and deleted on application exit.

    The folder is created under ``spark.checkpoint.dir``, which is optional only in local mode.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    folder = Folder(
        spark, f"{base_dir.rstrip('/')}/cofre-{label}-{generate_unique_name()}"
    )
    folder.create()
    folder.remove(at_exit=True)
    return folder
