"""Folder operations on any Hadoop-compatible file system configured for the Spark session."""

import logging
from uuid import uuid4

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


class Folder:
    """A path wrapper exposing the Hadoop FileSystem operations that Spark's API lacks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._location = self._java("org.apache.hadoop.fs.Path")(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves identically in every session."""
        return self._system.makeQualified(self._location).toString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._location).getLength()

    def data_file_sizes(self) -> list[int]:
        """Return the size in bytes of each Parquet file in the folder (non-recursive)."""
        return [
            status.getLen()
            for status in self._system.globStatus((self / "*.parquet")._location)
        ]

    def child_names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it is missing."""
        statuses = self._system.listStatus(self._location) if self.exists() else []
        if not len(statuses):
            return []
        # Serialize to "{path,path}" in the JVM to fetch all paths in one Py4J call, not several each.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        serialized = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent = paths[0].getParent().toString().rstrip("/")
        return f",{serialized[1:-1]}".split(f",{parent}/")[1:]

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def touch(self) -> None:
        """Create an empty file at this path, which is atomic on any file system."""
        self._system.createNewFile(self._location)

    def rename_to(self, target: "Folder") -> None:
        """Move the folder or file to ``target``, which must not already exist."""
        exists_error = FileExistsError(
            f"{target.path} exists already; is another writer running?"
        )
        if target.exists():
            raise exists_error
        self._system.mkdirs(target._location.getParent())
        if not self._system.rename(self._location, target._location):
            raise OSError(f"Could not rename {self.path} to {target.path}")
        # If the target was created concurrently, Hadoop has moved this folder inside it.
        if (target / self._location.getName()).exists():
            raise exists_error
        logger.debug("Moved %s to %s", self.path, target.path)

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)


class OwnFolder(Folder):
    """A folder owned by this run, randomly named by default. Only owned folders can be deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(
            parent.spark, f"{parent.path.rstrip('/')}/{prefix}-{uuid4().hex}"
        )

    @classmethod
    def at(cls, target: Folder) -> "OwnFolder":
        """Take ownership of ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(
                f"{target.path} exists already; is another writer running?"
            )
        folder = cls.__new__(cls)
        Folder.__init__(folder, target.spark, target.path)
        return folder

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_when_application_ends(self) -> None:
        self._system.deleteOnExit(self._location)
