"""Paths on any file system accessible to the Spark session."""

from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the Hadoop FileSystem API with the session's credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{str(self.path).rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_folder(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isDirectory(path)

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        file_system, path = self._resolve()
        return file_system.getFileStatus(path).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of this file or of all files under this directory."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def glob(self, pattern: str) -> list["Location"]:
        """Return matching paths under this directory, or an empty list if it does not exist."""
        file_system, path = (self / pattern)._resolve()
        return [
            Location(self.spark, status.getPath().toString())
            for status in file_system.globStatus(path) or ()
        ]

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes) -> None:
        """Atomically create a small file. The path must not already exist."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was created by another writer")

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        (file_system, path), (_, target_path) = self._resolve(), target._resolve()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise FileExistsError(f"{self.path} cannot become {target.path}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a unique subdirectory path without creating it."""
        return OwnFolder(self.spark, (self / f"{prefix}-{uuid4().hex}").path)

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, so it resolves the same way on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnFolder(Location):
    """A directory allocated by this run with ``new_folder``. Only these paths can be deleted."""

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)
