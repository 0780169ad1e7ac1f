"""Path operations on any file system the cluster can access, via the Hadoop FileSystem API."""

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

FILE_STATUS_PATTERN = re.compile(
    r"\{path=(.*?); isDirectory=false; length=(\d+);.*?modification_time=(\d+)"
)


@dataclass(frozen=True)
class Location:
    """A file or folder identified by a path or URI. ``location / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        fs, path = (self / pattern)._resolve()
        statuses = fs.globStatus(path)
        if statuses is None:
            return []
        # Concatenate the paths in the JVM to avoid one Py4J call per match.
        matches = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            self._java("scala.collection.mutable.ArraySeq").make(matches).mkString("\n")
        )
        depth = pattern.count("/") + 1
        return ["/".join(match.split("/")[-depth:]) for match in listing.splitlines()]

    def n_bytes(self) -> int:
        """Return the total size in bytes of the files under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of the path, size and modification time of every contained file."""
        fs, path = self._resolve()
        remote_iterators = self._java(
            "org.apache.hadoop.util.functional.RemoteIterators"
        )
        statuses = remote_iterators.toList(fs.listFiles(path, True))
        # Stringify the statuses in the JVM to avoid several Py4J calls per file.
        files = sorted(FILE_STATUS_PATTERN.findall(statuses.toString()))
        if len(files) != statuses.size():
            files = sorted(
                (f.getPath().toString(), f.getLen(), f.getModificationTime())
                for f in statuses
            )
        return hashlib.sha256(repr(files).encode()).hexdigest()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        fs, path = self._resolve()
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not create {self.path}")

    def touch(self) -> None:
        """Create an empty file if the path does not already exist."""
        fs, path = self._resolve()
        fs.createNewFile(path)

    def rename(self, name: str) -> None:
        """Rename a file within its folder. The new name must not already exist."""
        self.move_to(Location(self.spark, self.path.rpartition("/")[0]) / name)

    def move_to(self, target: "Location") -> None:
        """Move a file or folder within the same file system. ``target`` must not already exist."""
        (fs, path), (_, target_path) = self._resolve(), target._resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def create_temporary_folder(self) -> None:
        """Create a folder that is deleted on application exit. It must not already exist."""
        fs, path = self._resolve()
        if fs.exists(path) or not fs.mkdirs(path):
            raise FileExistsError(f"could not create a new folder at {self.path}")
        fs.deleteOnExit(path)

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
