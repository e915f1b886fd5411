"""File and directory operations on any Hadoop-compatible file system, using Spark's credentials."""

import re
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A local or remote file or directory. ``str(location)`` returns its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = self._hadoop_path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def holds(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        base_uri, other_uri = (
            f"{location._fs.makeQualified(location._path).toString().rstrip('/')}/"
            for location in (self, other)
        )
        return other_uri.startswith(base_uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def last_name(self, prefix: str) -> str | None:
        """Return the last entry of ``names(prefix)``, if any, without a JVM round trip per entry."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self._text)}/{prefix}*")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def make_folder(self) -> "Location":
        self._fs.mkdirs(self._path)
        return self

    def move_to(self, target: "Location") -> None:
        """Move to ``target`` with a single rename. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def move_over(self, target: "Location") -> None:
        """Rename this file to ``target``, overwriting it if it exists. The target must not be a directory."""
        if target.exists() and not self._fs.getFileStatus(target._path).isFile():
            raise IsADirectoryError(str(target))
        # Fall back to a copy on file systems where rename cannot overwrite a file.
        if not self._fs.rename(self._path, target._path):
            copy = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
            copy(
                self._fs,
                self._path,
                self._fs,
                target._path,
                False,
                True,
                self._fs.getConf(),
            )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_joined(self, part_files: Iterable["Location"]) -> None:
        """Concatenate ``part_files`` by streaming them into this file, which must not already exist."""
        output_stream = self._fs.create(self._path, False)
        try:
            for part_file in part_files:
                input_stream = part_file._fs.open(part_file._path)
                try:
                    input_stream.transferTo(output_stream)
                finally:
                    input_stream.close()
        finally:
            output_stream.close()

    def new_child(self, prefix: str) -> "OwnLocation":
        """Return a uniquely named child location without creating it."""
        return OwnLocation(self._spark, f"{self._text}/{prefix}-{uuid.uuid4().hex}")

    def _hadoop_path(self, path: str) -> JavaObject:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(path)


class OwnLocation(Location):
    """A location generated and owned by the current run. Only owned locations can be deleted."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def moved_to(self, target: Location) -> "OwnLocation":
        """Move to ``target`` with a single rename and return the new location, still owned by this run."""
        self.move_to(target)
        return OwnLocation(self._spark, str(target))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def validate_output_path(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ValueError if the output path equals or contains the input path."""
    if Location(spark, output_path).holds(Location(spark, input_path)):
        raise ValueError(
            f"the output {output_path} would take the place of the input {input_path}"
        )


def resolve_save_mode(spark: SparkSession, path: str, replace: bool) -> str:
    """Return the Spark save mode for writing to ``path``.

    Only previous job output may be overwritten, so a mistyped path cannot delete unrelated files.
    """
    if not replace:
        return "errorifexists"
    output_dir = Location(spark, path)
    if not (output_dir / "_SUCCESS").exists():
        if unexpected_entries := [
            name
            for name in output_dir.names()
            if not name.startswith(("part-", ".part-", "_temporary"))
        ]:
            raise FileExistsError(
                f"{path} is not the output of a job and will not be replaced: it holds {unexpected_entries[0]}"
            )
    return "overwrite"
