"""File operations that Spark's writers don't provide, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import lru_cache
from posixpath import dirname
from urllib.parse import quote, urlsplit

from pyspark.sql import SparkSession

from lakeferry.functions.clock import EPOCH, MILLISECOND

# Characters that are unsafe in a path inside a Hadoop `{a,b}` glob.
_PATTERN_SYNTAX = re.compile(r"[*?\[\]{}\\,:]")


def unique_name(prefix: str) -> str:
    """Generate a file or folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


def encode_path_segment(name: str) -> str:
    """Percent-encode `name` as one non-hidden path segment. Decode with `urllib.parse.unquote`."""
    return re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", quote(name, safe=""))


def unglobbed(path: str) -> str:
    """Escape glob characters so that Spark's readers treat `path` literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def get_file_system(spark: SparkSession, path: str) -> "FileSystem":
    """Return the file system for `path`."""
    uri = urlsplit(path)
    return _cached_file_system(
        spark, f"{uri.scheme}://{uri.netloc}/" if uri.scheme else "/"
    )


class FileSystem:
    """A Hadoop FileSystem wrapper that takes string paths."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path as Spark reports it: absolute and with a scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> datetime:
        milliseconds = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return EPOCH + milliseconds * MILLISECOND

    def names(self, folder: str) -> list[str]:
        """List a folder's entry names in sorted order, excluding those Spark treats as hidden."""
        path = self._path(folder)
        if not self._fs.exists(path):
            return []
        names = self._names_of(self._fs.listStatus(path), folder)
        return sorted(name for name in names if name[0] not in "._")

    def existing(self, folder: str, names: Sequence[str]) -> list[str]:
        """Return the `names` that exist in `folder`, avoiding a full listing or a call per name."""
        has_colon = ":" in self._path(folder).toUri().getPath()
        glob_unsafe = {
            name for name in names if has_colon or _PATTERN_SYNTAX.search(name)
        }
        found = {name for name in glob_unsafe if self.exists(f"{folder}/{name}")}
        # Hadoop looks up glob alternatives directly if they contain a slash.
        if alternatives := ",".join(
            f"/{name}" for name in names if name not in glob_unsafe
        ):
            pattern = self._path(f"{unglobbed(folder)}{{{alternatives}}}")
            found.update(self._names_of(self._fs.globStatus(pattern), folder))
        return [name for name in names if name in found]

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a temporary folder under `parent` and delete it on exit.

        This is the only place where the library deletes files.
        """
        folder = f"{parent}/{unique_name(prefix)}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new text file atomically."""
        temp_path = f"{dirname(path)}/{unique_name('_draft')}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target` without overwriting. The target's parent must exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def _names_of(self, statuses: Sequence | None, folder: str) -> list[str]:
        """Extract names from a single "{path,path}" string to avoid a Py4J call per entry."""
        paths = self._as_text(self._paths_of(statuses))
        return f",{paths[1:-1]}".split(f",{self.qualified(folder).rstrip('/')}/")[1:]


_cached_file_system = lru_cache(maxsize=16)(FileSystem)
