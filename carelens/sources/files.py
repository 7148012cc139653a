"""File and folder operations on any file system configured for the Spark session."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Look up classes by fully qualified name, since resolving each dotted segment searches every JAR.
_HADOOP_PATH = "org.apache.hadoop.fs.Path"
_CODEC_FACTORY = "org.apache.hadoop.io.compress.CompressionCodecFactory"
_TEXT_READER = "java.io.InputStreamReader"
_LINE_READER = "java.io.BufferedReader"

_HIDDEN_PREFIXES = ("_", ".")

_folders_made_in_this_run: set[str] = set()


class Location:
    """A path on the cluster's file system, accessed through the same Hadoop API that Spark uses.

    Only folders created by `create` in this run can be removed, so no argument or setting can
    cause the library to delete data it does not own.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        path = getattr(spark._jvm, _HADOOP_PATH)(str(uri))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def url(self) -> str:
        """The percent-encoded URI, as it appears in Spark's `_metadata.file_path`."""
        return getattr(self.spark._jvm, _HADOOP_PATH)(self.uri).toUri().toString()

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.uri)

    @property
    def made_in_this_run(self) -> bool:
        return self.uri in _folders_made_in_this_run

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def size(self) -> int:
        """Return the total size in bytes of this file or folder tree, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def any_file(self) -> Location | None:
        """Return this file, or any visible non-empty file in this folder, listing it lazily."""
        if not self.is_folder():
            return self if self.exists() else None
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if (
                not name.startswith(_HIDDEN_PREFIXES)
                and entry.isFile()
                and entry.getLen()
            ):
                return self / name
        return None

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def numbers(self, label: str) -> list[int]:
        """Return the numbers of the `<label>=<number>` subfolders, in ascending order."""
        parts = (name.partition("=") for name in self.names())
        return sorted(int(value) for key, _, value in parts if key == label)

    def first_line(self) -> str:
        """Read the first line of this UTF-8 file, inferring any compression from its extension."""
        jvm = self.spark._jvm
        codec = getattr(jvm, _CODEC_FACTORY)(self._files.getConf()).getCodec(self._path)
        with closing(self._files.open(self._path)) as stream:
            decompressed = stream if codec is None else codec.createInputStream(stream)
            reader = getattr(jvm, _TEXT_READER)(decompressed, "UTF-8")
            return getattr(jvm, _LINE_READER)(reader).readLine() or ""

    def write_line(self, line: str) -> None:
        """Write a new single-line file; fail if it already exists."""
        self.write_bytes(f"{line}\n".encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a new small file; fail if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(bytearray(content))

    def create(self) -> Location:
        """Create this folder; fail if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        self._files.mkdirs(self._path)
        _folders_made_in_this_run.add(self.uri)
        return self

    def new_staging_folder(self) -> Location:
        """Create a staging subfolder, hidden from readers and deleted on exit unless published."""
        staging_dir = (self / f"_staging-{uuid.uuid4().hex}").create()
        staging_dir.remove_at_exit()
        return staging_dir

    def publish_as(self, target: Location) -> None:
        """Atomically rename completed output to `target`; fail if the target already exists."""
        conflict_error = FileExistsError(
            f"another writer has made {target}; run the job again"
        )
        if target.exists():
            raise conflict_error
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")
        # If a concurrent writer created the target since the check, Hadoop moves this folder into it.
        if (target / self.name).exists():
            raise conflict_error
        self._files.cancelDeleteOnExit(self._path)
        if self.made_in_this_run:
            _folders_made_in_this_run.remove(self.uri)
            _folders_made_in_this_run.add(target.uri)

    def remove(self) -> None:
        """Recursively delete a folder created by this run."""
        self._require_own()
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
        subfolders = [
            uri for uri in list(_folders_made_in_this_run) if uri.startswith(f"{self}/")
        ]
        _folders_made_in_this_run.difference_update([self.uri, *subfolders])

    def remove_at_exit(self) -> None:
        """Mark a folder created by this run for deletion when the Spark driver process exits."""
        self._require_own()
        self._files.deleteOnExit(self._path)

    def _require_own(self) -> None:
        if not self.made_in_this_run:
            raise PermissionError(f"{self} was not made by this run and is left alone")
