"""File and directory operations on any Spark-accessible storage, using the Hadoop FileSystem API."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import SparkSession

_DONE_MARKER = "_done"


class FileInfo(NamedTuple):
    name: str
    size_bytes: int
    modified_millis: int


@dataclass(frozen=True)
class Location:
    """A file or directory path, which may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self._hadoop_path.getParent().toString())

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self.path)

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or host."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getPath()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def total_bytes(self) -> int:
        """Return the total size of all files at or under this path, or 0 if it does not exist."""
        return (
            self._file_system.getContentSummary(self._hadoop_path).getLength()
            if self.exists()
            else 0
        )

    def make_folder(self) -> None:
        if not self.exists():
            self._file_system.mkdirs(self._hadoop_path)

    def children(self, prefix: str = "") -> Iterator[str]:
        """Yield child names starting with `prefix`, or all non-hidden names by default. A missing path yields none."""
        if self.exists():
            names = (
                status.getPath().getName()
                for status in self._file_system.listStatus(self._hadoop_path)
            )
            yield from (
                name
                for name in names
                if (name.startswith(prefix) if prefix else name[0] not in "_.")
            )

    def files(self, prefix: str, exclude_pattern: re.Pattern) -> Iterator[FileInfo]:
        """List files recursively, including hidden ones, naming each by `prefix` plus its relative path.

        Files and directories whose names match `exclude_pattern` are skipped.
        """
        pending_dirs = [(prefix, self._hadoop_path)] if self.exists() else []
        while pending_dirs:
            dir_prefix, directory = pending_dirs.pop()
            for status in self._file_system.listStatus(directory):
                path = status.getPath()
                if exclude_pattern.fullmatch(name := path.getName()):
                    continue
                if status.isDirectory():
                    pending_dirs.append((f"{dir_prefix}{name}/", path))
                else:
                    yield FileInfo(
                        dir_prefix + name, status.getLen(), status.getModificationTime()
                    )

    def create_once(self, write: Callable[[str], None]) -> bool:
        """Create this file or directory atomically. Return False without writing if it already exists.

        `write` writes to a hidden sibling path, which is then renamed. A step retried after a failure
        therefore never sees partial output.
        """
        if self.exists():
            return False
        temp_location = self.parent / f"_draft-{uuid.uuid4().hex}"
        write(temp_location.path)
        temp_location.publish_as(self)
        return True

    def publish_as(self, target: "Location") -> None:
        """Commit this file or directory by renaming it to `target`, which must not exist."""
        target.parent.make_folder()
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(
                f"could not publish {target.path}; is another writer running?"
            )

    @contextmanager
    def temporary(self) -> Iterator["Location"]:
        """Create this directory, which must not exist, and delete it when the block exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        try:
            yield self
        finally:
            self._file_system.delete(self._hadoop_path, True)

    @contextmanager
    def kept_until_done(self, write: Callable[[str], None]) -> Iterator["Location"]:
        """Stage data with `create_once` and yield its directory. If the block fails, a retry reuses the data.

        Once the block succeeds the data is never reused, so a later run starts from scratch.
        It is deleted if this call created it; data left by an earlier run is only marked as done.
        """
        staging_dir = self._unfinished()
        was_created = staging_dir.create_once(write)
        yield staging_dir
        if was_created:
            self._file_system.delete(staging_dir._hadoop_path, True)
        else:
            (staging_dir / _DONE_MARKER).make_folder()

    def awaits_retry(self) -> bool:
        """Return whether a failed `kept_until_done` block still needs to be retried."""
        return self._unfinished().exists()

    def write_text_once(self, text: str) -> bool:
        """Atomically write a small text file unless it exists; see `create_once`."""

        def write(path: str) -> None:
            with Location(self.spark, path)._created() as stream:
                stream.write(text.encode())

        return self.create_once(write)

    def settle(self, text: str) -> str:
        """Return the contents of a small text file, first creating it with `text` if it does not exist."""
        self.write_text_once(text)
        return self.read_text()

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        with self._opened() as stream:
            return bytes(stream.readAllBytes()).decode()

    def starts_with(self, signature: bytes) -> bool:
        with self._opened() as stream:
            return bytes(stream.readNBytes(len(signature))) == signature

    def copy_to(self, target: "Location") -> None:
        """Copy this file to a new file using buffered I/O."""
        with self._opened() as input_stream, target._created() as output_stream:
            input_stream.transferTo(output_stream)

    def _unfinished(self) -> "Location":
        candidates = (
            Location(self.spark, f"{self.path}.{suffix}") for suffix in count(1)
        )
        return next(
            directory
            for directory in candidates
            if not (directory / _DONE_MARKER).exists()
        )

    def _opened(self) -> closing:
        # Hadoop cannot build the checksum path for a local file name containing a colon, so skip verification.
        skip_checksum = ":" in self._hadoop_path.getName() and self.uri.startswith(
            "file:"
        )
        file_system = (
            self._file_system.getRawFileSystem() if skip_checksum else self._file_system
        )
        return closing(file_system.open(self._hadoop_path))

    def _created(self) -> closing:
        return closing(self._file_system.create(self._hadoop_path, False))
