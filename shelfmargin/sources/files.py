"""File operations via the Hadoop FileSystem API, for local, HDFS and object store paths."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

RAW_LOCAL_FS_CLASS = "org.apache.hadoop.fs.RawLocalFileSystem"

_CHUNK_BYTES = 16 * 1024


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    path: str
    name: str
    is_folder: bool


def escape_glob(path: str) -> str:
    """Escape glob characters, because Spark readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def has_wildcards(path: str) -> bool:
    return escape_glob(path) != path


def breaks_checksum_path(path: str) -> bool:
    """Return whether the file name has a colon, which breaks LocalFileSystem's checksum path."""
    return ":" in path.rpartition("/")[2]


class FileSystem:
    """Hadoop FileSystem wrapper for listings, marker files and headers. Not used for table data."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the path as an absolute, percent-encoded URI."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def size_at(self, uri: str) -> int:
        """Return the size in bytes of the file at a percent-encoded URI."""
        fs, hadoop_path = self._locate(unquote(uri))
        return fs.getFileStatus(hadoop_path).getLen()

    def list(self, folder: str) -> list[FileEntry]:
        """List a directory's entries sorted by name, including hidden and empty ones."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(folder)
        entries = []
        for status in fs.listStatus(hadoop_path):
            name = status.getPath().getName()
            entries.append(
                FileEntry(f"{folder.rstrip('/')}/{name}", name, status.isDirectory())
            )
        return sorted(entries)

    def names_descending(self, folder: str) -> Iterator[str]:
        """Lazily yield entry names in descending order, or nothing if the directory is missing."""
        fs, pattern = self._locate(f"{escape_glob(folder)}/*")
        return (
            status.getPath().getName()
            for status in reversed(fs.globStatus(pattern) or [])
        )

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def subfolder_until_exit(self, parent: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the process exits."""
        folder = self._new_subfolder(parent)
        fs, hadoop_path = self._locate(folder)
        fs.deleteOnExit(hadoop_path)
        return folder

    @contextmanager
    def temporary_subfolder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        folder = self._new_subfolder(parent)
        try:
            yield folder
        finally:
            fs, hadoop_path = self._locate(folder)
            fs.delete(hadoop_path, True)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, raising ``FileExistsError`` if the target exists."""
        fs, target_path = self._locate(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        self.write_bytes(path, text.encode(), overwrite)

    def write_bytes(self, path: str, content: bytes, overwrite: bool = False) -> None:
        """Write a small file. Fails if it already exists, unless ``overwrite`` is set."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, overwrite)) as stream:
            stream.write(content)

    def read_text(self, path: str) -> str:
        return b"".join(self.read_chunks(path)).decode()

    def read_chunks(self, path: str) -> Iterator[bytes]:
        """Lazily yield the file's contents in chunks."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            while chunk := stream.readNBytes(_CHUNK_BYTES):
                yield bytes(chunk)

    def _new_subfolder(self, parent: str) -> str:
        folder = f"{parent.rstrip('/')}/shelfmargin-{uuid.uuid4().hex}"
        self.make_folder(folder)
        return folder

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._configuration)
        if breaks_checksum_path(path) and fs.getScheme() == "file":
            fs = getattr(self._jvm, RAW_LOCAL_FS_CLASS)()
            fs.initialize(hadoop_path.toUri(), self._configuration)
        return fs, hadoop_path
