"""File operations that the DataFrame API does not provide, for any file system Spark can access.

None of these operations overwrite existing files.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop FileSystem API that uses the session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._uri = spark._jvm.java.net.URI
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str | JavaObject) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def require_present(self, path: str) -> None:
        """Raise ``FileNotFoundError`` unless the path exists."""
        if not self.exists(path):
            raise FileNotFoundError(f"input does not exist: {path}")

    def require_matched(self, pattern: str) -> None:
        """Raise ``FileNotFoundError`` if the path or glob pattern has no matches."""
        fs, hadoop_path = self._resolve(pattern)
        if not fs.globStatus(hadoop_path):
            raise FileNotFoundError(f"input does not exist: {pattern}")

    def require_absent(self, path: str) -> None:
        """Raise ``FileExistsError`` if the path exists."""
        if self.exists(path):
            raise FileExistsError(f"output already exists: {path}")

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under a folder that match a glob pattern, relative to the folder."""
        fs, hadoop_path = self._resolve(f"{folder}/{pattern}")
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in matches)

    def last_file(self, folder: str, patterns: Sequence[str]) -> str | None:
        """Return the lexicographically last path matching one glob pattern per folder level, or ``None``.

        Only the last folder at each level is listed, backtracking if it contains no match.
        """
        if not patterns:
            return folder
        names = reversed(self.matching(folder, patterns[0]))
        return next(
            filter(
                None,
                (self.last_file(f"{folder}/{name}", patterns[1:]) for name in names),
            ),
            None,
        )

    def depth(self, path: str) -> int:
        """Return the number of path components, counted from the file system root."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).depth()

    def total_bytes(self, path: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def fit_in(self, uris: Iterable[str], max_bytes: int) -> bool:
        """Return whether the files, given as ``DataFrame.inputFiles`` URIs, total at most ``max_bytes``."""
        resolved = (self._resolve(self._uri(uri)) for uri in uris)
        sizes = (fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved)
        return all(total <= max_bytes for total in accumulate(sizes))

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_path: str, path: str) -> None:
        """Rename a staged file or folder to its final path, which must not already exist."""
        self.require_absent(path)
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(staging_path), hadoop_path):
            raise OSError(f"could not rename {staging_path} to {path}")

    def discard(self, folder: str) -> None:
        """Recursively delete a temporary folder. Only pass randomly named folders created by this run."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
            raise OSError(f"could not remove {folder}")
