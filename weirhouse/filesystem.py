"""Single-path operations via the Hadoop FileSystem API, which supports any storage Spark is configured for."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``. For bulk file operations, see ``sources.files``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``directory``."""
        prefix = self.qualified(directory) + "/"
        matches = self._hadoop.globStatus(self._path(f"{directory}/{pattern}")) or []
        return sorted(
            match.getPath().toString().removeprefix(prefix) for match in matches
        )

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._hadoop.mkdirs(self._path(directory))

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Intended only for working directories created by the current run."""
        self._hadoop.delete(self._path(directory), True)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory. Raise ``OSError`` if ``target`` already exists or the move fails."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Cannot move {source} to {target}.")

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str, *, draft: str) -> None:
        """Create a small file atomically by writing to the temporary path ``draft`` and renaming it."""
        stream = self._hadoop.create(self._path(draft))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.make_folder(path.rpartition("/")[0])
        self.rename(draft, path)
