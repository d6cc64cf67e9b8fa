"""File system operations that the DataFrame API does not provide.

They use the Hadoop FileSystem API, so they support every location the Spark session can read or
write, with the same credentials.
"""

from urllib.parse import quote

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._created: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the path qualified with its scheme and authority, independent of the working directory."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def absolute_path(self, path: str) -> str:
        """Return the absolute path, without scheme or authority."""
        return self._hadoop.makeQualified(self._path(path)).toUri().getPath()

    def uri_for_tasks(self, path: str) -> str:
        """Return a URI for ``path`` compatible with the Arrow file systems used in Python tasks."""
        uri = self._hadoop.getUri()
        scheme = "s3" if uri.getScheme() == "s3a" else uri.getScheme()
        return f"{scheme}://{uri.getAuthority() or ''}{quote(self.absolute_path(path))}"

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def subfolders(self, path: str) -> list[str]:
        """Return the sorted names of the immediate subdirectories of ``path``."""
        entries = self._hadoop.listStatus(self._path(path))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._hadoop.mkdirs(self._path(target).getParent())
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def create_scratch(self, path: str) -> None:
        """Create a scratch directory that is deleted on application exit, unless discarded earlier."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._hadoop.deleteOnExit(self._path(path))
        self._created.add(path)

    def discard_from_scratch(self, path: str) -> None:
        """Delete a direct child of a directory that this instance created with ``create_scratch``."""
        if path.rpartition("/")[0] not in self._created:
            raise ValueError(f"{path} is not in a scratch folder of this run")
        self._hadoop.delete(self._path(path), True)

    def discard_scratch(self) -> None:
        """Delete only the directories that this instance created with ``create_scratch``."""
        while self._created:
            folder = self._path(self._created.pop())
            self._hadoop.delete(folder, True)
            self._hadoop.cancelDeleteOnExit(folder)
