"""File operations for the warehouse on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerkit.session import unique_name


class HadoopFileSystem:
    """Wraps the file system containing ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()
        self.root = self._system.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def entries(self, directory: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> None:
        if not self._system.rename(self._path(path), self._path(new_path)):
            raise OSError(f"cannot rename {path} to {new_path}")

    def new_folder(self, parent: str, label: str) -> str:
        """Create an empty directory with a unique name and return its path."""
        directory = f"{parent}/{unique_name(label)}"
        self._system.mkdirs(self._path(directory))
        self._own_folders.add(directory)
        return directory

    def spare(self, parent: str) -> None:
        """Protect directories this instance has already created under ``parent`` from deletion."""
        protected_dirs = [
            path for path in list(self._own_folders) if path.startswith(f"{parent}/")
        ]
        self._own_folders.difference_update(protected_dirs)

    def remove_if_own(self, path: str) -> bool:
        """Delete a path only if it is, or is under, a directory that this instance created."""
        if not any(
            f"{path}/".startswith(f"{owned_dir}/")
            for owned_dir in list(self._own_folders)
        ):
            return False
        self._system.delete(self._path(path), True)
        self._own_folders.discard(path)
        return True
