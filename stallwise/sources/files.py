"""Folder listings and small marker files on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A thin wrapper for Hadoop file system operations that the DataFrame API does not expose."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._claimed: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def read(self, path: str) -> str:
        """Read a small file as text."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, path: str, text: str = "") -> None:
        """Create a file atomically, so readers never see a partial write. The file must not already exist."""
        fs, hadoop_path = self._locate(path)
        write_path = (
            self._path_class(hadoop_path.getParent(), f".{uuid.uuid4().hex}")
            if text
            else hadoop_path
        )
        with closing(fs.create(write_path, False)) as stream:
            stream.write(text.encode())
        if text and (fs.exists(hadoop_path) or not fs.rename(write_path, hadoop_path)):
            raise FileExistsError(path)

    def claim(self, path: str) -> str:
        """Register an unused output path as owned by this instance and return it fully qualified."""
        if self.exists(path):
            raise FileExistsError(path)
        self._claimed.add(path := self.qualified(path))
        return path

    def discard(self, path: str) -> None:
        """Recursively delete a path claimed by this instance. Any other path is ignored."""
        if path in self._claimed:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
            self._claimed.remove(path)

    def create_folder(self, path: str, temporary: bool = False) -> str:
        """Claim a path and create a folder there. A temporary folder is deleted when the application exits."""
        fs, hadoop_path = self._locate(path := self.claim(path))
        fs.mkdirs(hadoop_path)
        if temporary:
            fs.deleteOnExit(hadoop_path)
        return path
