"""Files of a folder on any file system that Spark reads: listing and moving."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

#: A move waits for the file system, not for the processor, so many can be under way.
MOVES_AT_ONCE = 16


class Folder:
    """One folder, reached through Hadoop's file systems like Spark's own reads."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self.root = self._path(path)
        self._fs = self.root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self.root)

    def names(self, pattern: str = "*") -> list[str]:
        """Names of the files that lie directly in the folder, empty ones included."""
        if not self.exists():
            return []
        found = [s.getPath().getName() for s in self._fs.listStatus(self.root) if s.isFile()]
        return sorted(n for n in found if fnmatchcase(n, pattern))

    def folders(self) -> list[str]:
        """Names of the folders that lie directly in this one."""
        if not self.exists():
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self.root) if s.isDirectory())

    def data_names(self) -> list[str]:
        """Names of the files in the folder that Spark would read."""
        return [n for n in self.names() if not n.startswith(("_", "."))]

    def fingerprint(self, pattern: str = "*") -> str:
        """A digest of the files' paths, sizes and dates, to know a delivery again."""
        one = self._fs.getFileStatus(self.root).isFile()
        files = self._fs.globStatus(self.root if one else self._path(self.root, pattern))
        found = sorted((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in files)
        return hashlib.sha256(repr(found).encode()).hexdigest()[:32]

    def make(self) -> None:
        self._fs.mkdirs(self.root)

    def move_all(self, names: Iterable[str], target: str) -> None:
        """Move files that lie directly in this folder to ``target``, several at a time; those whose names are taken there stay."""
        there = self._path(target)
        self._fs.mkdirs(there)

        def move(name: str) -> None:
            new = self._path(there, name)
            if not self._fs.exists(new):
                self._fs.rename(self._path(self.root, name), new)

        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            list(pool.map(move, names))

    def rename(self, target: str) -> bool:
        """Give this folder another path in one step; False if something is there already."""
        java, new = self._spark.sparkContext._gateway, self._path(target)
        self._fs.mkdirs(new.getParent())
        hadoop = java.jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(self._fs.getUri(), self._spark._jsc.hadoopConfiguration())
        try:
            context.rename(self._fs.makeQualified(self.root), self._fs.makeQualified(new),
                           java.new_array(getattr(hadoop, "Options$Rename"), 0))
        except Py4JJavaError:
            if self._fs.exists(new):
                return False
            raise
        return True
