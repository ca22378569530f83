"""File and directory utilities for any Hadoop file system: local, HDFS or an object store."""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. No part of this write is visible, so it can be retried."""


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths out of the JVM."""
    return len(df._jdf.inputFiles())


def list_input_files(df: DataFrame) -> DataFrame:
    """Return each input file's URI in a `path` column. The paths never pass through Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("path")


class Folder:
    """A directory that may not exist yet. Names passed to its methods are relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(self._new_path(path)).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._at("")).isFile()

    def visible_names(self, name: str = "") -> list[str]:
        """List the entries that are not hidden from Spark. For a file, list its own name."""
        entries = self._fs.listStatus(self._at(name)) if self.exists(name) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return len(
            self._fs.globStatus(self._new_path(f"{escaped_path}/{pattern}")) or ()
        )

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._at(name))

    def delete(self) -> None:
        self._fs.delete(self._at(""), True)

    def move(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise ConcurrentWriteError(
                f"Could not move {name} to {new_name} in {self.path}"
            )

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, without overwriting an existing one."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)


class Journal:
    """A commit log of JSON files numbered from 1. Adding an entry commits a write."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:012d}.json"

    def last_number(self) -> int:
        """Find the latest entry number by binary search, as large directories are slow to list."""

        def is_missing(number: int) -> bool:
            return not self._folder.exists(self._name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def entry(self, number: int) -> dict:
        return json.loads(self._folder.read(self._name(number)))

    def entries(self) -> list[dict]:
        return [self.entry(number) for number in range(1, self.last_number() + 1)]

    def add(self, number: int, entry: dict) -> None:
        self._folder.create(self._name(number), json.dumps(entry).encode())
