"""Stored tables: results of one run, and sets of tables that other jobs read by name.

A job writes into a folder of its own run and never deletes anything: a
stopped run leaves an unreferenced folder and the job can simply be rerun.
Reading back the written table cuts the lineage, so later readers scan files
instead of recomputing the plan.

:class:`PublishedTables` gives such folders stable names. Its list of names
and folders is a small file of its own, and a refresh writes the next one only
after all its tables are stored. So readers see the tables of one refresh, or
those of the next, and never some of both. Folders that no list names any more
are left to the retention rules of the file system.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import run_dir


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` to ``<root>/<name>`` (which must not exist yet) and return the stored table."""
    path = os.path.join(root, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_run(df: DataFrame, job: str, name: str | None = None) -> DataFrame:
    """Write the result of one job run into a fresh folder below the work folder and read it back."""
    root = run_dir(df.sparkSession, job)
    return publish_table(df, root, name or job)


class _Files:
    """The few file operations that Spark's readers and writers lack, on any file system it can use."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path(folder).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def names(self, folder: str) -> list[str]:
        if not self._fs.exists(self._path(folder)):
            return []
        return sorted(str(s.getPath().getName()) for s in self._fs.listStatus(self._path(folder)))

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_whole(self, path: str, text: str) -> None:
        """Create a file that readers see whole or not at all; fails if it exists."""
        unfinished = f"{path}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(unfinished), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if self._fs.exists(self._path(path)) or not self._fs.rename(self._path(unfinished), self._path(path)):
            raise FileExistsError(f"another refresh was published meanwhile: {path}")


class PublishedTables:
    """A set of tables below ``root`` that are read by name and replaced together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._lists = os.path.join(root, "_published")

    def version(self) -> int:
        """Number of the newest published refresh, 0 if there is none."""
        numbers = [int(n[: -len(".json")]) for n in _Files(self.spark, self.root).names(self._lists) if n.endswith(".json")]
        return max(numbers, default=0)

    def _list_file(self, version: int) -> str:
        return os.path.join(self._lists, f"{version:012d}.json")

    def folders(self) -> dict[str, str]:
        """The folder of each table, below ``root``."""
        version = self.version()
        return json.loads(_Files(self.spark, self.root).read(self._list_file(version))) if version else {}

    def read(self, *names: str) -> DataFrame:
        """A table, or several with the same columns as one."""
        folders = self.folders()
        if missing := [n for n in names if n not in folders]:
            raise FileNotFoundError(f"not published below {self.root}: {', '.join(missing)}")
        return self.spark.read.parquet(*(os.path.join(self.root, folders[n]) for n in names))

    def open_views(self) -> list[str]:
        """Make all tables of the newest refresh views of this session, for SQL, in place of older ones.

        The views keep showing that refresh until they are opened again.
        """
        folders = self.folders()
        for name, folder in folders.items():
            self.spark.read.parquet(os.path.join(self.root, folder)).createOrReplaceTempView(name)
        return sorted(folders)

    def refresh(self) -> Refresh:
        """Begin to replace some or all tables."""
        return Refresh(self)


class Refresh:
    """Tables that are stored one by one and published together."""

    def __init__(self, tables: PublishedTables):
        self._tables = tables
        self._after = tables.version()
        self._run = os.path.join("runs", uuid.uuid4().hex)
        self._changed: dict[str, str | None] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store a table under its name; other readers still see the old one."""
        stored = publish_table(df, os.path.join(self._tables.root, self._run), name)
        self._changed[name] = os.path.join(self._run, name)
        return stored

    def write_parts(self, df: DataFrame, column: str, parts: list[int]) -> None:
        """Store the rows of each value of ``column`` as a table ``column=value``; those of ``parts`` without rows go."""
        folder = os.path.join(self._tables.root, self._run)
        df.write.partitionBy(column).parquet(folder)
        written = {n for n in _Files(df.sparkSession, folder).names(folder) if n.startswith(f"{column}=")}
        for name in {f"{column}={p}" for p in parts} | written:
            self._changed[name] = os.path.join(self._run, name) if name in written else None

    def publish(self) -> None:
        """Let readers see all written tables at once. Tables that were not written stay as they are."""
        folders = {n: f for n, f in {**self._tables.folders(), **self._changed}.items() if f}
        files = _Files(self._tables.spark, self._tables.root)
        files.write_whole(self._tables._list_file(self._after + 1), json.dumps(folders, sort_keys=True))
