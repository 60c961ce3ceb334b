"""Replacing several Parquet tables together.

Each commit writes its tables into a new version folder and then switches
one small pointer file with an atomic rename.  Readers resolve the pointer,
so they see either all old tables or all new ones, never a mix, and a job
that dies half-way leaves the previous version current.  Earlier versions
are left in place for the operator to expire; nothing is deleted here.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any file system Spark reads, is a folder."""
    _, _, p, fs = _jvm_fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Writes ``text`` to ``path`` through a temporary file and an atomic rename that replaces it."""
    jvm, conf, target, fs = _jvm_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    replace_path(spark, tmp.toString(), path)


def replace_path(spark: SparkSession, source: str, target: str) -> None:
    """Renames ``source`` onto ``target``, replacing it in one step."""
    jvm, conf, dst, _ = _jvm_fs(spark, target)
    src = jvm.org.apache.hadoop.fs.Path(source)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    gateway = spark.sparkContext._gateway
    opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = overwrite
    fc.rename(src, dst, opts)


def read_text(spark: SparkSession, path: str) -> str | None:
    jvm, conf, p, fs = _jvm_fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


class TableStore:
    """A folder of tables committed together under one pointer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> dict | None:
        text = read_text(self.spark, f"{self.root}/{POINTER}")
        return json.loads(text) if text else None

    def path(self, name: str) -> str:
        state = self.current()
        if state is None or name not in state["tables"]:
            raise FileNotFoundError(f"no committed table {name!r} under {self.root}")
        return state["tables"][name]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def has(self, name: str) -> bool:
        state = self.current()
        return state is not None and name in state["tables"]

    def begin(self, keep: bool = True) -> "Version":
        """A new version to write tables into one by one; ``publish`` makes it current."""
        return Version(self, keep)

    def commit(self, tables: dict[str, DataFrame], meta: dict | None = None, keep: bool = True) -> dict:
        """Writes every table into a new version, then makes that version current.

        With ``keep`` the tables of the previous version that are not
        rewritten stay part of the new version.
        """
        version = uuid.uuid4().hex
        previous = self.current() or {"tables": {}}
        paths = dict(previous["tables"]) if keep else {}
        for name, df in tables.items():
            path = f"{self.root}/v-{version}/{name}"
            df.write.mode("errorifexists").parquet(path)
            paths[name] = path
        state = {"version": version, "tables": paths, "meta": meta or {}}
        write_text_atomically(self.spark, f"{self.root}/{POINTER}", json.dumps(state))
        return state


class Version:
    """Tables written into one new version of a store, published together.

    ``write`` returns the table read back from storage, so later tables of
    the same version are computed from stored data instead of recomputing
    their inputs.
    """

    def __init__(self, store: TableStore, keep: bool):
        self.store = store
        self.version = uuid.uuid4().hex
        previous = store.current() or {"tables": {}}
        self.paths = dict(previous["tables"]) if keep else {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.store.root}/v-{self.version}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self.paths[name] = path
        return self.store.spark.read.parquet(path)

    def write_split(self, names: tuple[str, str], df: DataFrame, flag: str, more: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Stores the rows of ``df`` with ``flag`` under the first name, the others and ``more`` under the second, in one pass over ``df``."""
        root = f"{self.store.root}/v-{self.version}/{'-or-'.join(names)}"
        df.withColumn(flag, F.coalesce(flag, F.lit(False))).write.mode("errorifexists").partitionBy(flag).parquet(root)
        for name, value, added in zip(names, ("true", "false"), (more.limit(0), more)):
            self.paths[name] = f"{root}/{flag}={value}"
            added.write.mode("append").parquet(self.paths[name])  # also where no row had this value
        return tuple(self.store.spark.read.parquet(self.paths[name]) for name in names)

    def write_lines(self, name: str, lines: DataFrame, by: list[str], order: list[str]) -> None:
        """One text file per value of ``by``, with its ``xml`` rows sorted by ``order``.

        Each file is streamed by one task, which sorts on disk where memory is short.
        """
        path = f"{self.store.root}/v-{self.version}/{name}"
        placed = lines.repartition(*by).sortWithinPartitions(*by, *order)
        placed.select(*by, "xml").write.partitionBy(*by).option("lineSep", "\n").text(path)
        self.paths[name] = path

    def publish(self, meta: dict | None = None) -> dict:
        state = {"version": self.version, "tables": self.paths, "meta": meta or {}}
        write_text_atomically(self.store.spark, f"{self.store.root}/{POINTER}", json.dumps(state))
        return state
