"""Stored tables whose partitions are replaced safely.

A table is a folder of row folders, each written once and never changed, and a
list of which partitions of which row folders count.  An update writes its rows
into a new folder and then a new list; the list appears in one step, by a rename.
A job that stops before it leaves the table as it was, and one that runs again
does the whole update again.  Readers see either all of an update or nothing.

One job at a time may update a table.  Folders that no longer count stay where
they are; ``unused_folders`` names them for a clean-up by your own rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class PartitionedTable:
    """A table at ``path`` with the partition column ``by``, which its rows carry."""

    def __init__(self, spark: SparkSession, path: str, by: str = "day"):
        self.spark, self.path, self.by = spark, path.rstrip("/"), by

    def _fs(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        p, fs = self._fs(folder)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def _lists(self) -> list[str]:
        return sorted(n for n in self._names(f"{self.path}/_lists") if n.endswith(".json"))

    def state(self) -> dict | None:
        """The newest list: ``parts`` (partition folder to row folder) and ``schema``; None before the first update."""
        lists = self._lists()
        if not lists:
            return None
        return json.loads(self.spark.read.text(f"{self.path}/_lists/{lists[-1]}", wholetext=True).first()[0])

    def exists(self) -> bool:
        return bool(self._lists())

    def read(self, parts: Iterable[str] | None = None) -> DataFrame | None:
        """All rows, or those of some partition folders; None before the first update."""
        state = self.state()
        if state is None:
            return None
        wanted = state["parts"] if parts is None else {p: state["parts"][p] for p in parts if p in state["parts"]}
        schema = T.StructType.fromJson(state["schema"])
        if not wanted:
            return self.spark.createDataFrame([], schema)
        folders = [f"{self.path}/rows/{folder}/{part}" for part, folder in wanted.items()]
        return (self.spark.read.schema(schema).option("basePath", f"{self.path}/rows").parquet(*folders)
                .select(*schema.names))

    def write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Write rows into a folder that does not count yet; returns it with its partition folders."""
        folder = f"write={uuid.uuid4().hex}"
        rows.write.partitionBy(self.by).parquet(f"{self.path}/rows/{folder}")
        return folder, [n for n in self._names(f"{self.path}/rows/{folder}") if n.startswith(f"{self.by}=")]

    def commit(self, folder: str | None, parts: Iterable[str], schema: T.StructType, gone: Iterable[str] = ()) -> None:
        """Let ``parts`` of a row folder count in place of what they held, and ``gone`` no more."""
        lists, state = self._lists(), self.state() or {"parts": {}}
        left = {p: f for p, f in state["parts"].items() if p not in set(gone)}
        text = json.dumps({"parts": left | {p: folder for p in parts}, "schema": schema.jsonValue()})
        number = int(lists[-1].removesuffix(".json")) + 1 if lists else 0
        draft, fs = self._fs(f"{self.path}/_lists/{uuid.uuid4().hex}.draft")
        stream = fs.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not fs.rename(draft, self._fs(f"{self.path}/_lists/{number:012d}.json")[0]):
            raise RuntimeError(f"{self.path}: the list of partitions was updated by another job")

    def replace(self, rows: DataFrame, gone: Iterable[str] = ()) -> None:
        """Replace every partition that ``rows`` has rows for, and drop the partition folders ``gone``."""
        folder, parts = self.write(rows)
        self.commit(folder, parts, rows.schema, gone)

    def upsert(self, rows: DataFrame, keys: Sequence[str], latest: Sequence[str] = ()) -> None:
        """Add rows; stored ones of the same partition and keys (nulls equal) go.

        With ``latest``, of all stored and new rows with equal keys the one
        with the largest values in these columns stays.  Only partitions that
        get new rows are read and written.  Without any row the table is
        created empty, or stays as it is.
        """
        folder, parts = self.write(rows)
        state = self.state()
        if state and any(p in state["parts"] for p in parts):
            new = self.spark.read.schema(rows.schema).option("basePath", f"{self.path}/rows").parquet(
                *[f"{self.path}/rows/{folder}/{p}" for p in parts]).select(*rows.columns)
            old = self.read(parts)
            if latest:
                merged = (old.unionByName(new).groupBy(self.by, *keys)
                          .agg(F.max_by(F.struct(*rows.columns), F.struct(*latest)).alias("row")).select("row.*"))
            else:
                merged = old.join(new, [old[k].eqNullSafe(new[k]) for k in [self.by, *keys]], "left_anti").unionByName(new)
            folder, parts = self.write(merged)
        if parts or state is None:
            self.commit(folder, parts, rows.schema)

    def expire(self, column: str, cutoff: int, first_kept: str) -> None:
        """Drop rows with ``column`` below ``cutoff``.

        Partitions whose value sorts before ``first_kept`` hold none else and
        are dropped unread; only that one is filtered row by row.
        """
        state = self.state()
        if state is None:
            return
        edge = f"{self.by}={first_kept}"
        gone = [p for p in state["parts"] if p < edge]
        rows = self.read([edge]).filter(F.col(column) >= F.lit(cutoff))
        self.replace(rows, [*gone, edge])

    def unused_folders(self) -> list[str]:
        """Row folders that no partition of the newest list is read from."""
        used = set((self.state() or {"parts": {}})["parts"].values())
        return [f"{self.path}/rows/{n}" for n in self._names(f"{self.path}/rows") if n.startswith("write=") and n not in used]
