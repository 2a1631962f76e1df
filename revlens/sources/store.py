"""Parquet tables whose current state is named by one manifest.

Every write goes to a new folder ``<root>/<table>/v=<stamp>``; a job never
overwrites what it reads.  A written version counts once a manifest names it.
Manifests are small numbered files; the newest one lists the folders of every
table, and appears in one step (a rename).  Tables that a job publishes together
therefore change together: a reader sees all of them or none, and an
interrupted job leaves nothing but folders that no manifest names.  Older
versions are kept; removing them is the operator's decision.

A table may be stored in parts (facts by month, staging tables by run).  Then a
job can replace some parts, drop them or add rows to them, and read only those
it needs.

A manifest also records which batches of a stream its tables include, so that
a stream that repeats a batch after a restart knows that it has been applied.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable
from copy import deepcopy
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFESTS = "_manifests"
SCHEMA = "_SCHEMA"  # the written columns, so that a table without rows can be read
PART = "part"  # storage partition of tables kept in parts; not a column of the table


class ConflictError(RuntimeError):
    """Another job published to the same folder since this one began."""


@dataclass(frozen=True)
class Version:
    """A written version of a table, not yet published."""

    name: str
    path: str
    rows: int
    mode: str = "whole"  # or "replace" or "append": what it does to the table's parts
    parts: tuple[str, ...] = ()
    dropped: tuple[str, ...] = field(default=())


def month_part(date_key: str = "date_key") -> Column:
    """The part of a row by the month of its ``yyyyMMdd`` key."""
    return (F.col(date_key) / F.lit(100)).cast("int").cast("string")


class TableStore:
    """The tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # ---- files ----

    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _list(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []

    def _write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode()))
        out.close()

    def _read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return text

    def _schema(self, version: str) -> StructType:
        return StructType.fromJson(json.loads(self._read_text(f"{self.root}/{version}/{SCHEMA}")))

    # ---- reading ----

    def update(self) -> Update:
        """Changes to several tables, to be published in one step."""
        numbers = [n for n in self._list(f"{self.root}/{MANIFESTS}") if n.endswith(".json")]
        if not numbers:
            return Update(self, 0, {"tables": {}, "applied": {}})
        return Update(self, int(numbers[-1][:-5]), json.loads(self._read_text(f"{self.root}/{MANIFESTS}/{numbers[-1]}")))

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The table's current state, or None when it was never published."""
        return self.update().read(name, parts)

    def exists(self, name: str) -> bool:
        return name in self.update().state["tables"]

    def count(self, name: str) -> int:
        """Rows of the table: as counted while it was written, else by a scan."""
        rows = self.update().state["tables"][name].get("rows")
        return self.read(name).count() if rows is None else rows

    def read_version(self, version: Version) -> DataFrame:
        """A written version as a table."""
        return self._frame(version.path, [version.path])

    def _frame(self, schema_of: str, paths: list[str]) -> DataFrame:
        schema = self._schema(schema_of)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{p}" for p in paths]).drop(PART)

    # ---- writing ----

    def write(self, name: str, df: DataFrame, sort_by: list[str] | None = None) -> Version:
        """Write ``df`` as a new version of the whole table."""
        return self._written(name, df.sortWithinPartitions(*sort_by) if sort_by else df, df.schema, False)

    def write_parts(self, name: str, df: DataFrame, part: Column, sort_by: list[str] | None = None,
                    replaces: Iterable[str] | None = None, append: bool = False,
                    finish: Callable[[DataFrame], DataFrame] | None = None) -> Version:
        """Write ``df`` in parts.  By default it is the whole table; with ``replaces``
        it takes the place of these parts, rows or none; with ``append`` it adds rows.

        Rows are range-partitioned by part first, so that a part has about one file
        and a large one still spreads over several tasks.  ``finish`` makes the stored
        columns of the rows once they are in place, so that wide ones need not travel;
        it sorts them as it needs."""
        order = [PART, *(sort_by or [])]
        rows = df.withColumn(PART, part).repartitionByRange(*order)
        df, rows = (finish(df), finish(rows)) if finish else (df, rows.sortWithinPartitions(*order))
        version = self._written(name, rows, df.schema, True)
        if append:
            return Version(name, version.path, version.rows, "append", version.parts)
        if replaces is None:
            return version
        dropped = {f"{PART}={p}" for p in replaces} - set(version.parts)
        return Version(name, version.path, version.rows, "replace", version.parts, tuple(sorted(dropped)))

    def _written(self, name: str, df: DataFrame, schema: StructType, in_parts: bool) -> Version:
        path = f"{name}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        seen = Observation()
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd")
        (writer.partitionBy(PART) if in_parts else writer).parquet(f"{self.root}/{path}")
        self._write_text(f"{self.root}/{path}/{SCHEMA}", schema.json())
        parts = [p for p in self._list(f"{self.root}/{path}") if p.startswith(f"{PART}=")] if in_parts else []
        return Version(name, path, seen.get.get("rows", 0), parts=tuple(parts))

    def publish(self, *versions: Version) -> None:
        """Make written versions the current state of their tables, all in one step."""
        update = self.update()
        for version in versions:
            update.add(version)
        update.publish()

    def write_published(self, name: str, df: DataFrame, **kwargs) -> DataFrame:
        """Write and publish in one step; returns the table read back."""
        version = self.write(name, df, **kwargs)
        self.publish(version)
        return self.read_version(version)


class Update:
    """The state a job started from, with the changes it has made so far.

    Nobody else sees the changes before ``publish``."""

    def __init__(self, store: TableStore, number: int, state: dict):
        self.store, self.number, self.state = store, number, deepcopy(state)

    def applied(self, stream: str) -> int:
        """The last batch of a stream that the tables include; -1 if none."""
        return self.state["applied"].get(stream, -1)

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The table as this update sees it; ``parts`` limits what is read."""
        entry = self.state["tables"].get(name)
        if entry is None:
            return None
        if parts is None and "whole" in entry:
            return self.store._frame(entry["schema"], [entry["whole"]])
        wanted = None if parts is None else {"", *(f"{PART}={p}" for p in parts)}
        return self.store._frame(entry["schema"], [p for k, paths in sorted(entry["parts"].items()) if wanted is None or k in wanted for p in paths])

    def add(self, version: Version) -> DataFrame:
        """Take a written version in; returns the table with it."""
        own = {p: [f"{version.path}/{p}"] for p in version.parts}
        before = self.state["tables"].get(version.name, {"parts": {}})["parts"]
        if version.mode == "whole":
            entry = {"parts": own or {"": [version.path]}, "whole": version.path, "rows": version.rows}
        elif version.mode == "append":
            entry = {"parts": before | {k: before.get(k, []) + v for k, v in own.items()}}
        else:
            entry = {"parts": {k: v for k, v in before.items() if k not in version.dropped} | own}
        self.state["tables"][version.name] = entry | {"schema": version.path}
        return self.read(version.name)

    def publish(self, **applied: int) -> None:
        """Switch to the new state; ``applied`` names the last batch of each stream it includes."""
        self.state["applied"] |= applied
        text = json.dumps(self.state)
        folder = f"{self.store.root}/{MANIFESTS}"
        target, draft = f"{folder}/{self.number + 1:010d}.json", f"{folder}/{uuid.uuid4().hex}.draft"
        self.store._write_text(draft, text)
        fs, path = self.store._fs(target)
        if fs.exists(path) or not fs.rename(self.store._Path(draft), path):
            raise ConflictError(f"{target} exists: another job published since this one began")
        self.number += 1
