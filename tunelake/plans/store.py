"""Stored tables in a shared folder, with one record of the files that belong together.

Parquet has no MERGE and Spark cannot overwrite a table it is reading, so every write goes to
a new folder. What a table consists of is written in a record, a small file below ``_records``
that lists the folders of all tables. A write counts once a new record names it, and a record
appears whole or not at all. Writes inside ``with store.together():`` share one record, so
readers see all of them or none, and a run that fails changes nothing.

A table may be split into parts by an expression (see ``layouts``): the play log by day, artist
tables by a hash of the id. A load then reads only the parts that it can collide with, and an
update rewrites only those that change; all other files stay as they are.

The store removes superseded files only if it wrote them itself in the same run, and keeps those
of the record before the last for readers still at work. Older leftovers are those that no
record of the folder names. It assumes one writer at a time, as a scheduled job has.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunelake.operators.constraints import ConstraintViolation
from tunelake.plans.layouts import LAYOUTS, Layout
from tunelake.session import list_children, read_text, remove_own, write_text

_RECORD = re.compile(r"^(\d{10})\.json$")
PART = "_part"
#: Ids are random letters and digits, which only a codec with an entropy coder makes smaller.
CODEC = "zstd"
#: Files have levels: 0 for appends, one more for each time they were merged, and this for whole parts.
WHOLE = 9


class TableStore:
    def __init__(self, spark: SparkSession, root: str, bases: dict[str, str] | None = None,
                 schemas: dict[str, StructType] | None = None, layouts: dict[str, Layout] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})
        self.schemas = dict(schemas or {})
        self.layouts = LAYOUTS if layouts is None else layouts
        self._known: tuple[int, dict] = (0, {"tables": {}, "progress": {}})
        self._staged: dict | None = None
        self._made: set[str] = set()
        self._before: set[str] = set()

    # Records -------------------------------------------------------------------------------

    def _newest(self) -> tuple[int, dict]:
        numbers = [int(m.group(1)) for c in list_children(self.spark, f"{self.root}/_records") if (m := _RECORD.match(c))]
        newest = max(numbers, default=0)
        if newest != self._known[0]:
            self._known = newest, json.loads(read_text(self.spark, f"{self.root}/_records/{newest:010d}.json"))
        return self._known

    def _state(self) -> dict:
        return self._newest()[1] if self._staged is None else self._staged

    @contextmanager
    def together(self, **progress: int | str) -> Iterator[None]:
        """Make all writes inside count at once, with the ``progress`` of the job that makes them.

        This store reads its own writes at once, others only after the end. If anything fails,
        nothing has changed.
        """
        if self._staged is not None:  # part of a larger unit
            yield
            self._staged["progress"].update(progress)
            return
        number, record = self._newest()
        self._staged = copy.deepcopy(record)
        try:
            yield
            self._staged["progress"].update(progress)
            if self._staged != record:
                write_text(self.spark, f"{self.root}/_records/{number + 1:010d}.json", json.dumps(self._staged))
        finally:
            self._staged = None
            self._clear(record)

    def _clear(self, before: dict) -> None:
        """Remove what this run wrote and neither the last record nor the one before it names."""
        live = {f for r in (before, self._newest()[1]) for t in r["tables"].values() for part in t["parts"].values()
                for f, _ in part}
        for folder in self._made - live:
            remove_own(self.spark, f"{self.root}/{folder}")
        self._made &= live

    def progress(self, job: str) -> int | str | None:
        """How far a job has come, as noted with its last finished unit."""
        return self._state()["progress"].get(job)

    def note(self, **progress: int | str) -> None:
        """Note how far jobs have come."""
        with self.together():
            self._staged["progress"].update(progress)

    # Reading -------------------------------------------------------------------------------

    def _entry(self, name: str) -> dict | None:
        found = self._state()["tables"].get(name)
        if found is None and name in self.bases:
            found = {"base": self.bases[name], "parts": {}, "schema": None}
        return found

    def exists(self, name: str) -> bool:
        return self._entry(name) is not None

    def parts(self, name: str) -> list[str]:
        """Names of the parts that hold rows."""
        return sorted((self._entry(name) or {"parts": {}})["parts"])

    def state_paths(self, name: str, parts: list[str] | None = None) -> list[str]:
        """Folders whose rows are the table's state, or that of some parts."""
        entry = self._entry(name)
        if entry is None:
            return []
        chosen = entry["parts"] if parts is None else [p for p in parts if p in entry["parts"]]
        return ([entry["base"]] if entry["base"] else []) + [
            f"{self.root}/{folder}" for p in chosen for folder, _ in entry["parts"][p]]

    def read(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """The table, or only some of its parts (and what isn't split into parts yet)."""
        entry = self._entry(name)
        if entry is None:
            raise KeyError(f"table {name} has no state under {self.root}")
        schema = StructType.fromJson(entry["schema"]) if entry["schema"] else self.schemas.get(name)
        paths = self.state_paths(name, parts)
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    # Writing -------------------------------------------------------------------------------

    def _write(self, name: str, df: DataFrame, level: int = 0, checked: bool = True) -> dict[str, list]:
        """Write rows to a new folder; return its parts. Rows that break the table's rules are refused."""
        layout = self.layouts.get(name, Layout())
        folder = f"{name}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        nulls = Observation()
        if checked and layout.required:
            df = df.observe(nulls, *(F.count_if(F.col(c).isNull()).alias(c) for c in layout.required))
        self._made.add(folder)
        if layout.part:
            rows = df.withColumn(PART, F.expr(layout.part)).hint("rebalance", F.col(PART))
            rows.sortWithinPartitions(PART, *layout.order).write.partitionBy(PART).parquet(path, compression=CODEC)
        else:
            df.write.parquet(path, compression=CODEC)
        folders = [c for c in list_children(self.spark, path) if c.startswith(f"{PART}=")]
        if checked and (folders or not layout.part):  # Spark observes nothing where no row can be
            broken = [f"{name} not_null:{c}: {n}" for c, n in (nulls.get if layout.required else {}).items() if n]
            if layout.key:
                keys = self.spark.read.schema(df.schema).parquet(path).groupBy(*layout.key).count().where("count > 1")
                broken += [f"{name} pk: {keys.count()} repeated"] if not keys.isEmpty() else []
            if broken:
                remove_own(self.spark, path)
                self._made.discard(folder)
                raise ConstraintViolation("write refused, rules violated: " + ", ".join(broken))
        if not layout.part:
            return {"": [[folder, level]]}
        found = {c.removeprefix(f"{PART}="): [[f"{folder}/{c}", level]] for c in folders}
        self._made.discard(folder)
        self._made |= {f for part in found.values() for f, _ in part}
        return found

    def _put(self, name: str, df: DataFrame, base: str | None, parts: dict[str, list]) -> None:
        self._staged["tables"][name] = {"base": base, "parts": parts, "schema": json.loads(df.schema.json())}

    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the whole new state of the table."""
        with self.together():
            self._put(name, df, None, self._write(name, df, WHOLE))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to the table's state; return them as written."""
        with self.together():
            new = self._write(name, df)
            old = self._entry(name) or {"base": None, "parts": {}}
            self._put(name, df, old["base"], old["parts"] | {p: old["parts"].get(p, []) + f for p, f in new.items()})
            paths = [f"{self.root}/{f}" for part in new.values() for f, _ in part]
        return self.spark.read.schema(df.schema).parquet(*paths) if paths else self.spark.createDataFrame([], df.schema)

    def adopt(self, name: str) -> None:
        """Split a table that still lies at its base path into parts, once."""
        entry = self._entry(name)
        if entry is None or not entry["base"]:
            return
        with self.together():
            rows = self.read(name)
            self._put(name, rows, None, self._write(name, rows, WHOLE, checked=False))

    def update(self, name: str, batch: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Let ``change(stored, batch)`` add and replace rows; rewrite only the parts that get other rows.

        Both the batch's rows and those they change must lie in the same part.
        """
        part = F.expr(self.layouts.get(name, Layout()).part or "''").cast("string")
        entry = self._entry(name)
        if entry is None or entry["base"]:  # not in parts yet
            stored = self.read(name) if entry else batch.limit(0)
            self.replace(name, change(stored, batch))
            return
        stored = self.read(name, [r[0] for r in batch.select(part).distinct().collect()])
        after = change(stored, batch).select(*stored.columns).persist()
        try:
            touched = [r[0] for r in after.subtract(stored).select(part).distinct().collect()]
            if touched:
                with self.together():
                    new = self._write(name, after.where(part.isin(touched)), WHOLE)
                    self._put(name, after, None, self._entry(name)["parts"] | new)
        finally:
            after.unpersist()

    def compact(self, name: str, most: int = 64) -> None:
        """Merge the small files of repeated appends, at most ``most`` of a size in each part.

        Merged files are merged again only once there are as many of them, so a row is rewritten a few
        times however long a stream runs, and large files of old rows are left alone.
        """
        parts = (self._entry(name) or {"parts": {}})["parts"]
        levels = {level for files in parts.values() for _, level in files}
        for level in sorted(levels):
            full = {p: own for p, files in parts.items() if len(own := [f for f, at in files if at == level]) > most}
            if not full:
                continue
            rows = self.spark.read.schema(self.read(name).schema).parquet(*(f"{self.root}/{f}" for own in full.values() for f in own))
            with self.together():
                new = self._write(name, rows, level + 1, checked=False)
                entry = self._entry(name)
                merged = {p: [x for x in entry["parts"][p] if x[1] != level] + new[p] for p in full}
                self._put(name, rows, entry["base"], entry["parts"] | merged)
            parts = self._entry(name)["parts"]

    # Reading by name -----------------------------------------------------------------------

    def publish(self, names: list[str], prefix: str = "", database: str | None = None) -> None:
        """(Re)define a view per table, all of the same record.

        Without ``database`` they are temporary views of this session; any session that can reach
        the folder may call this and query the tables by name. With it, the views are also defined
        in the catalog for sessions that know only the catalog. It has no way to switch several
        views in one step, so there a reader between two of them can see both states.
        """
        frames = {n: self.read(n) for n in names}
        if database is None:
            for n, df in frames.items():
                df.createOrReplaceTempView(prefix + n)
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for n, df in frames.items():
            columns = ", ".join(f"`{c}`" for c in df.columns)
            union = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{p}`" for p in self.state_paths(n))
            self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{prefix}{n}` AS {union}")

    def leftovers(self) -> list[str]:
        """Folders that the newest record doesn't name: for the folder's keeper to remove, once no reader needs them."""
        live = {f for t in self._newest()[1]["tables"].values() for part in t["parts"].values() for f, _ in part}
        folders = [f"{t}/{f}" for t in list_children(self.spark, self.root) if not t.startswith("_")
                   for f in list_children(self.spark, f"{self.root}/{t}")]
        split = [f"{f}/{c}" for f in folders for c in list_children(self.spark, f"{self.root}/{f}") if c.startswith(f"{PART}=")]
        whole = [f for f in folders if f not in live and not any(x.startswith(f + "/") for x in live)]
        return sorted(f"{self.root}/{f}" for f in [*whole, *(x for x in split if x not in live and x.rsplit("/", 1)[0] not in whole)])
