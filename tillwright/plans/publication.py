"""Changes to several warehouse tables that take effect together or not at all.

Parquet has neither MERGE nor transactions, and overwriting a path while reading it loses the input. So the new content
of every affected partition is first written aside, next to the rows that it replaces. Only then are the partitions
overwritten. An error at any point before the end puts the earlier rows back. If the whole process dies while it
overwrites, the next load finds the mark that it left, and finishes the job before it reads anything.

Staged rows are of three kinds: `new` ones, `old` ones that they replace, and `kept` ones that share a partition with
them. A table's next state is new + kept, its earlier one old + kept. Partitions that the table did not have yet are moved
into it as they were staged, the others are written again. One writer at a time is assumed, except that one
process may change different partitions at the same time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.upsert import replace_partitions
from tillwright.session import checkpoint_root, folders_in, mark, move_folder, path_exists, remove_own_folder

if TYPE_CHECKING:
    from tillwright.plans.warehouse import Warehouse

KIND = "row_kind"
NEXT, EARLIER = ("new", "kept"), ("old", "kept")

#: The keys of up to so many replaced rows are sent to every task, which saves a shuffle of all rows stored around them.
FEW_KEYS = 1_000_000
#: Partitions with more files than this, on average, are written anew in larger ones.
MANY_FILES = 16


def finish_stopped(wh: Warehouse) -> int:
    """Complete publications that a stopped process left half done; returns their number.

    Their staging folders stay, marked as done: this run did not make them.
    """
    stopped = [path for path in folders_in(wh.spark, f"{wh.root}/_staging") if path.rsplit("/", 1)[1] not in wh.publishing
               and path_exists(wh.spark, f"{path}/_PUBLISHING") and not path_exists(wh.spark, f"{path}/_DONE")]
    for path in stopped:
        for table in folders_in(wh.spark, path):
            _install(wh, path, table.rsplit("/", 1)[1], NEXT)
        mark(wh.spark, f"{path}/_DONE")
    return len(stopped)


def _staged(wh: Warehouse, path: str, name: str) -> DataFrame:
    return wh.spark.read.schema(wh.stored_schema(name).add(KIND, "string")).parquet(f"{path}/{name}")


def _partitions(wh: Warehouse, path: str) -> dict[str, str]:
    """Folders of partitions right under `path`, by partition."""
    return {f.rsplit("=", 1)[1]: f for f in folders_in(wh.spark, path) if f"/{wh.part}=" in f}


def _move_added(wh: Warehouse, path: str, name: str, moved: list[tuple[str, str]]) -> None:
    """Move staged partitions that the table lacks into it; `moved` gets the old and new place of each."""
    stored = {*_partitions(wh, wh.path(name))}
    for kind in ("old", "kept"):  # Of these, the table may lack only what a stopped process was about to write.
        stored |= {*_partitions(wh, f"{path}/{name}/{KIND}={kind}")}
    for part, folder in _partitions(wh, f"{path}/{name}/{KIND}=new").items():
        if part not in stored:
            place = f"{wh.path(name)}/{wh.part}={part}"
            move_folder(wh.spark, folder, place)
            moved.append((folder, place))


def _install(wh: Warehouse, path: str, name: str, kinds: tuple[str, str], moved: list[tuple[str, str]] | None = None) -> None:
    if wh.is_partitioned(name) and kinds == NEXT:
        _move_added(wh, path, name, [] if moved is None else moved)
    staged = _staged(wh, path, name)
    rows = staged.where(F.col(KIND).isin(*kinds)).drop(KIND)
    if not wh.is_partitioned(name):
        rows.write.mode("overwrite").parquet(wh.path(name))
        return
    found = staged.select(KIND, wh.part).distinct().collect()
    if not found:
        return
    filled = {r[1] for r in found if r[0] in kinds}
    stored = {int(part) for part in _partitions(wh, wh.path(name))}
    replace_partitions(rows, wh.path(name), wh.part, sorted(({r[1] for r in found} - filled) & stored))


class Publication:
    """Stage changes with `upsert` and `replace`, then `publish` them all.

    `on_step` is told "staged" before the first table changes, and each table's name once it has changed.
    """

    def __init__(self, wh: Warehouse, on_step: Callable[[str], None] | None = None):
        finish_stopped(wh)
        self.wh, self.path = wh, f"{wh.root}/_staging/{uuid.uuid4().hex}"
        self._tables: list[str] = []
        self._step = on_step or (lambda _: None)

    def _stage(self, name: str, rows: DataFrame, kind: str | None = None, in_place: bool = False) -> None:
        """`in_place`: the rows come as files of a dated table hold them, so each task has few partitions already."""
        by = [KIND]
        if kind:
            rows = rows.withColumn(KIND, F.lit(kind))
        if self.wh.is_partitioned(name):
            by.append(self.wh.part)
        if self.wh.is_partitioned(name) and not in_place:
            # Ranges of (partition, key) spread a large month over many tasks.
            rows = rows.repartitionByRange(self.wh.part, *filter(None, [self.wh.key(name)]))
        rows.write.mode("append").partitionBy(*by).parquet(f"{self.path}/{name}")

    def _new(self, name: str) -> DataFrame:
        return _staged(self.wh, self.path, name).where(F.col(KIND) == "new").drop(KIND)

    def upsert(self, name: str, rows: DataFrame, removed: DataFrame | None = None,
               moved_from: set[int] | None = None, in_place: bool = False) -> DataFrame:
        """Replace stored rows that have the key of one of `rows` in every column, and add the others. Stored rows with
        a key in `removed` go. Returns the new rows as staged, so that later steps need not compute them again.

        `moved_from` names all partitions that may hold one of the keys, apart from those of `rows`. Without it the
        whole table is searched for the keys. `in_place` says that `rows` come from files of a dated table.
        """
        wh, key = self.wh, self.wh.key(name)
        wh.own(name)
        self._tables.append(name)
        self._stage(name, wh.prepared(name, rows), "new", in_place)
        new = self._new(name)
        keys = new.select(key) if removed is None else new.select(key).union(removed.select(key)).distinct()
        in_place = False
        if wh.is_partitioned(name):
            affected = {r[0] for r in new.select(wh.part).distinct().collect()} | (moved_from or set())
            searched = wh.stored(name) if moved_from is None else wh.stored_in(name, affected.__contains__)
            checkpoint_root(wh.spark)
            found = searched.select(key, wh.part).join(keys, key, "left_semi").checkpoint()
            # A key may have moved, so partitions that hold its stored row are affected too.
            places = {r[0]: r[1] for r in found.groupBy(wh.part).count().collect()}
            affected |= set(places)
            stored, keys = wh.stored_in(name, affected.__contains__), found.select(key).distinct()
            if sum(places.values()) <= FEW_KEYS:
                keys = F.broadcast(keys)
                in_place = len(stored.inputFiles()) <= MANY_FILES * len(affected)
        else:
            stored = wh.stored(name)
        kind = F.when(F.col("_matched"), "old").otherwise("kept")
        marked = stored.join(keys.withColumn("_matched", F.lit(True)), key, "left").withColumn(KIND, kind).drop("_matched")
        self._stage(name, marked, in_place=in_place)
        return new.select(*wh.schema(name).fieldNames())

    def replace(self, name: str, rows: DataFrame, in_place: bool = False) -> DataFrame:
        """Replace the whole table by `rows`, and return them as staged. `in_place` is that of `upsert`."""
        self.wh.own(name)
        self._tables.append(name)
        self._stage(name, self.wh.prepared(name, rows), "new", in_place)
        self._stage(name, self.wh.stored(name), "old", in_place=True)
        return self._new(name).select(*self.wh.schema(name).fieldNames())

    def state(self, name: str) -> DataFrame:
        """The table as it will be: partitions without changes as stored, the others as staged."""
        staged = _staged(self.wh, self.path, name)
        next_rows = staged.where(F.col(KIND).isin(*NEXT)).drop(KIND)
        if self.wh.is_partitioned(name):
            affected = [r[0] for r in staged.select(self.wh.part).distinct().collect()]
            next_rows = next_rows.unionByName(self.wh.stored(name).where(~F.col(self.wh.part).isin(affected)))
        return next_rows.select(*self.wh.schema(name).fieldNames())

    def discard(self) -> None:
        """Forget what was staged; no table changes."""
        self._tables = []
        remove_own_folder(self.wh.spark, self.path)

    def publish(self) -> None:
        """Change all staged tables. On an error put back what they held, and raise it."""
        self._step("staged")
        if not self._tables:
            return
        change = self.path.rsplit("/", 1)[1]
        self.wh.publishing.add(change)
        try:
            self._change_tables()
        finally:
            self.wh.publishing.discard(change)

    def _change_tables(self) -> None:
        spark, touched, moved = self.wh.spark, [], []
        mark(spark, f"{self.path}/_PUBLISHING")
        try:
            for name in self._tables:
                touched.append(name)
                _install(self.wh, self.path, name, NEXT, moved)
                self._step(name)
        except Exception:
            for staged, place in moved:
                move_folder(spark, place, staged)
            for name in touched:
                _install(self.wh, self.path, name, EARLIER)
            mark(spark, f"{self.path}/_DONE")
            remove_own_folder(spark, self.path)
            raise
        mark(spark, f"{self.path}/_DONE")
        remove_own_folder(spark, self.path)
