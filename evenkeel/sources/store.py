"""Partitioned Parquet tables with atomic multi-table commits.

Each table is hash-partitioned into buckets by one column, and each write adds at most one directory
(a "piece") per bucket. Upserts are copy-on-write and rewrite only the pieces with matching keys, so
a read is a plain scan, and a key lookup scans only the relevant buckets.

Plain Parquet has no transactions, so a commit writes new directories and then publishes a small
manifest listing the pieces of every table. A job that fails before publishing leaves the tables
unchanged. Directories are never modified or deleted. Use one writer per store at a time.
"""

import copy
import json
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import batched
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, lit, pmod, xxhash64

from evenkeel.execution import broadcast_if_small, cached, run_concurrently
from evenkeel.sources.filesystem import Folder
from evenkeel.sources.tables import Table, ddl

# Bucket count for new or overwritten tables. Defaults to one per core, and at least MIN_BUCKETS.
BUCKETS_SETTING = "spark.evenkeel.store.buckets"
MIN_BUCKETS = 16
# Once a bucket has this many pieces, the next write compacts all but the oldest into its output.
MAX_PIECES = 16

# Up to this many lookup values are broadcast without deduplication, which avoids a shuffle.
_FEW_VALUES = 200_000
_FORMAT = 2
_LINKED = "linked"
_PLACE = {"_write": "string", "_bucket": "int"}

# A partition directory, identified by (write ID, bucket).
Piece = tuple[str, int]


class Change(NamedTuple):
    """A pending write: the target table, the rows and the write mode."""

    table: Table
    rows: DataFrame
    mode: Literal["append", "upsert", "overwrite"]
    delete_if: Column | None = None


def append(table: Table, df: DataFrame) -> Change:
    """Build a change that appends rows."""
    return Change(table, df, "append")


def upsert(table: Table, df: DataFrame, delete_if: Column | None = None) -> Change:
    """Build a change that upserts rows by key. Rows matching `delete_if` act as deletes."""
    return Change(table, df, "upsert", delete_if)


def delete(table: Table, keys: DataFrame) -> Change:
    """Build a change that deletes the rows with the given keys."""
    return upsert(table, keys.select(*table.address), delete_if=lit(True))


def overwrite(table: Table, df: DataFrame) -> Change:
    """Build a change that replaces all rows."""
    return Change(table, df, "overwrite")


@dataclass
class _ManifestEntry:
    """One table's metadata in a commit manifest. Each bucket lists its write IDs, oldest first."""

    name: str
    columns: dict[str, str]
    key: list[str]
    bucket_by: str
    buckets: list[list[str]]
    linked_path: str | None = None
    last_write: str | None = None
    highest: int | None = None

    def bucket_of(self, value: Column | None = None) -> Column:
        value = col(self.bucket_by) if value is None else value
        hashed = xxhash64(value.cast(self.columns[self.bucket_by]))
        return pmod(hashed, lit(len(self.buckets))).cast("int")

    def pieces(self) -> list[Piece]:
        return [
            (write_id, bucket)
            for bucket, write_ids in enumerate(self.buckets)
            for write_id in write_ids
        ]

    def crowded_pieces(self) -> set[Piece]:
        full_buckets = [
            item for item in enumerate(self.buckets) if len(item[1]) >= MAX_PIECES
        ]
        return {
            (write_id, bucket)
            for bucket, write_ids in full_buckets
            for write_id in write_ids[1:]
        }

    def record(
        self, write_id: str, filled: Collection[int], replaced: Collection[Piece]
    ) -> None:
        """Record a write in each `filled` bucket, in place of the oldest piece it replaced."""
        self.last_write = write_id
        for bucket, write_ids in enumerate(self.buckets):
            updated_ids = [
                write_id if (old_id, bucket) in replaced else old_id
                for old_id in write_ids
            ]
            unique_ids = dict.fromkeys([*updated_ids, write_id])
            write_ids[:] = [w for w in unique_ids if w != write_id or bucket in filled]


class Store:
    """A snapshot of the tables at a location, taken when opened, plus this instance's commits."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Folder(spark, location).qualified()
        self._log = Folder(spark, f"{self.location}/_commits")
        latest_file = self._log.last_name("*.json")
        empty_manifest = {"format": _FORMAT, "commit": 0, "tables": [], "steps": []}
        manifest = (
            json.loads(self._log.read_text(latest_file))
            if latest_file
            else empty_manifest
        )
        if manifest.get("format") != _FORMAT:
            raise ValueError(
                f"{location} has another format; export its tables with that version."
            )
        self._commit = manifest["commit"]
        self._steps = manifest["steps"]
        self._entries = {
            entry["name"]: _ManifestEntry(**entry) for entry in manifest["tables"]
        }

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return table.name in self._entries

    def tables(self) -> list[Table]:
        """Return all tables, including any columns added since they were created."""
        return [
            Table(e.name, e.columns, tuple(e.key), e.bucket_by)
            for e in self._entries.values()
        ]

    def finished(self, step: str) -> bool:
        """Return whether a commit was made with this step name."""
        return step in self._steps

    def create(self, *tables: Table) -> None:
        """Create each table with no rows if it does not already exist."""
        if new_entries := [
            self._entry(table) for table in tables if not self.has(table)
        ]:
            self._publish(new_entries)

    def link(self, paths: dict[Table, str]) -> None:
        """Register missing tables over existing Parquet data without copying or modifying it."""
        new_entries = {
            table: self._entry(table) for table in paths if not self.has(table)
        }
        for table, entry in new_entries.items():
            entry.linked_path = Folder(self.spark, paths[table]).qualified()
            entry.record(_LINKED, filled=range(len(entry.buckets)), replaced=())
        if new_entries:
            self._publish(new_entries.values())

    def read(self, table: Table, within: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it does not exist.

        `within` holds lookup values for the bucketing column and optionally other columns. If
        given, only matching rows are returned, and only their buckets are scanned.
        """
        entry = self._entry(table)
        if within is None or not entry.pieces():
            return self._scan(entry, entry.pieces()).select(*entry.columns)
        keys, pruned_df = self._narrow(entry, within)
        return pruned_df.join(keys, keys.columns, "left_semi").select(*entry.columns)

    def rows_of(self, table: Table, value: object) -> DataFrame:
        """Return the rows whose bucketing column equals `value`, using predicate pushdown."""
        entry = self._entry(table)
        in_bucket = col("_bucket") == entry.bucket_of(lit(value))
        bucket_df = self._scan(entry, entry.pieces()).filter(in_bucket)
        return bucket_df.filter(col(entry.bucket_by) == value).select(*entry.columns)

    def last_written(self, table: Table) -> DataFrame:
        """Return the rows inserted or updated by the table's latest write."""
        entry = self._entry(table)
        latest_pieces = [
            piece for piece in entry.pieces() if piece[0] == entry.last_write
        ]
        return (
            self._scan(entry, latest_pieces)
            .filter("_carried IS NULL")
            .select(*entry.columns)
        )

    def highest(self, table: Table, at_least: int = 0) -> int:
        """Return the high-water mark of the table's first key column, floored at `at_least`.

        The first call scans the column for higher values. Later commits persist and update the
        mark, and never lower it.
        """
        entry = self._entries.setdefault(table.name, self._entry(table))
        if entry.highest is None:
            entry.highest = self._highest_in(entry, entry.pieces(), at_least)
        return max(entry.highest, at_least)

    def commit(self, *changes: Change, step: str | None = None) -> None:
        """Atomically apply one change per table, creating missing tables and columns.

        `step` labels the commit so that a restarted job can check for it with `finished`.
        """
        entries = {change.table.name: self._entry(change.table) for change in changes}
        if len(entries) < len(changes):
            raise ValueError("A commit takes one change per table.")
        for change in changes:
            _merge_schema(entries[change.table.name], change.rows)
        run_concurrently(
            self.spark,
            *[partial(self._apply, c, entries[c.table.name]) for c in changes],
        )
        self._publish(entries.values(), step)

    def compact(self) -> None:
        """Rewrite all tables with one piece per bucket, using the session's bucket count."""
        self.commit(*[overwrite(table, self.read(table)) for table in self.tables()])

    def adopt(self, *tables: Table) -> None:
        """Copy any of these tables that are still linked into buckets, enabling bucket pruning."""
        linked_tables = [
            t
            for t in tables
            if any(_LINKED in write_ids for write_ids in self._entry(t).buckets)
        ]
        if linked_tables:
            self.commit(
                *[overwrite(table, self.read(table)) for table in linked_tables]
            )

    def _entry(self, table: Table) -> _ManifestEntry:
        """Return a copy of the table's manifest entry, adding any missing declared columns."""
        if self.has(table):
            entry = copy.deepcopy(self._entries[table.name])
        else:
            entry = _ManifestEntry(
                table.name, {}, list(table.key), table.address[0], self._empty_buckets()
            )
        entry.columns = table.columns | entry.columns
        return entry

    def _empty_buckets(self) -> list[list[str]]:
        default_count = max(MIN_BUCKETS, self.spark.sparkContext.defaultParallelism)
        return [
            []
            for _ in range(
                int(self.spark.conf.get(BUCKETS_SETTING, None) or default_count)
            )
        ]

    def _scan(self, entry: _ManifestEntry, pieces: Collection[Piece]) -> DataFrame:
        """Read the pieces, including partition columns and the `_carried` flag on copied rows."""
        file_columns = entry.columns | {"_carried": "boolean"}
        base_path = f"{self.location}/{entry.name}"
        dfs = []
        if paths := [
            f"{base_path}/_write={w}/_bucket={b}" for w, b in pieces if w != _LINKED
        ]:
            reader = self.spark.read.schema(ddl(file_columns | _PLACE)).option(
                "basePath", base_path
            )
            dfs.append(reader.parquet(*paths))
        if linked_buckets := [
            bucket for write_id, bucket in pieces if write_id == _LINKED
        ]:
            linked_df = self.spark.read.schema(ddl(file_columns)).parquet(
                entry.linked_path
            )
            linked_df = linked_df.withColumns(
                {"_write": lit(_LINKED), "_bucket": entry.bucket_of()}
            )
            all_linked = len(linked_buckets) == len(entry.buckets)
            dfs.append(
                linked_df
                if all_linked
                else linked_df.filter(col("_bucket").isin(linked_buckets))
            )
        if dfs:
            return reduce(DataFrame.unionByName, dfs)
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`"
            for name, dtype in (file_columns | _PLACE).items()
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _narrow(
        self, entry: _ManifestEntry, values: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return `values` as semi or anti join keys, and a scan pruned to their buckets and range.

        The min/max filter lets Parquet skip older files, e.g. when looking up new dates or runs.
        """
        # Cast bounds to strings so that dates of any year survive the round trip through Python.
        bounds = [
            agg_fn(name).cast("string")
            for name in values.columns
            for agg_fn in (F.min, F.max)
        ]
        stats = values.agg(F.count("*"), collect_set(entry.bucket_of()), *bounds)
        count, buckets, *bounds = stats.first()
        pieces = [
            (write_id, bucket)
            for bucket in buckets
            for write_id in entry.buckets[bucket]
        ]
        df = self._scan(entry, pieces).filter(col("_bucket").isin(buckets))
        for (name, dtype), min_max in zip(values.dtypes, batched(bounds, 2)):
            df = df.filter(
                col(name).between(*[lit(bound).cast(dtype) for bound in min_max])
            )
        is_small = count <= _FEW_VALUES
        return (
            broadcast(values) if is_small else broadcast_if_small(values.distinct())
        ), df

    def _highest_in(
        self, entry: _ManifestEntry, pieces: Collection[Piece], at_least: int
    ) -> int:
        if not pieces:
            return at_least
        # The filter lets Parquet skip row groups whose statistics show no higher key.
        higher_df = self._scan(entry, pieces).filter(col(entry.key[0]) > at_least)
        max_key = higher_df.agg(F.max(entry.key[0])).first()[0]
        return at_least if max_key is None else max_key

    def _apply(self, change: Change, entry: _ManifestEntry) -> None:
        """Write one change, copying over the unchanged rows from the pieces it replaces."""
        if change.mode == "overwrite":
            entry.buckets = self._empty_buckets()
        replaced = entry.crowded_pieces()
        source_df = change.rows.withColumn("_bucket", entry.bucket_of())
        not_deleted = (
            lit(True)
            if change.delete_if is None
            else ~change.delete_if.eqNullSafe(True)
        )
        if change.mode != "upsert" or not entry.pieces():
            self._write(
                entry,
                source_df.filter(not_deleted),
                self._scan(entry, replaced),
                replaced,
            )
            return
        with cached(source_df, at_once=False):
            keys, pruned_df = self._narrow(
                entry, source_df.select(*change.table.address)
            )
            matched_df = pruned_df.join(keys, keys.columns, "left_semi")
            replaced |= set(map(tuple, matched_df.select(*_PLACE).distinct().collect()))
            unchanged_df = self._scan(entry, replaced).join(
                keys, keys.columns, "left_anti"
            )
            self._write(entry, source_df.filter(not_deleted), unchanged_df, replaced)

    def _write(
        self,
        entry: _ManifestEntry,
        new_df: DataFrame,
        unchanged_df: DataFrame,
        replaced: set[Piece],
    ) -> None:
        write_id = f"{self._commit + 1:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.location}/{entry.name}/_write={write_id}"
        copied_df = unchanged_df.drop("_write").withColumn("_carried", lit(True))
        # Unlike a repartition, rebalancing splits a bucket that is skewed by a hot key.
        df = new_df.unionByName(copied_df, allowMissingColumns=True).hint(
            "rebalance", "_bucket"
        )
        sorted_df = df.sortWithinPartitions("_bucket", entry.bucket_by, *entry.key)
        sorted_df.write.partitionBy("_bucket").parquet(path)
        written_buckets = {
            int(name.split("=")[1])
            for name in Folder(self.spark, path).names("_bucket=*")
        }
        entry.record(write_id, written_buckets, replaced)
        if entry.highest is not None:
            written_pieces = [(write_id, bucket) for bucket in written_buckets]
            entry.highest = self._highest_in(entry, written_pieces, entry.highest)

    def _publish(
        self, updated_entries: Collection[_ManifestEntry], step: str | None = None
    ) -> None:
        commit_id = self._commit + 1
        steps = self._steps + ([step] if step else [])
        entries = self._entries | {entry.name: entry for entry in updated_entries}
        tables = [asdict(entry) for entry in entries.values()]
        manifest = {
            "format": _FORMAT,
            "commit": commit_id,
            "tables": tables,
            "steps": steps,
        }
        try:
            self._log.publish_text(f"{commit_id:012d}.json", json.dumps(manifest))
        except FileExistsError as exc:
            raise RuntimeError(
                f"Another job changed {self.location}; run again."
            ) from exc
        self._commit, self._steps, self._entries = commit_id, steps, entries


def _merge_schema(entry: _ManifestEntry, df: DataFrame) -> None:
    for name, dtype in df.dtypes:
        if entry.columns.setdefault(name, dtype) != dtype:
            raise ValueError(
                f"{entry.name}.{name} is {entry.columns[name]}; the rows hold {dtype}."
            )
