"""Parquet tables with idempotent commits, safe to retry after a failure or a replay.

Every write goes to a new directory, `commit=<number>/write=<kind>-<token>`, and becomes visible
only once Spark adds the `_SUCCESS` marker. Nothing is renamed, overwritten or deleted, so this is
safe on object stores, readers never see a partial write, and repeating a commit number is a no-op.
A table supports one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number, shiftright, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from holdfast.filesystem import find_files, unique_name
from holdfast.plans.sizing import create_local_df

logger = logging.getLogger(__name__)

# Commit number for a table's initial load. It sorts before every 32-bit delivery number or batch ID.
INITIAL_COMMIT = -(2**32)

# A table with `auto_compact` is compacted once a read would have to merge more writes than this.
MAX_LIVE_WRITES = 32

# A table with `cluster_by` is sorted by a hash of that column, in Parquet pages of PAGE_ROWS rows.
# Lookups of up to MAX_LISTED_KEYS values skip non-matching pages; larger ones do a full scan.
PAGE_ROWS = 256
MAX_LISTED_KEYS = 10_000
_CLUSTER_COLUMN = "_cluster"

# A snapshot holds the whole table as of its commit; a delta holds only the added or changed rows.
SNAPSHOT, DELTA = "snapshot", "delta"

_SUCCESS_MARKER_PATTERN = re.compile(
    rf"(.*/commit=(-?\d+)/write=({SNAPSHOT}|{DELTA})-\w+)/_SUCCESS"
)


class TableWrite(NamedTuple):
    number: int
    kind: str
    folder: str


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table at `path`.

    With a `schema`, the table can be read before its first commit. With `keys`, commits upsert on
    those columns. The keys are stored in column metadata, so readers need not specify them.
    Set `cluster_by` on tables that every batch uses for lookups; see `read_around`.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    auto_compact: bool = False
    cluster_by: str | None = None

    def commit_numbers(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        return sorted({write.number for write in self._writes()})

    def has(self, commit_number: int) -> bool:
        return bool(self._writes([commit_number]))

    def existed_before(self, commit_number: int) -> bool:
        """Return whether any commit precedes `commit_number`."""
        return bool(self._live_writes(commit_number))

    def commit(
        self,
        commit_number: int,
        df: DataFrame,
        still_needed: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append `df`, or upsert it by key, unless `commit_number` is already committed.

        If this triggers a compaction, only the rows returned by `still_needed` are retained.
        """
        if self.has(commit_number):
            return
        self._write(commit_number, DELTA, df)
        if (
            self.auto_compact
            and len(self._live_writes(commit_number + 1)) > MAX_LIVE_WRITES
        ):
            self._write(
                commit_number,
                SNAPSHOT,
                still_needed(self.read(before=commit_number + 1)),
            )

    def compact(self) -> None:
        """Rewrite the table as one snapshot, after which the earlier commits are no longer read."""
        self._write(self.commit_numbers()[-1], SNAPSHOT, self.read())

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the new snapshot."""
        commit_number = max(self.commit_numbers(), default=-1) + 1
        return self.spark.read.schema(df.schema).parquet(
            self._write(commit_number, SNAPSHOT, df)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the version preceding commit `before`."""
        return self._current(before).drop(_CLUSTER_COLUMN)

    def read_around(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Read the rows whose `cluster_by` value occurs in `keys_df`. May return other rows too.

        A small lookup reads only a few pages per write, regardless of table size.
        """
        key_hashes = (
            keys_df.select(self._cluster())
            .distinct()
            .limit(MAX_LISTED_KEYS + 1)
            .toArrow()
        )
        if len(key_hashes) > MAX_LISTED_KEYS:
            return self.read(before)
        hash_literals = ", ".join(f"{value}L" for value in key_hashes[0].to_pylist())
        predicate = (
            f"{_CLUSTER_COLUMN} IN ({hash_literals})" if hash_literals else "false"
        )
        return self._current(before).where(predicate).drop(_CLUSTER_COLUMN)

    def read_commit(self, commit_number: int) -> DataFrame:
        """Read the delta written by a single `commit`."""
        deltas = [
            write for write in self._writes([commit_number]) if write.kind == DELTA
        ]
        return self._scan(deltas).drop("commit", _CLUSTER_COLUMN)

    def _cluster(self) -> Column:
        return xxhash64(self.cluster_by)

    def _current(self, before: int | None) -> DataFrame:
        live_writes = self._live_writes(before)
        keys = list(self.keys) or self._recorded_keys(live_writes)
        if not keys or len(live_writes) < 2:
            return self._scan(live_writes).drop("commit")
        # The first write is by far the largest, so only later writes are deduplicated with a window.
        base_df = self._scan(live_writes[:1])
        updates_df = self._scan(live_writes[1:])
        version_rank = row_number().over(
            Window.partitionBy(keys).orderBy(desc("commit"))
        )
        latest_df = (
            updates_df.withColumn("_age", version_rank)
            .where(col("_age") == 1)
            .drop("_age")
        )
        return latest_df.unionByName(base_df.join(updates_df, keys, "left_anti")).drop(
            "commit"
        )

    def _writes(self, commit_numbers: Iterable[int | str] = "*") -> list[TableWrite]:
        """List completed writes in commit order, with each commit's snapshot after its delta."""
        writes = {}
        commit_globs = ",".join(f"commit={number}/write=*" for number in commit_numbers)
        for marker in find_files(self.spark, self.path, f"{{{commit_globs}}}/_SUCCESS"):
            if match := _SUCCESS_MARKER_PATTERN.fullmatch(marker):
                write_dir, commit_str, kind = match.groups()
                writes.setdefault(
                    (commit_str, kind), TableWrite(int(commit_str), kind, write_dir)
                )
        return sorted(
            writes.values(), key=lambda write: (write.number, write.kind == SNAPSHOT)
        )

    def _live_writes(self, before: int | None = None) -> list[TableWrite]:
        """Return the latest snapshot and subsequent deltas, listing older commits only if needed."""
        writes = []
        if self.auto_compact and before is not None and before > MAX_LIVE_WRITES:
            writes = self._writes(range(before - MAX_LIVE_WRITES - 1, before))
        if not any(write.kind == SNAPSHOT for write in writes):
            writes = [w for w in self._writes() if before is None or w.number < before]
        last_snapshot_index = max(
            (i for i, w in enumerate(writes) if w.kind == SNAPSHOT), default=0
        )
        return writes[last_snapshot_index:]

    def _recorded_keys(self, writes: list[TableWrite]) -> list[str]:
        schema = self.schema or self._scan(writes[-1:]).schema
        return [field.name for field in schema if field.metadata.get("table_key")]

    def _scan(self, writes: list[TableWrite]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is not None:
            internal_columns = (
                [_CLUSTER_COLUMN, "commit"] if self.cluster_by else ["commit"]
            )
            schema = StructType(
                [
                    *self.schema,
                    *(StructField(name, LongType()) for name in internal_columns),
                ]
            )
            if not writes:
                return create_local_df(self.spark, [], schema)
            reader = reader.schema(schema)
        elif not writes:
            raise FileNotFoundError(f"no finished write in {self.path}")
        return reader.parquet(*(write.folder for write in writes)).drop("write")

    def _write(self, commit_number: int, kind: str, df: DataFrame) -> str:
        for field in df.schema:
            if (is_key := field.name in self.keys) or field.metadata.get("table_key"):
                df = df.withMetadata(field.name, field.metadata | {"table_key": is_key})
        write_dir = f"{self.path}/commit={commit_number}/write={unique_name(kind)}"
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self.cluster_by:
            # Repartitioning on the leading bits gives each file a few hash ranges without sampling.
            hashed_df = df.withColumn(_CLUSTER_COLUMN, self._cluster())
            df = hashed_df.repartition(
                shiftright(_CLUSTER_COLUMN, 48)
            ).sortWithinPartitions(_CLUSTER_COLUMN)
            options["parquet.page.row.count.limit"] = PAGE_ROWS
        df.write.options(**options).parquet(
            write_dir, partitionBy=list(self.partition_by)
        )
        logger.info("wrote %s", write_dir)
        return write_dir


def create_lookup_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    by: str,
    keys: Sequence[str] = (),
) -> StoredTable:
    """Create an auto-compacting table, clustered on the column `by` for per-batch lookups."""
    return StoredTable(spark, path, schema, keys, auto_compact=True, cluster_by=by)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a stored table, or a plain Parquet file or directory."""
    table = StoredTable(spark, path)
    return (
        table.read()
        if find_files(spark, path, "commit=*")
        else spark.read.parquet(path)
    )
