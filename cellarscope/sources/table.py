"""Output tables: Parquet directories with atomic commits, so a failed job leaves no partial change.

Every write goes to a new numbered subdirectory and is visible only once its commit marker exists.
Nothing is overwritten, renamed or deleted, so the protocol is as safe on object stores as on HDFS.
A table supports only one writer at a time.

Within a write, readings are partitioned by day. No file spans two days, so time filters can skip
files using Parquet statistics, even after late data or compaction has mixed old and new rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cellarscope.functions.clock import local_day
from cellarscope.functions.columns import is_true
from cellarscope.operators.keyed import last_per_key, union_all
from cellarscope.sources.files import Folder
from cellarscope.sources.schemas import TableSpec

COMMIT_MARKER = "_COMPLETE"
FULL, APPEND, UPSERT = "full", "append", "upsert"
# Compacted writes supersede all earlier writes, like a full write, but keep the seed visible.
ALL_APPENDS, ALL_UPSERTS = "appends", "upserts"
_WRITE = "_write"
_REMOVED = "_removed"
_DAY = "local_day"


@dataclass(frozen=True)
class Write:
    """A write to a table, stored in its own subdirectory. The label is its idempotency key."""

    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}" + (
            f"-{self.label}" if self.label else ""
        )

    @classmethod
    def parse(cls, name: str) -> "Write":
        number, kind, *label = name.split("-", 2)
        return cls(int(number), kind, "".join(label))


class Table:
    """A keyed table on top of optional, read-only ``seed`` rows.

    Labelled writes are idempotent: repeating one returns the previously written rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        seed: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = spec.name
        self.keys = list(spec.keys)
        self.schema = StructType.fromDDL(spec.schema)
        self._daily_by = spec.daily_by
        self._seed = seed
        self._folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Return the table's current rows, merging upserts and deletes on read."""
        live_writes = self._live_writes()
        upsert_indices = (
            i
            for i, write in enumerate(live_writes)
            if write.kind in (UPSERT, ALL_UPSERTS)
        )
        base_count = next(upsert_indices, len(live_writes))
        parts = (
            [self._scan(live_writes[:base_count], self.schema)] if base_count else []
        )
        if self._shows_seed(live_writes):
            parts.append(self._seed)
        base_df = (
            union_all(parts)
            if parts
            else self._aligned(self.spark.range(1).drop("id").limit(0))
        )
        if base_count == len(live_writes):
            return base_df
        changes_df = self._changes(live_writes[base_count:])
        latest_df = last_per_key(changes_df, self.keys, [_WRITE]).filter(
            ~is_true(_REMOVED)
        )
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        return unchanged_df.unionByName(latest_df.drop(_WRITE, _REMOVED)).select(
            *self.schema.names
        )

    def is_new(self) -> bool:
        """Return whether the table has neither seed rows nor a committed write."""
        return self._seed is None and self.last_write() is None

    def last_write(self) -> Write | None:
        """Return the latest committed write, if any."""
        return next(filter(self._is_complete, reversed(self._attempts())), None)

    def has_write(self, label: str) -> bool:
        """Return whether a write with the given label has been committed."""
        return self._labelled(label) is not None

    def written(self, label: str) -> DataFrame:
        """Read the rows of the committed write with the given label."""
        return self.rows_of(self._labelled(label))

    def appends(self) -> list[Write]:
        """List all committed appends, including those already compacted."""
        return [
            w for w in self._attempts() if w.kind == APPEND and self._is_complete(w)
        ]

    def rows_of(self, write: Write) -> DataFrame:
        """Read the rows written by a single append or full replacement."""
        return self._scan([write], self.schema)

    def replace(
        self, rows: DataFrame, label: str = "", folders_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents and return the written rows, including extra columns.

        Unlike ``upsert``, this permanently hides the seed, including rows added to it later.
        """
        return self._scan([self._write(rows, FULL, label, folders_by)], rows.schema)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows and return them as written. Their keys must not already be in the table."""
        return self.rows_of(self._write(self._aligned(rows), APPEND, label))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are not yet in the table."""
        return rows if self.is_new() else rows.join(self.read(), self.keys, "left_anti")

    def upsert(
        self, rows: DataFrame, label: str = "", replacing: DataFrame | None = None
    ) -> None:
        """Insert or update rows by key, writing only the delta.

        Keys in ``replacing`` that are absent from ``rows`` are deleted.
        """
        changes_df = self._aligned(rows)
        if self.is_new():
            self._write(changes_df, APPEND, label)
            return
        if replacing is not None:
            changes_df = (
                changes_df.withColumn(_REMOVED, lit(False))
                .join(replacing.select(*self.keys), self.keys, "full")
                .fillna({_REMOVED: True})
            )
        self._write(changes_df, UPSERT, label)

    def compact(self, max_writes: int = 1) -> None:
        """Compact the live writes into one if they exceed ``max_writes``, preserving the seed."""
        live_writes = self._live_writes()
        if len(live_writes) <= max_writes:
            return
        if not self._shows_seed(live_writes):
            self.replace(self.read())
        elif all(write.kind in (APPEND, ALL_APPENDS) for write in live_writes):
            self._write(self._scan(live_writes, self.schema), ALL_APPENDS, "")
        else:
            self._write(
                last_per_key(self._changes(live_writes), self.keys, [_WRITE]),
                ALL_UPSERTS,
                "",
            )

    def _shows_seed(self, live_writes: Sequence[Write]) -> bool:
        return self._seed is not None and not (
            live_writes and live_writes[0].kind == FULL
        )

    def _changes(self, writes: Sequence[Write]) -> DataFrame:
        change_schema = (
            StructType(self.schema.fields[:])
            .add(_WRITE, "long")
            .add(_REMOVED, "boolean")
        )
        return self._scan(writes, change_schema)

    def _labelled(self, label: str) -> Write | None:
        attempts = (write for write in self._attempts() if write.label == label)
        return next(filter(self._is_complete, attempts), None)

    def _aligned(self, rows: DataFrame) -> DataFrame:
        input_cols = set(rows.columns)
        return rows.select(
            *(
                (col(f.name) if f.name in input_cols else lit(None))
                .cast(f.dataType)
                .alias(f.name)
                for f in self.schema
            )
        )

    def _attempts(self) -> list[Write]:
        return [Write.parse(name) for name in self._folder.names() if name[0].isdigit()]

    def _is_complete(self, write: Write) -> bool:
        return self._folder.holds(f"{write.name}/{COMMIT_MARKER}")

    def _live_writes(self) -> list[Write]:
        live_writes = []
        for write in filter(self._is_complete, reversed(self._attempts())):
            live_writes.append(write)
            if write.kind in (FULL, ALL_APPENDS, ALL_UPSERTS):
                break
        return live_writes[::-1]

    def _scan(self, writes: Sequence[Write], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option(
            "recursiveFileLookup", bool(self._daily_by)
        )
        return reader.parquet(*(f"{self.path}/{write.name}" for write in writes))

    def _write(
        self, rows: DataFrame, kind: str, label: str, folders_by: Sequence[str] = ()
    ) -> Write:
        if label and (existing_write := self._labelled(label)):
            return existing_write
        attempts = self._attempts()
        write = Write(attempts[-1].number + 1 if attempts else 1, kind, label)
        if kind != FULL:
            rows = rows.withColumn(_WRITE, lit(write.number).cast("long"))
        if self._daily_by:
            rows = rows.withColumn(_DAY, local_day(self._daily_by)).hint(
                "rebalance", _DAY
            )
            folders_by = [_DAY]
        rows.write.partitionBy(*folders_by).parquet(f"{self.path}/{write.name}")
        self._folder.touch(f"{write.name}/{COMMIT_MARKER}")
        return write


def apply_with_journal(
    journal: Table,
    plan_changes: Callable[[], DataFrame],
    apply_changes: Callable[[DataFrame, str], None],
) -> None:
    """Update several tables in one resumable operation, using ``journal`` as a write-ahead log.

    Planned changes are journalled first, then passed to ``apply_changes`` with a label for all its
    writes. A restart replays the interrupted entry before planning any new changes.
    """

    def apply_last_entry() -> None:
        if entry := journal.last_write():
            apply_changes(journal.rows_of(entry), f"{journal.name}_{entry.number}")

    apply_last_entry()
    journal.append(plan_changes())
    apply_last_entry()
