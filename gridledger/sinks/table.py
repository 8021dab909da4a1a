"""Atomic, crash-safe delete-and-insert on plain Parquet.

Spark's built-in overwrite modes are unsuitable for the load jobs: they can't empty a partition,
they lose rows if interrupted, and they can't commit load metadata with the data. Instead, each
write goes to a new folder and then publishes a small commit file listing the table's current
folders. Until that file exists, readers see the previous version.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridledger.functions.times import date_key
from gridledger.operators.slices import SLICE_COLUMN, is_sliced
from gridledger.sinks.files import Location, unique_name

GRAIN_SETTING = "spark.gridledger.partitionGrain"

# A partition value is the date key floor-divided by the grain's divisor: 2024, 202410 or 20241027.
KEY_DIVISORS = {"year": 10_000, "month": 100, "day": 1}
PARTITION_COLUMN = "part"

# Market data is mostly dictionary-encoded, which Snappy barely compresses.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Folder paths are relative to the table root.

    `changed_days` is None if the commit may have affected any day.
    """

    version: int = 0
    schema: dict[str, Any] | None = None
    grain: str | None = None
    folders: list[str] = field(default_factory=list)
    journal_folders: list[str] = field(default_factory=list)
    changed_days: list[int] | None = None
    notes: dict[str, Any] = field(default_factory=dict)


def collect_date_keys(df: DataFrame, day: Column | str) -> set[int]:
    """Collect the distinct date keys. Their count is bounded by the date range, not data volume."""
    days_df = df.select(day).toDF("day").distinct()
    return {key for (key,) in days_df.select(date_key("day")).collect()}


class StoredTable:
    """A versioned, single-writer Parquet table. Written files are never deleted.

    A write can include `notes` (metadata such as a batch number or cursor) and `journal` rows (a
    log of what was loaded). Both are committed atomically with the data, so a restarted job can
    determine exactly which work is complete.

    Args:
        schema: fixed schema whose columns written data must contain, matched by name. If omitted,
            the table uses the schema of the written data.
        day: expression for each row's date. If set, the table is partitioned by `grain`.
        grain: partition granularity: `day`, `month` or `year`. Fixed by the first commit.
        order: sort columns for each file of a partitioned table.
        initial: the table's contents before its first commit, which persists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        day: Column | None = None,
        grain: str | None = None,
        order: Sequence[str] = (),
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self._fixed_schema = schema
        self.day = day
        self._order = order
        names = Location(spark, f"{path}/_commits").children()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self._head = self._read_commit(max(versions)) if versions else Commit()
        self._grain = (
            self._head.grain or grain or spark.conf.get(GRAIN_SETTING, "month")
        )
        self._initial = None if versions else initial
        if self._grain not in KEY_DIVISORS:
            raise ValueError(
                f"grain must be one of {list(KEY_DIVISORS)}, not {self._grain!r}"
            )

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        return self._head.version

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._head.notes

    @property
    def schema(self) -> StructType:
        if self._fixed_schema:
            return self._fixed_schema
        if not self.version:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return StructType.fromJson(self._head.schema)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one is committed, according to the `batch` note."""
        return batch_id <= self.notes.get("batch", -1)

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions containing the given date keys."""
        if self._initial is not None:
            return (
                self._initial
                if days is None
                else self._initial.filter(self._holds(days))
            )
        folders = self._head.folders if days is None else self._folders_holding(days)
        return self._scan(folders, self.schema)

    def journal(self, schema: StructType | str) -> DataFrame:
        """Read the journal rows of all commits."""
        return self._scan(self._head.journal_folders, schema)

    def days_of(self, df: DataFrame) -> set[int]:
        """Return the date keys in `df`, using this table's `day` expression."""
        return collect_date_keys(df, self.day)

    def days_changed_since(self, version: int) -> set[int]:
        """Return the date keys passed to `rewrite` after the given version."""
        return {
            day
            for commit in self._commits_since(version)
            for day in commit.changed_days or ()
        }

    def is_replaced_since(self, version: int) -> bool:
        """Return whether any commit after `version` isn't covered by `days_changed_since`."""
        return any(
            commit.changed_days is None for commit in self._commits_since(version)
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by earlier versions or interrupted writes.

        They can be expired once nothing is reading an earlier version or writing a new one.
        """
        used = {*self._head.folders, *self._head.journal_folders}
        partly_used = {folder.partition("/")[0] for folder in used} - used
        unused = []
        for name in Location(self.spark, self.path).children():
            if name in partly_used:
                unused += [
                    folder for folder in self._partitions_in(name) if folder not in used
                ]
            elif name.startswith(("rows-", "journal-")) and name not in used:
                unused.append(name)
        return [f"{self.path}/{folder}" for folder in unused]

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance shuffled rows by table partition to avoid writing many small files.

        Not needed for data that is already sliced, was read in load order or comes from this table.
        """
        if self.day is None or is_sliced(df):
            return df.drop(SLICE_COLUMN)
        keyed_df = df.withColumn(PARTITION_COLUMN, self._label())
        return keyed_df.hint("rebalance", PARTITION_COLUMN).drop(PARTITION_COLUMN)

    def create_if_absent(self) -> None:
        if not self.version or self._initial is not None:
            self.overwrite(self.read())

    def start_over(self, initial: DataFrame) -> None:
        """Reset to `initial` and an empty journal. Other readers see this after the next commit."""
        self._head, self._initial = Commit(self.version), initial

    def overwrite(self, df: DataFrame, **notes: Any) -> None:
        """Replace all rows."""
        self._commit(df, [], notes)

    def append(
        self, df: DataFrame, journal: DataFrame | None = None, **notes: Any
    ) -> None:
        """Append rows without modifying existing files."""
        if self._initial is not None:
            df = self._conform(df).unionByName(self._initial)
        self._commit(df, self._head.folders, notes, journal)

    def rewrite(
        self,
        days: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        journal: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Rewrite only the partitions containing `days` by applying `transform` to their rows.

        `transform` also receives other days' rows in those partitions and must leave them as is.
        """
        df = transform(self.read(days))
        if self._initial is not None:
            df = self._conform(df).unionByName(self._initial.filter(~self._holds(days)))
        replaced = set(self._folders_holding(days))
        retained = [folder for folder in self._head.folders if folder not in replaced]
        was_reset = self.version and self._initial is not None
        self._commit(df, retained, notes, journal, None if was_reset else days)

    def _commit(
        self,
        df: DataFrame,
        retained_folders: list[str],
        notes: dict[str, Any],
        journal: DataFrame | None = None,
        changed_days: Collection[int] | None = None,
    ) -> None:
        df = self._conform(df)
        commit = Commit(
            version=self.version + 1,
            schema=df.schema.jsonValue(),
            grain=self._grain,
            folders=retained_folders + self._write_rows(df),
            journal_folders=self._head.journal_folders + self._write_journal(journal),
            changed_days=None if changed_days is None else sorted(changed_days),
            notes={**self.notes, **notes},
        )
        self._commit_file(commit.version).publish_text(json.dumps(asdict(commit)))
        self._head, self._initial = commit, None

    def _write_rows(self, df: DataFrame) -> list[str]:
        folder = unique_name("rows")
        target = f"{self.path}/{folder}"
        if self.day is None:
            df.write.parquet(target, compression=COMPRESSION)
            return [folder]
        keyed_df = df.withColumn(PARTITION_COLUMN, self._label())
        sorted_df = keyed_df.sortWithinPartitions(PARTITION_COLUMN, *self._order)
        sorted_df.write.parquet(
            target, partitionBy=PARTITION_COLUMN, compression=COMPRESSION
        )
        return self._partitions_in(folder)

    def _partitions_in(self, folder: str) -> list[str]:
        entries = Location(self.spark, f"{self.path}/{folder}").children()
        return [
            f"{folder}/{name}"
            for name in entries
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _write_journal(self, journal: DataFrame | None) -> list[str]:
        if journal is None:
            return []
        folder = unique_name("journal")
        journal.write.parquet(f"{self.path}/{folder}")
        return [folder]

    def _conform(self, df: DataFrame) -> DataFrame:
        if self._fixed_schema is None:
            return df
        return df.select(*(F.col(f.name).cast(f.dataType) for f in self._fixed_schema))

    def _scan(self, folders: list[str], schema: StructType | str) -> DataFrame:
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def _label(self) -> Column:
        return F.floor(date_key(self.day) / KEY_DIVISORS[self._grain])

    def _labels_of(self, days: Collection[int]) -> set[int]:
        return {day // KEY_DIVISORS[self._grain] for day in days}

    def _holds(self, days: Collection[int]) -> Column:
        return self._label().isin(sorted(self._labels_of(days)))

    def _folders_holding(self, days: Collection[int]) -> list[str]:
        partitions = self._labels_of(days)
        return [
            name
            for name in self._head.folders
            if int(name.rpartition("=")[2]) in partitions
        ]

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/_commits/{version:010d}.json")

    def _commits_since(self, version: int) -> list[Commit]:
        return [self._read_commit(v) for v in range(version + 1, self.version + 1)]

    def _read_commit(self, version: int) -> Commit:
        return Commit(**json.loads(self._commit_file(version).read_text()))
