"""Parquet tables with idempotent writes, so a restarted job does not duplicate rows.

A table is a directory with one ``load=...`` subdirectory per commit. Every commit has a label, such
as a run id or a micro-batch number; writing an existing label is a no-op. Commits that have been
overwritten or compacted are archived to ``_retired/<label>``, so any Parquet reader sees each row
once and the directory listing stays small. A table supports only one writer at a time.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchloom.schemas import require_columns
from touchloom.session import checkpoint, observe_metrics
from touchloom.sources import files

Check = Callable[[DataFrame], None]

_CHANGES = "changes"


class TableCommit(NamedTuple):
    """A completed write that supersedes any earlier commits numbered ``first`` or higher."""

    number: int
    first: int
    label: str
    folder: str


class Table:
    """A Parquet table made up of the rows of all its active commits.

    Whenever the latest ``fold_at`` commits each cover the same number of writes, they are compacted
    into one. The number of commits therefore grows logarithmically with the number of writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
        sort_by: Sequence[str] = (),
        fold_at: int | None = 16,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.write_options = write_options or {}
        self.sort_by = list(sort_by)
        self.fold_at = fold_at

    def loads(self, label_pattern: str = "*") -> Iterator[TableCommit]:
        """Yield the unarchived commits whose label matches ``label_pattern``, newest first."""
        pattern = f"load={'?' * 10}-{'?' * 10}-{label_pattern}"
        for name in files.list_names_descending(self.spark, self.folder, pattern):
            number, first, label = name.removeprefix("load=").split("-", 2)
            yield TableCommit(int(number), int(first), label, f"{self.folder}/{name}")

    def live_loads(self) -> list[TableCommit]:
        """Return the active commits, skipping superseded ones left by an interrupted job."""
        active_commits = []
        for commit in self.loads():
            if not active_commits or commit.number < active_commits[-1].first:
                active_commits.append(commit)
        return active_commits

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._find(label) is not None

    def read(self) -> DataFrame:
        """Read the whole table, which is empty before the first commit."""
        return self.scan(self.live_loads()).drop("load")

    def read_load(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        df = self.spark.read.schema(self.schema).parquet(self._folder_of(label))
        return df.select(*self.schema.names)

    def counts(self, label: str) -> dict[str, int]:
        """Return the total (``rows``) and conditional row counts recorded for ``label``."""
        return files.read_counts(self.spark, self._folder_of(label))

    def scan(self, commits: Sequence[TableCommit]) -> DataFrame:
        """Read the given commits, adding a ``load`` column that sorts in commit order."""
        schema = StructType([*self.schema.fields]).add("load", "string")
        if not commits:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*(commit.folder for commit in commits)).select(
            *schema.names
        )

    def append(self, rows: DataFrame, label: str, /, **counted: Column) -> DataFrame:
        """Append ``rows`` unless ``label`` is already committed, and return the stored rows.

        The write also records how many rows match each condition in ``counted``.
        """
        if not self.has(label):
            self._write(rows, label, counted=counted)
        self._fold()
        return self.read_load(label)

    def replace(
        self, rows: DataFrame, label: str, check: Check | None = None
    ) -> DataFrame:
        """Overwrite the table unless ``label`` is already committed, and return the stored rows.

        ``check`` validates the staged rows before they become visible, and raises to abort the
        write. Reads of the old rows that are still in progress fail and must be retried.
        """
        if not self.has(label):
            self._write(rows, label, first=0, check=check)
        self._retire()
        return self.read_load(label)

    def _find(self, label: str) -> str | None:
        if files.exists(
            self.spark, archive_path := self._retired(files.validate_label(label))
        ):
            return archive_path
        return next((commit.folder for commit in self.loads(label)), None)

    def _folder_of(self, label: str) -> str:
        if (folder := self._find(label)) is None:
            raise KeyError(f"{self.folder} has no load labelled {label!r}")
        return folder

    def _retired(self, label: str = "") -> str:
        return f"{self.folder}/_retired/{label}"

    def _retire(self) -> None:
        for commit in set(self.loads()).difference(self.live_loads()):
            files.make_folder(self.spark, self._retired())
            files.move(self.spark, commit.folder, self._retired(commit.label))

    def _fold(self) -> None:
        while self.fold_at and len(list(self.loads())) >= self.fold_at:
            self._retire()
            latest = self.live_loads()[: self.fold_at]
            if (
                len(latest) < self.fold_at
                or len({x.number - x.first for x in latest}) > 1
            ):
                return
            df = self.scan(latest).drop("load")
            if self.sort_by:
                range_cols = [*self.partition_by, *self.sort_by, F.hash(*df.columns)]
                df = df.repartitionByRange(*range_cols)
            else:
                df = df.hint("rebalance", *self.partition_by)
            self._write(df, f"folded-{latest[0].number}", first=latest[-1].first)

    def _write(
        self,
        rows: DataFrame,
        label: str,
        first: int | None = None,
        counted: Mapping[str, Column] | None = None,
        check: Check | None = None,
    ) -> None:
        def before_commit(staging_path: str) -> None:
            if check:
                check(self.spark.read.schema(self.schema).parquet(f"{staging_path}/*"))
            files.write_counts(self.spark, staging_path, observation.get)

        rows = rows.select(*self.schema.names).to(self.schema)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        observation = Observation()
        writer = observe_metrics(
            rows, observation, build_count_aggregates(counted or {})
        ).write.format("parquet")
        writer = writer.partitionBy(*self.partition_by).options(**self.write_options)
        number = next((latest.number + 1 for latest in self.loads()), 0)
        name = f"load={number:010d}-{number if first is None else first:010d}-{label}"
        files.write_atomically(
            self.spark, writer, f"{self.folder}/{name}", before_commit
        )


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only its own rows, so its cost does not grow with the table. Reads deduplicate
    by key, keeping the row with the highest values in the ``newest`` columns and breaking ties by
    latest commit. Once there are more than ``max_loads`` commits, they are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        newest: Sequence[str] = (),
        max_loads: int = 32,
    ):
        schema = f"{schema}, removed boolean"
        self.changes = Table(spark, f"{folder}/{_CHANGES}", schema, fold_at=None)
        self.keys = list(keys)
        self.newest = list(newest)
        self.max_loads = max_loads

    def has(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return self.changes.has(label)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        commits = self.changes.live_loads()
        df = self.changes.scan(commits)
        if len(commits) > 1:
            sort_cols = (F.desc_nulls_last(name) for name in (*self.newest, "load"))
            row_number = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(*sort_cols)
            )
            df = df.withColumn("_place", row_number).filter("_place = 1")
        return df.filter("NOT removed").drop("_place", "load", "removed")

    def recent_upserts(self) -> list[str]:
        """Return upsert labels since the last compaction, oldest first, including the latest."""
        return [c.label for c in self.changes.live_loads()[::-1] if c.first == c.number]

    def read_upsert(self, label: str) -> DataFrame:
        """Read the rows upserted under ``label``, including any that are no longer current."""
        return self.changes.read_load(label).filter("NOT removed").drop("removed")

    def upsert(
        self, rows: DataFrame, label: str, remove: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``remove``, unless ``label`` is already committed.

        Keys must be unique within a single upsert.
        """
        changes = rows.withColumn("removed", F.lit(False))
        if remove is not None:
            tombstones = remove.select(*self.keys, F.lit(True).alias("removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if len(self.changes.live_loads()) > self.max_loads and not self.has(label):
            # Checkpoint first: the changes may be derived from commits that compaction archives.
            changes = checkpoint(changes)
            self.changes.replace(
                self.read().withColumn("removed", F.lit(False)), f"{label}.folded"
            )
        self.changes.append(changes, label)


def build_count_aggregates(counted: Mapping[str, Column]) -> dict[str, Column]:
    """Build aggregates for the total row count (``rows``) and a count for each condition."""
    return {
        "rows": F.count("*"),
        **{name: F.count_if(cond) for name, cond in counted.items()},
    }


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a :class:`Table` or plain Parquet with an explicit schema.

    Raises if the table or any of its columns is missing, instead of returning no rows or nulls.
    """
    if files.exists(spark, f"{location}/{_CHANGES}"):
        raise ValueError(
            f"{location} is a keyed table, which only KeyedTable reads correctly"
        )
    table = Table(spark, location, schema)
    has_commits = any(table.loads())
    df = table.read() if has_commits else spark.read.schema(schema).parquet(location)
    # An empty partitioned table has no data files, so its columns cannot be validated.
    if not (has_commits and df.isEmpty()):
        require_columns(
            location, spark.read.parquet(location).columns, table.schema.names
        )
    return df
