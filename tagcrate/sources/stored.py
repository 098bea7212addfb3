"""Incrementally updated tables stored in plain folders, with atomic commits.

Each commit is a regular Spark write to a new folder. It becomes visible once Spark writes the
`_SUCCESS` marker, so a failure at any point leaves either the old or the new version. A commit
holds a full snapshot or only changes, which are merged on read into the preceding snapshot, so
update cost scales with the changes, not the table size. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tagcrate.plans.joins import lookup_join
from tagcrate.plans.staging import hadoop_path
from tagcrate.sources.tables import local_table

# Takes a snapshot and all subsequent changes (unordered) and returns the current rows.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_COMMIT_NAME = re.compile(r"v(\d+)-(snapshot|changes)-[0-9a-f]+")
_GLOB_CHARACTERS = frozenset("*?[]{}")

# Keyed tables are sorted into this many hash buckets. If a lookup needs more buckets than the
# limit, a full scan is cheaper than listing them in an IN filter.
_BUCKETS = 2**20
_MAX_NAMED_BUCKETS = 2_000


@dataclass(frozen=True, order=True)
class Commit:
    """A successfully completed write."""

    version: int
    is_snapshot: bool
    path: str


def list_commits(spark: SparkSession, folder: str) -> list[Commit]:
    """List the completed commits in a table's folder, oldest first."""
    if _GLOB_CHARACTERS & set(folder):
        raise ValueError(f"Spark would read the folder {folder!r} as a file pattern")
    file_system, pattern = hadoop_path(spark, f"{folder}/v*/_SUCCESS")
    commits = []
    for marker in file_system.globStatus(pattern):
        path = marker.getPath().getParent().toString()
        if match := _COMMIT_NAME.fullmatch(path.rpartition("/")[2]):
            commits.append(Commit(int(match[1]), match[2] == "snapshot", path))
    return sorted(commits)


def bucket_of(key: str, num_buckets: int = _BUCKETS) -> Column:
    """Return the hash `bucket` column for `key`. Null keys are also assigned a bucket."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int").alias("bucket")


def new_commit_path(folder: str, version: int, is_snapshot: bool) -> str:
    """Return a unique path for a commit attempt, so a failed attempt's folder is never reused."""
    kind = "snapshot" if is_snapshot else "changes"
    return f"{folder}/v{version:010d}-{kind}-{uuid.uuid4().hex}"


def finish_commit(writer: DataFrameWriter, path: str) -> None:
    """Write to `path` with the `_SUCCESS` marker enabled."""
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(path)


def write_commit(
    writer: DataFrameWriter, folder: str, version: int, is_snapshot: bool
) -> Commit:
    """Write to a new commit folder and return the commit."""
    path = new_commit_path(folder, version, is_snapshot)
    finish_commit(writer, path)
    return Commit(version, is_snapshot, path)


def write_once(spark: SparkSession, writer: DataFrameWriter, folder: str) -> str:
    """Write unless a previous run already committed, and return the output path."""
    commits = list_commits(spark, folder) or [
        write_commit(writer, folder, 0, is_snapshot=True)
    ]
    return commits[0].path


def appended(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge by appending the changes to the snapshot."""
    return snapshot.unionByName(changes)


def aggregating_merge(aggregate: Callable[[DataFrame], DataFrame]) -> MergeFunction:
    """Build a merge function that applies `aggregate` to the stored and new partial results."""
    return lambda snapshot, changes: aggregate(appended(snapshot, changes))


class StoredTable:
    """A versioned Parquet table that is compacted into a snapshot every `compact_every` commits.

    With a `key` column, each commit is clustered and sorted by the key's hash bucket, which enables
    Parquet data skipping in `read_matching`. With `rebalance=False`, rows are only sorted within
    each file, which avoids a shuffle when the input partitions are already reasonably sized.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: MergeFunction = appended,
        compact_every: int = 32,
        key: str | None = None,
        rebalance: bool = True,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._merge = merge
        self._compact_every = compact_every
        self._key = key
        self._rebalance = rebalance
        self._written: list[Commit] = []

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just prior to version `before`."""
        commits = self._live_commits(before)
        snapshot = self._scan(commits[:1])
        return (
            self._merged(snapshot, self._scan(commits[1:])) if commits[1:] else snapshot
        )

    def read_unmerged(self, before: int | None = None) -> DataFrame:
        """Read the snapshot and changes unmerged, so that callers can filter before merging."""
        return self._scan(self._live_commits(before))

    def read_matching(
        self, lookup_df: DataFrame, before: int | None = None, *, key_count: int = 0
    ) -> DataFrame:
        """Read the unmerged rows whose key is in `lookup_df`, scanning only the matching buckets.

        Pass the number of keys as `key_count` to avoid an extra pass over `lookup_df` when there
        are too many for bucket pruning.
        """
        keys = lookup_df.select(self._key).distinct()
        if key_count > _MAX_NAMED_BUCKETS:
            return lookup_join(
                self.read_unmerged(before), keys, [self._key], "left_semi"
            )
        buckets = (
            lookup_df.select(bucket_of(self._key))
            .distinct()
            .take(_MAX_NAMED_BUCKETS + 1)
        )
        df = self._scan(self._live_commits(before) if buckets else [], ", bucket int")
        if 0 < len(buckets) <= _MAX_NAMED_BUCKETS:
            df = df.where(
                f"bucket IN ({', '.join(str(bucket) for (bucket,) in buckets)})"
            )
        return lookup_join(df.drop("bucket"), keys, [self._key], "left_semi")

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless the table already exists."""
        if not self._live_commits():
            self._write(df, 0, is_snapshot=True)

    def commit(self, changes: DataFrame, version: int | None = None) -> bool:
        """Commit changes as `version` (default: the next). Return False if already committed."""
        active = self._live_commits()
        next_version = active[-1].version + 1 if active else 0
        if version is None:
            version = next_version
        if version < next_version:
            return False
        if 0 < len(active) < self._compact_every:
            self._write(changes, version, is_snapshot=False)
        else:
            all_changes = self._scan(active[1:]).unionByName(changes)
            self._write(
                self._merged(self._scan(active[:1]), all_changes),
                version,
                is_snapshot=True,
            )
            self._remove_own_commits(before=active[0].version if active else 0)
        return True

    def _live_commits(self, before: int | None = None) -> list[Commit]:
        """Return the latest snapshot commit and all subsequent change commits."""
        commits = list_commits(self._spark, self._folder)
        commits = [
            commit for commit in commits if before is None or commit.version < before
        ]
        start = max(
            (i for i, commit in enumerate(commits) if commit.is_snapshot), default=0
        )
        return commits[start:]

    def _merged(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return self._merge(snapshot, changes).select(*snapshot.columns)

    def _scan(
        self, commits: Sequence[Commit], extra_columns_ddl: str = ""
    ) -> DataFrame:
        schema = self._schema + extra_columns_ddl
        if not commits:
            return local_table(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )

    def _write(self, df: DataFrame, version: int, is_snapshot: bool) -> None:
        if self._key:
            df = df.select("*", bucket_of(self._key))
            if self._rebalance:
                # Unlike a repartition, a rebalance lets Spark split a skewed bucket across tasks.
                df = df.hint("rebalance", "bucket")
            df = df.sortWithinPartitions("bucket", self._key)
        writer = df.write.format("parquet")
        self._written.append(write_commit(writer, self._folder, version, is_snapshot))

    def _remove_own_commits(self, before: int) -> None:
        """Delete this instance's commits older than the previous snapshot, version `before`.

        That snapshot is retained because readers may still be using it.
        """
        while self._written and self._written[0].version < before:
            file_system, location = hadoop_path(self._spark, self._written.pop(0).path)
            file_system.delete(location, True)
