"""Parquet datasets with atomic commits, so an interrupted job cannot corrupt them.

Each write goes to a new numbered subdirectory, and only those with a ``_SUCCESS`` marker are read.
Nothing is overwritten or deleted. A dataset must have only one writer at a time.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelgrove.runtime.layout import broadcast_if_small, top_n_per_group
from pixelgrove.runtime.storage import join_path, list_entry_names, get_scan_size_bytes
from pixelgrove.sources.datasets import is_complete
from pixelgrove.sources.tables import from_records

# A FOLDED commit is a minor compaction of all changes since the last snapshot.
SNAPSHOT = "snapshot"
FOLDED = "folded"
CHANGES = "changes"
COMMIT_NAME_PATTERN = re.compile(rf"(\d{{8}})-({SNAPSHOT}|{FOLDED}|{CHANGES})")

# Once enough delta commits accumulate, they are compacted into one commit, or into a new snapshot
# if they are also large relative to the current one. This limits both the number of commits read
# and how often the snapshot is rewritten.
MIN_CHANGES_TO_FOLD = 32
MIN_COMPACTION_RATIO = 0.5


class AppendOnlyDataset:
    """An append-only dataset made up of all completed commits under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` atomically."""
        _write_commit(rows.select(self.schema.names), self.root, CHANGES)

    def read(self) -> DataFrame:
        """Return all committed rows. Later writes do not affect the result."""
        return _read(
            self.spark, self.schema, _list_active_commits(self.spark, self.root)
        )


class KeyedDataset:
    """A merge-on-read dataset that exposes the latest row for each key.

    The cost of an upsert scales with the rows written rather than the size of the dataset.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, key: Sequence[str]
    ) -> None:
        self.spark = spark
        self.root = root
        self.key = list(key)
        self.schema = StructType.fromDDL(schema)

    def replace(self, rows: DataFrame) -> None:
        """Replace the dataset's contents with ``rows``, which must have unique keys."""
        _write_commit(rows.select(self.schema.names), self.root, SNAPSHOT)

    def upsert(self, rows: DataFrame) -> None:
        """Atomically upsert ``rows``, which must have unique keys."""
        _write_commit(rows.select(self.schema.names), self.root, CHANGES)
        base_commit, *delta_commits = _list_active_commits(self.spark, self.root)
        if len(delta_commits) >= MIN_CHANGES_TO_FOLD:
            base_bytes, delta_bytes = (
                get_scan_size_bytes(self._scan(commits))
                for commits in ([base_commit], delta_commits)
            )
            if (
                base_commit.endswith(SNAPSHOT)
                and delta_bytes < MIN_COMPACTION_RATIO * base_bytes
            ):
                _write_commit(
                    self._newest(self._scan(delta_commits)), self.root, FOLDED
                )
            else:
                self.compact()

    def compact(self) -> None:
        """Compact the dataset into a new snapshot that supersedes all earlier commits."""
        self.replace(self.read())

    def versions(self) -> DataFrame:
        """Scan the active commits without a join. The result may include superseded rows."""
        return self._scan(_list_active_commits(self.spark, self.root))

    def read(self) -> DataFrame:
        """Return the latest row for each key. Later writes do not affect the result.

        This requires a shuffle join if there are too many changed keys to broadcast. Call
        :meth:`compact` first to avoid it.
        """
        commits = _list_active_commits(self.spark, self.root)
        if len(commits) < 2:
            return self._scan(commits)
        base_df = self._scan(commits[:1])
        delta_df = self._scan(commits[1:])
        changed_keys_df = broadcast_if_small(delta_df.select(self.key))
        join_conditions = [
            base_df[name].eqNullSafe(changed_keys_df[name]) for name in self.key
        ]
        return base_df.join(changed_keys_df, join_conditions, "left_anti").unionByName(
            self._newest(delta_df)
        )

    def _newest(self, delta_df: DataFrame) -> DataFrame:
        # Commit numbers are zero-padded, so file paths sort in commit order.
        order = [F.desc("_metadata.file_path")]
        return top_n_per_group(delta_df, self.key, order, 1, "_age").drop("_age")

    def _scan(self, folders: list[str]) -> DataFrame:
        return _read(self.spark, self.schema, folders)


def _list_commits(spark: SparkSession, root: str) -> list[re.Match]:
    return [
        match
        for name in list_entry_names(spark, root)
        if (match := COMMIT_NAME_PATTERN.fullmatch(name))
    ]


def _write_commit(rows: DataFrame, root: str, kind: str) -> None:
    commit_number = 1 + max(
        (int(match[1]) for match in _list_commits(rows.sparkSession, root)), default=0
    )
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(join_path(root, f"{commit_number:08d}-{kind}"))


def _list_active_commits(spark: SparkSession, root: str) -> list[str]:
    """Return the paths of completed commits that have not been superseded, oldest first."""
    active_commits, seen_compaction = [], False
    for match in reversed(_list_commits(spark, root)):
        if (match[2] == SNAPSHOT or not seen_compaction) and is_complete(
            spark, join_path(root, match[0])
        ):
            active_commits.append(join_path(root, match[0]))
            seen_compaction = match[2] == FOLDED
            if match[2] == SNAPSHOT:
                break
    return active_commits[::-1]


def _read(spark: SparkSession, schema: StructType, folders: list[str]) -> DataFrame:
    if not folders:
        return from_records(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)
