"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place loses the table if the job fails midway, and a restarted job cannot
tell whether its write succeeded. Instead, each write goes to a new directory and becomes visible when
a small commit file, mapping every partition to its current directory, is renamed into place.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.sources.filesystem import Location, OwnLocation
from tillwise.sources.scratch import create_empty_df

# Superseded data is retained for this many commits, so that in-flight reads can finish.
RETAINED_COMMITS = 20


@dataclass(frozen=True)
class Commit:
    version: int
    schema: dict
    folders: dict[str, str]
    notes: dict

    @property
    def parts(self) -> list[int]:
        return sorted(map(int, self.folders))


class VersionedTable:
    """A table that supports a single writer and any number of concurrent readers.

    ``part`` is a low-cardinality integer partition expression, such as a row's hour. A commit
    rewrites only the affected partitions. Readers can omit ``part``.
    """

    def __init__(self, spark: SparkSession, path: str, part: Column | None = None):
        self._spark = spark
        self._data = Location(spark, path) / "data"
        self._commits = Location(spark, path) / "commits"
        self._part = part
        self._written: dict[str, tuple[OwnLocation, int]] = {}
        self._own_commits: list[OwnLocation] = []
        self._last_written: Commit | None = None

    def exists(self) -> bool:
        return (
            self._last_written is not None
            or self._commits.last_name("version-") is not None
        )

    def latest(self) -> Commit:
        """Return the latest commit. The writer caches it; others list the few commit files that each run retains."""
        if self._last_written is not None:
            return self._last_written
        file_name = self._commits.last_name("version-")
        if file_name is None:
            raise FileNotFoundError(f"no commit in {self._commits}")
        return Commit(**json.loads((self._commits / file_name).read_text()))

    def create_if_missing(self, schema: StructType) -> "VersionedTable":
        """Create an empty table if none exists, so that it can be read before the first write."""
        if not self.exists():
            self._publish(
                Commit(version=0, schema=schema.jsonValue(), folders={}, notes={})
            )
        return self

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct partition values in ``rows``."""
        if self._part is None:
            return [0]
        return sorted(row[0] for row in rows.select(self._part).distinct().collect())

    def gathered(self, rows: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
        """Rebalance ``rows`` by partition so that a commit writes few files. Large partitions are split."""
        return (
            rows.withColumn("_part", self._part)
            .hint("rebalance", "_part", *labels)
            .drop("_part")
        )

    def read(
        self, parts: Iterable[int] | None = None, as_of: Commit | None = None
    ) -> DataFrame:
        """Read the committed rows of the whole table or of the given partitions."""
        commit = as_of or self.latest()
        schema = StructType.fromJson(commit.schema)
        selected_partitions = (
            commit.parts if parts is None else sorted(set(parts) & set(commit.parts))
        )
        paths = [
            f"{self._data}/{commit.folders[str(partition)]}/_part={partition}"
            for partition in selected_partitions
        ]
        if not paths:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read_labelled(self, labels: Sequence[str]) -> DataFrame:
        """Read the whole table with the latest commit's ``labels`` columns, which are null in partitions it did not write."""
        commit = self.latest()
        latest_dirs = {
            name
            for name in commit.folders.values()
            if _parse_version(name) == commit.version
        }
        schema = StructType.fromJson(commit.schema)
        for label in labels:
            schema.add(label, "string")
        paths = [f"{self._data}/{name}" for name in latest_dirs]
        latest_df = (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )
        unchanged_df = self.read(
            (
                int(partition)
                for partition, name in commit.folders.items()
                if name not in latest_dirs
            ),
            as_of=commit,
        )
        return latest_df.select(*schema.names).unionByName(
            unchanged_df, allowMissingColumns=True
        )

    def commit(
        self,
        rows: DataFrame,
        parts: Iterable[int] | None = None,
        labels: Sequence[str] = (),
        **notes: object,
    ) -> None:
        """Atomically overwrite the whole table, or the given partitions, with ``rows``.

        ``labels`` are low-cardinality string columns, written as subpartitions and excluded from the table schema.
        ``notes`` is metadata, such as the ID of the applied batch, that is committed atomically with the rows.
        """
        previous_commit = (
            self.latest()
            if self.exists()
            else Commit(version=-1, schema={}, folders={}, notes={})
        )
        version = previous_commit.version + 1
        version_dir = self._data.new_child(f"{version:012d}")
        partitioned_df = rows.withColumn(
            "_part", F.lit(0) if self._part is None else self._part
        )
        partitioned_df.write.partitionBy("_part", *labels).parquet(str(version_dir))

        replaced_partitions = set(
            previous_commit.folders if parts is None else map(str, parts)
        )
        retained_dirs = {
            partition: name
            for partition, name in previous_commit.folders.items()
            if partition not in replaced_partitions
        }
        written_dirs = {
            name.removeprefix("_part="): version_dir.name
            for name in version_dir.names("_part=")
        }
        if conflicting_partitions := retained_dirs.keys() & written_dirs.keys():
            raise ValueError(
                f"rows fall into parts that are not being replaced: {sorted(conflicting_partitions)}"
            )
        commit = Commit(
            version,
            rows.drop(*labels).schema.jsonValue(),
            retained_dirs | written_dirs,
            previous_commit.notes | notes,
        )
        self._publish(commit)
        self._written[version_dir.name] = (version_dir, version)
        self._remove_own_stale_folders(commit)

    def unused_folders(self) -> list[str]:
        """List data directories from earlier versions that the latest commit does not reference.

        A writer only cleans up its own output. The table owner must delete directories left by
        previous runs, once no reader is using them.
        """
        commit = self.latest()
        older_dirs = (
            name for name in self._data.names() if _parse_version(name) < commit.version
        )
        return [
            f"{self._data}/{name}"
            for name in older_dirs
            if name not in commit.folders.values()
        ]

    def _publish(self, commit: Commit) -> None:
        staging_file = self._commits.new_child("draft")
        staging_file.write_text(json.dumps(asdict(commit)))
        self._own_commits.append(
            staging_file.moved_to(self._commits / f"version-{commit.version:012d}.json")
        )
        self._last_written = commit
        # Keep this run's first commit to fence off a stale writer, whose next commit will conflict with it.
        if len(self._own_commits) > RETAINED_COMMITS + 1:
            self._own_commits.pop(1).remove()

    def _remove_own_stale_folders(self, commit: Commit) -> None:
        referenced_dirs = set(commit.folders.values())
        for name, (version_dir, last_used_version) in list(self._written.items()):
            if name in referenced_dirs:
                self._written[name] = (version_dir, commit.version)
            elif commit.version - last_used_version > RETAINED_COMMITS:
                version_dir.remove()
                del self._written[name]


def _parse_version(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])
