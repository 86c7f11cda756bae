"""Merge-on-read upserts for plain Parquet, which has no MERGE.

Corrections are scattered over the whole ledger, so overwriting the affected partitions would
rewrite nearly all of it. Instead, each upsert writes only its own rows as a numbered version, and
reads merge those versions with the latest full snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.reshape import (
    last_per_key,
    semi_join_keys,
    anti_join_keys,
    union_all,
)
from uptake.operators.skew import MAX_BROADCAST_IDS, broadcast_if_small
from uptake.sources import filesystem

_SNAPSHOTS = "snapshots"
_CHANGES = "changes"
_FOLDED = "folded"
_COMMIT_MARKER = "_COMMITTED"

# Minimum ratio of changed rows to snapshot rows for compaction to rewrite the snapshot.
REWRITE_SHARE = 0.2


class KeyedTable:
    """A versioned, single-writer table with one row per key.

    A version is committed only once its marker file exists. An interrupted write has no effect,
    and the next attempt overwrites its partial output. To keep reads cheap, changes are compacted
    into one version every `compact_after` upserts, or into a new snapshot once they are large
    relative to the current one. Snapshots are sorted by key. This class never deletes old versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 20,
        broadcast_limit: int = MAX_BROADCAST_IDS,
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._compact_after = compact_after
        self._broadcast_limit = broadcast_limit

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first upsert."""
        return max(self._versions(_SNAPSHOTS) + self._versions(_CHANGES), default=-1)

    @property
    def exists(self) -> bool:
        """Whether the table has a committed snapshot."""
        return bool(self._versions(_SNAPSHOTS))

    def read(
        self, as_of: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version, or version `as_of`. Later upserts don't change the result.

        `keys`, which should be cheap to read, filters the rows before the versions are merged.
        The scans then skip all files outside the range of those keys.
        """
        key_df = (
            None if keys is None else self._hinted(keys.select(self._keys).distinct())
        )
        in_range = None if keys is None else self._in_range_of(keys)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if key_df is None else semi_join_keys(df.filter(in_range), key_df)

        manifest = self._parts(as_of)
        snapshot = filter_by_keys(
            self._read_versions({_SNAPSHOTS: manifest.pop(_SNAPSHOTS)}).drop("version")
        )
        if not any(manifest.values()):
            return snapshot
        changes = filter_by_keys(self._read_versions(manifest))
        is_single_version = sum(map(len, manifest.values())) == 1
        latest = (
            changes
            if is_single_version
            else last_per_key(changes, self._keys, ["version"])
        )
        unchanged = anti_join_keys(snapshot, self._replacing_keys(changes, snapshot))
        return unchanged.unionByName(
            latest.filter(~F.col("_removed")).select(snapshot.columns)
        )

    def changes(self, start: int, end: int) -> DataFrame:
        """Return upserted rows and deleted keys in the non-empty version range (`start`, `end`]."""
        versions = [
            version for version in self._versions(_CHANGES) if start < version <= end
        ]
        return self._read_versions({_CHANGES: versions}).drop("_removed", "version")

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert `df` and delete the keys in `removed` in a single commit.

        Keys must be unique across both inputs. Replaying the latest `version` is a no-op, so a
        stream can pass its batch ID for exactly-once writes. An older version raises an error,
        because it indicates a stream that has lost its checkpoint.
        """
        current = self.version
        version = current + 1 if version is None else version
        if version < current:
            raise ValueError(
                f"{self._path} is at version {current}, past version {version}"
            )
        if version == current:
            return
        if current < 0:
            self._commit(df, _SNAPSHOTS, version)
            return
        changes = df.withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones = removed.withColumn("_removed", F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(changes, _CHANGES, version)
        manifest = self._parts(version)
        if len(manifest[_CHANGES]) >= self._compact_after:
            self._compact(manifest, version)

    def _compact(self, manifest: dict[str, list[int]], version: int) -> None:
        snapshot = self._read_versions({_SNAPSHOTS: manifest.pop(_SNAPSHOTS)})
        compacted = last_per_key(self._read_versions(manifest), self._keys, ["version"])
        self._commit(compacted.drop("version"), _FOLDED, version)
        if (
            self._read_versions({_FOLDED: [version]}).count()
            >= REWRITE_SHARE * snapshot.count()
        ):
            self._commit(self.read(), _SNAPSHOTS, version)

    def _replacing_keys(self, changes: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Return the changed keys, broadcast if small enough, to avoid shuffling the snapshot.

        Most changes are inserts with increasing IDs. These fall outside the snapshot's key range
        and replace nothing, so they can be pruned.
        """
        keys = changes.select(self._keys)
        if keys.count() <= self._broadcast_limit:
            return F.broadcast(keys)
        return self._hinted(keys.filter(self._in_range_of(snapshot)))

    def _hinted(self, keys: DataFrame) -> DataFrame:
        return broadcast_if_small(keys, self._broadcast_limit)

    def _in_range_of(self, df: DataFrame) -> Column:
        key = F.col(self._keys[0])
        return key.isNull() | key.between(*df.agg(F.min(key), F.max(key)).first())

    def _parts(self, as_of: int | None) -> dict[str, list[int]]:
        """Return the versions to read: the base snapshot, then compacted and individual changes."""
        manifest, last_version, limit = {}, -1, float("inf") if as_of is None else as_of
        for kind in (_SNAPSHOTS, _FOLDED, _CHANGES):
            newer = [
                version
                for version in self._versions(kind)
                if last_version < version <= limit
            ]
            manifest[kind] = newer if kind == _CHANGES else newer[-1:]
            last_version = max(newer, default=last_version)
        if not manifest[_SNAPSHOTS]:
            raise FileNotFoundError(f"no stored table at {self._path}")
        return manifest

    def _versions(self, kind: str) -> list[int]:
        folders = filesystem.list_folders_with_marker(
            self._spark, f"{self._path}/{kind}", _COMMIT_MARKER
        )
        return sorted(int(name.removeprefix("version=")) for name in folders)

    def _read_versions(self, manifest: dict[str, list[int]]) -> DataFrame:
        return union_all(
            self._spark.read.option("basePath", f"{self._path}/{kind}").parquet(
                *[self._folder(kind, version) for version in versions]
            )
            for kind, versions in manifest.items()
            if versions
        )

    def _commit(self, df: DataFrame, kind: str, version: int) -> None:
        folder = self._folder(kind, version)
        partitioned = df.repartitionByRange(*self._keys) if kind == _SNAPSHOTS else df
        partitioned.sortWithinPartitions(*self._keys).write.mode("overwrite").parquet(
            folder
        )
        filesystem.write_text(self._spark, f"{folder}/{_COMMIT_MARKER}")

    def _folder(self, kind: str, version: int) -> str:
        return f"{self._path}/{kind}/version={version}"
