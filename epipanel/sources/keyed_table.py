"""A merge-on-read Parquet table that supports upserts by key without a full rewrite."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from epipanel.sources import filesystem
from epipanel.sources.tables import create_small_dataframe

# Version kinds: a full snapshot, all deltas since that snapshot compacted, or one upsert's delta.
_FULL = "full"
_FOLDED = "folded"
_CHANGES = "changes"
_VERSION_FOLDER = re.compile(rf"(\d{{10}})-({_FULL}|{_FOLDED}|{_CHANGES})-(\d+)")
# Compaction rewrites a large table only once this fraction of its rows has changed.
_REWRITE_FRACTION = 0.1


class _TableVersion(NamedTuple):
    number: int
    kind: str
    n_buckets: int
    folder: str


@dataclass
class KeyedTable:
    """A table stored as versioned Parquet directories: a full snapshot followed by deltas.

    Each write goes to a new directory and becomes visible only after Spark commits it, so a failed
    write leaves the table unchanged and concurrent readers are unaffected. Upsert cost is
    proportional to the number of changed rows. Deltas are compacted after ``compact_after``
    upserts to keep reads fast. With ``bucket_by``, a large table is hash-partitioned on those
    columns, and an upsert larger than one bucket triggers compaction immediately. Old versions are
    never deleted; see ``superseded``. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType | None = None
    bucket_by: str | Sequence[str] | None = None
    rows_per_bucket: int = 10_000_000
    compact_after: int = 32
    _listed: list[_TableVersion] = field(default_factory=list, init=False, repr=False)

    def exists(self) -> bool:
        return bool(self._live())

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((version.number for version in self._live()), default=0)

    def read(
        self, covering: DataFrame | None = None, as_of: float = math.inf
    ) -> DataFrame:
        """Return the latest row per key, optionally ``as_of`` a version. Key matching is null-safe.

        With ``covering``, buckets that contain none of its ``bucket_by`` values may be pruned.
        """
        active_versions = self._live(as_of)
        if not active_versions and self.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        if not active_versions:
            return create_small_dataframe(self.spark, [], self.schema)

        buckets = None
        if covering is not None and active_versions[0].n_buckets > 1:
            buckets_df = covering.select(
                self._bucket(active_versions[0].n_buckets)
            ).distinct()
            buckets = [bucket for (bucket,) in buckets_df.collect()]
        base_df, *deltas = [self._load(version, buckets) for version in active_versions]
        if not deltas:
            return base_df
        changes_df = self._newest(deltas)
        join_condition = [base_df[key].eqNullSafe(changes_df[key]) for key in self.keys]
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            changes_df
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by writing ``df`` as a new full snapshot."""
        n_rows = df.count() if self.bucket_by else 0
        self._write(df, _FULL, max(math.ceil(n_rows / self.rows_per_bucket), 1))

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows read back from storage.

        Columns outside the table schema are stored with this delta only, as metadata.
        """
        active_versions = self._live()
        version_dir = self._write(df, _CHANGES if active_versions else _FULL)
        written_df = self.spark.read.schema(df.schema).parquet(version_dir)
        exceeds_bucket_size = (
            self.bucket_by and written_df.count() > self.rows_per_bucket
        )
        if exceeds_bucket_size or len(active_versions) >= self.compact_after:
            self._compact()
        return written_df

    def superseded(self) -> list[str]:
        """Return the directories that new reads no longer use, for a retention job to expire."""
        active, latest = self._live(), self.version()
        return [
            v.folder for v in self._versions() if v.number < latest and v not in active
        ]

    def _compact(self) -> None:
        active_versions = self._live()
        base_df, *deltas = map(self._load, active_versions)
        if active_versions[0].n_buckets > 1:
            changes_df = self._newest(deltas)
            if changes_df.count() < _REWRITE_FRACTION * base_df.count():
                self._write(changes_df, _FOLDED, active_versions[0].n_buckets)
                return
        self.replace(self.read())

    def _versions(self) -> list[_TableVersion]:
        """List all versions, oldest first. The listing is cached until another writer adds one."""
        cached_versions = self._listed
        if not cached_versions or filesystem.exists(
            self.spark, self._claim(cached_versions[-1].number + 1)
        ):
            matches = map(
                _VERSION_FOLDER.fullmatch, filesystem.list_names(self.spark, self.path)
            )
            self._listed = [
                _TableVersion(
                    int(match[1]),
                    match[2],
                    int(match[3]),
                    filesystem.join_path(self.path, match[0]),
                )
                for match in matches
                if match
            ]
        return self._listed

    def _claim(self, version_number: int) -> str:
        """Return the path of the empty marker file created before a version is written."""
        return filesystem.join_path(self.path, "_claims", str(version_number))

    def _live(self, as_of: float = math.inf) -> list[_TableVersion]:
        """Return the committed versions that make up the table, oldest first."""
        active_versions = []
        for version in reversed(self._versions()):
            is_compacted = (
                active_versions
                and active_versions[0].kind == _FOLDED
                and version.kind != _FULL
            )
            is_eligible = version.number <= as_of and not is_compacted
            if is_eligible and filesystem.is_committed(self.spark, version.folder):
                active_versions.insert(0, version)
                if version.kind == _FULL:
                    break
        return active_versions

    def _write(self, df: DataFrame, kind: str, n_buckets: int = 1) -> str:
        existing_versions = self._versions()
        version_number = existing_versions[-1].number + 1 if existing_versions else 1
        version_dir = filesystem.join_path(
            self.path, f"{version_number:010d}-{kind}-{n_buckets}"
        )
        filesystem.write_text(self.spark, self._claim(version_number), "")
        if n_buckets > 1:
            bucketed_df = df.withColumn("_bucket", self._bucket(n_buckets))
            # Unlike a repartition, a rebalance splits a skewed bucket across several tasks.
            bucketed_df.hint("rebalance", "_bucket").write.partitionBy(
                "_bucket"
            ).parquet(version_dir)
        else:
            df.write.parquet(version_dir)
        if kind == _FULL:
            self.schema = df.schema
        self._listed = [
            *existing_versions,
            _TableVersion(version_number, kind, n_buckets, version_dir),
        ]
        return version_dir

    def _load(
        self, version: _TableVersion, buckets: list[int] | None = None
    ) -> DataFrame:
        if self.schema is None:
            self.schema = self.spark.read.parquet(version.folder).drop("_bucket").schema
        df = self.spark.read.schema(self.schema).parquet(version.folder)
        if buckets is not None and "_bucket" in df.columns:
            df = df.filter(f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})")
        return df.drop("_bucket")

    def _bucket(self, n_buckets: int) -> Column:
        columns = (
            [self.bucket_by] if isinstance(self.bucket_by, str) else self.bucket_by
        )
        return pmod(xxhash64(*columns), n_buckets)

    def _newest(self, deltas: list[DataFrame]) -> DataFrame:
        if len(deltas) == 1:
            return deltas[0]
        value_columns = [name for name in deltas[0].columns if name not in self.keys]
        versioned_deltas = [
            df.withColumn("_version", lit(i)) for i, df in enumerate(deltas)
        ]
        latest_row = max_by(struct(*value_columns), "_version").alias("_row")
        union_df = reduce(DataFrame.unionByName, versioned_deltas)
        return union_df.groupBy(*self.keys).agg(latest_row).select(*self.keys, "_row.*")
