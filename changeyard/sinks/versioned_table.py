"""Parquet tables published by versions (whole or per bucket), or appended once per key.

Plain Parquet has no ``MERGE``. A :class:`VersionedTable` writes every change
to a new folder ``<root>/versions/<n>-<id>`` and makes it visible only by
appending a commit record to ``<root>/_commits`` after the data is complete,
so readers see the whole old or the whole new table and a job never
overwrites files it is reading.

With a bucket function the table is split into buckets of keys, and a
commit maps every bucket to the version folder that holds it. A merge then
reads and rewrites only the buckets its batch touches; untouched buckets
stay where they are.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A commit record: for every bucket, the version folder that holds it.
_COMMIT = T.StructType(
    [
        T.StructField("bucket", T.LongType()),
        T.StructField("location", T.StringType()),
    ]
)


def existing_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


class VersionedTable:
    """A Parquet table at ``root`` with atomic version replacement.

    ``bucket_of`` maps the key column to a bucket number; without it the
    table is one part replaced whole.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        sort_key: str,
        bucket_of: Callable[[Column], Column] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.sort_key = sort_key
        self.bucket_of = bucket_of
        self._version: int | None = None
        self._map: dict[int, str] | None = None

    # -- reading ---------------------------------------------------------------

    def _load_map(self) -> None:
        """Find the newest commit from the file listing and read only its record."""
        commits = existing_table(self.spark, f"{self.root}/_commits", _COMMIT)
        versions = [] if commits is None else [
            int(m.group(1)) for f in commits.inputFiles() if (m := re.search(r"/version=(\d+)/", f))
        ]
        if not versions:
            self._version, self._map = None, {}
            return
        latest = max(versions)
        rows = self.spark.read.schema(_COMMIT).parquet(f"{self.root}/_commits/version={latest}").collect()
        self._version = latest
        self._map = {int(r["bucket"]): r["location"] for r in rows if r["bucket"] is not None}

    def current_version(self) -> int | None:
        """Newest committed version; this writer's own last commit once it made one."""
        if self._map is None:
            self._load_map()
        return self._version

    def exists(self) -> bool:
        return self.current_version() is not None

    def _part_path(self, bucket: int, location: str) -> str:
        base = f"{self.root}/versions/{location}"
        return base if self.bucket_of is None else f"{base}/_bucket={bucket}"

    def paths(self, buckets: Iterable[int] | None = None) -> list[str]:
        self.current_version()
        parts = self._map if buckets is None else {b: self._map[b] for b in buckets if b in self._map}
        return [self._part_path(b, loc) for b, loc in sorted(parts.items())]

    def bucket_paths(self) -> dict[int, str]:
        """The folder of each bucket in the newest committed version."""
        self.current_version()
        return {b: self._part_path(b, location) for b, location in sorted(self._map.items())}

    def current_path(self) -> str | None:
        """The folder of an unbucketed table held in a single part."""
        paths = self.paths()
        return paths[0] if self.bucket_of is None and len(paths) == 1 else None

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The newest committed version, or only the given buckets of it."""
        paths = self.paths(buckets)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    # -- writing ---------------------------------------------------------------

    def create_empty(self) -> int:
        """Publish an empty first version (a bucketed table needs no data files)."""
        if self.bucket_of is None:
            return self.commit(self.spark.createDataFrame([], self.schema))
        self.current_version()
        version = 1 if self._version is None else self._version + 1
        return self._publish(version, {})

    def bucket_column(self, key: Column | None = None) -> Column:
        return self.bucket_of(F.col(self.sort_key) if key is None else key).cast("long")

    def commit(self, rows: DataFrame, replace: bool = True, clustered: bool = False) -> int:
        """Write ``rows`` as the next version and publish it when complete.

        Unbucketed: ``rows`` become the whole table. Bucketed: ``rows`` replace
        the buckets they fall in; with ``replace`` every other bucket is
        dropped, otherwise kept from the previous version. Each bucket is
        written by one task as one key-sorted file, so min/max statistics let
        key reads skip files. ``clustered`` rows already carry ``_bucket`` and
        are hash-partitioned by it, so they are written without a shuffle.
        """
        self.current_version()
        version = 1 if self._version is None else self._version + 1
        # A unique folder per attempt: an attempt that died before its commit
        # record leaves an unpublished folder that never blocks a retry.
        location = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        base = f"{self.root}/versions/{location}"
        data = rows.select(*self.schema.fieldNames())
        if self.bucket_of is None:
            data.sortWithinPartitions(self.sort_key).write.mode("errorifexists").parquet(base)
            new_map = {0: location}
        else:
            if clustered:
                data = rows.select(*self.schema.fieldNames(), "_bucket")
            else:
                data = data.withColumn("_bucket", self.bucket_column()).repartition("_bucket")
            (
                data.sortWithinPartitions("_bucket", self.sort_key)
                .write.mode("errorifexists")
                .partitionBy("_bucket")
                .parquet(base)
            )
            written = existing_table(self.spark, base, self.schema)
            files = [] if written is None else written.inputFiles()
            buckets = {int(m.group(1)) for f in files if (m := re.search(r"/_bucket=(-?\d+)/", f))}
            new_map = {} if replace else dict(self._map)
            new_map.update({b: location for b in buckets})
        return self._publish(version, new_map)

    def append(self, rows: DataFrame) -> int:
        """Add ``rows`` to an unbucketed table as a new part of the next version.

        Earlier parts stay where they are, so an append writes only the new
        rows, not the table.
        """
        if self.bucket_of is not None:
            raise ValueError("append adds parts to unbucketed tables; merge into bucketed ones")
        self.current_version()
        version = 1 if self._version is None else self._version + 1
        location = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        rows.select(*self.schema.fieldNames()).sortWithinPartitions(self.sort_key).write.mode(
            "errorifexists"
        ).parquet(f"{self.root}/versions/{location}")
        part = max(self._map, default=-1) + 1
        return self._publish(version, {**self._map, part: location})

    def _publish(self, version: int, new_map: dict[int, str]) -> int:
        """Append the commit record of ``version``; readers switch to it at once."""
        records = [(b, loc) for b, loc in sorted(new_map.items())] or [(None, None)]
        self.spark.createDataFrame(records, _COMMIT).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/_commits/version={version}"
        )
        self._version, self._map = version, dict(new_map)
        return version


class CatalogTable:
    """A catalog table that shows the current version of a bucketed :class:`VersionedTable`.

    Every bucket is a partition of the catalog table. Publishing a version
    points the partitions whose bucket moved to their new folders, one after
    the other. A reader may thus see some buckets a version earlier than
    others, but each key once and whole. ``record`` is the folder that
    remembers the table's name, so that later writers publish too.
    """

    def __init__(self, spark: SparkSession, versions: VersionedTable, record: str):
        self.spark = spark
        self.versions = versions
        self.record = record
        named = existing_table(spark, record, "name string")
        self.name = None if named is None else named.first()["name"]
        self._shown: dict[int, str] | None = None

    def declare(self, name: str, columns: str) -> None:
        """Create the table when missing and show the current version in it; repeatable."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, _bucket BIGINT) "
            f"USING parquet PARTITIONED BY (_bucket) LOCATION '{self.versions.root}/_definition'"
        )
        if self.name is None:
            self.spark.createDataFrame([(name,)], "name string").write.parquet(self.record)
        self.name, self._shown = name, None
        self.publish()

    def _partitions(self) -> dict[int, str | None]:
        """The buckets that the catalog knows, with their folders where this writer set them."""
        if self._shown is None:
            rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            self._shown = {int(row[0].split("=")[1]): None for row in rows}
        return self._shown

    def publish(self) -> None:
        """Point the catalog at the current version; does nothing for a table that was never declared."""
        if self.name is None:
            return
        shown, current = self._partitions(), self.versions.bucket_paths()
        for bucket in shown.keys() - current.keys():
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (_bucket={bucket})")
        new = [f"PARTITION (_bucket={b}) LOCATION '{path}'" for b, path in current.items() if b not in shown]
        if new:
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(new)}")
        for bucket, path in current.items():
            if bucket in shown and shown[bucket] != path:
                self.spark.sql(f"ALTER TABLE {self.name} PARTITION (_bucket={bucket}) SET LOCATION '{path}'")
        self.spark.catalog.refreshTable(self.name)
        self._shown = dict(current)


class AppendOnceTable:
    """An append-only Parquet table that holds each key once across reruns."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        key: str,
        partition_by: list[str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.partition_by = partition_by or []

    def read(self) -> DataFrame:
        existing = existing_table(self.spark, self.root, self.schema)
        if existing is None:
            return self.spark.createDataFrame([], self.schema)
        return existing

    def append(self, rows: DataFrame, stable: bool = False) -> DataFrame:
        """Append the rows whose key the table lacks; returns the rows written.

        Stored keys are read only within the new keys' range, so Parquet
        statistics skip older files, and anti-joined on the key column alone;
        a rerun or a replayed batch therefore writes nothing twice. Unless
        ``stable`` (rows already written once, keys unique), the rows are
        first deduplicated by key and staged, and the written rows are staged
        again so the returned frame does not change after the append.
        """
        run = f"{self.root}_staging/{uuid.uuid4().hex}"
        fresh = rows.select(*self.schema.fieldNames())
        if not stable:
            fresh.dropDuplicates([self.key]).write.mode("errorifexists").parquet(f"{run}/candidates")
            fresh = self.spark.read.schema(self.schema).parquet(f"{run}/candidates")
        existing = existing_table(self.spark, self.root, self.schema)
        if existing is not None:
            lo, hi = fresh.agg(F.min(self.key), F.max(self.key)).first()
            if lo is None:
                return fresh
            stored = existing.select(self.key).where(F.col(self.key).between(lo, hi))
            fresh = fresh.join(stored, self.key, "left_anti")
            if not stable:
                fresh.write.mode("errorifexists").parquet(f"{run}/fresh")
                fresh = self.spark.read.schema(self.schema).parquet(f"{run}/fresh")
        writer = fresh.write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.root)
        return fresh
