"""Table sinks: replaced tables, laid-out tables, keyed upserts and versioned tables.

Plain parquet folders cannot be updated in place, and a folder cannot be overwritten
while it is being read. Refreshed tables are therefore written to new folders, whole
(``VersionedTable``) or only in the parts that a refresh touches (``TableSet``), and only
then does a new manifest row make them current. A failed run leaves the previous tables
current, and readers never see a half-written one.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.functions.times import wall_time


def stage_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a source unchanged as a named temporary view."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` whole as a replaced parquet table and return the table as read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # an empty partitioned table has no file to read a schema from
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_clustered(df: DataFrame, path: str, dist_key: list[str], sort_key: list[str],
                    partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table laid out by ``dist_key`` and sorted by ``sort_key``.

    Rows are range-partitioned on the distribution key (Spark samples the key, so a hot
    value is split over several tasks instead of landing in one), sorted within each
    task and optionally written into one folder per ``partition_by`` value, which
    gives partition pruning to readers that filter on it.
    """
    laid_out = df.repartitionByRange(*[F.col(c) for c in dist_key + sort_key]) \
        .sortWithinPartitions(*dist_key, *sort_key)
    return materialize_table(laid_out, path, partition_by)


def changed_since(source: DataFrame, ts_col: str, mark, lookback=None) -> DataFrame:
    """Rows of ``source`` at or past a high-water ``mark`` (minus ``lookback``).

    A NULL mark (first run, empty target) keeps every row. Rows older than the mark
    minus the lookback are not returned; callers that can receive such rows take the
    changed keys from the rows' load time instead, as the onboarding refresh does.
    """
    if mark is None:
        return source
    bound = wall_time(mark) if isinstance(mark, datetime) else F.lit(mark)
    if lookback is not None:
        bound = bound - F.lit(lookback)
    return source.filter(F.col(ts_col) >= bound)


def incremental_upsert(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Replace target rows whose key appears in ``updates`` and insert the rest."""
    kept = target.join(updates.select(*key).distinct(), on=key, how="left_anti")
    return kept.unionByName(updates)


class VersionedTable:
    """A parquet table published in complete versions listed by a manifest.

    Layout: ``<root>/versions/<version>/`` holds each version's rows and
    ``<root>/_manifest/`` is a small parquet table with one row per published version
    (version, published_at, mark). The current version is the latest row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.manifest_path)
        except AnalysisException as error:
            # only a missing manifest means that nothing was published; a damaged one must not pass for it
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def current(self) -> dict | None:
        """The manifest row of the current version, or None before the first publish."""
        manifest = self._manifest()
        if manifest is None:
            return None
        row = manifest.orderBy(F.col("published_at").desc(), F.col("version").desc()).first()
        return None if row is None else row.asDict()

    def read(self) -> DataFrame | None:
        cur = self.current()
        if cur is None:
            return None
        return self.spark.read.parquet(f"{self.root}/versions/{cur['version']}")

    def mark(self):
        cur = self.current()
        return None if cur is None else cur["mark"]

    def publish(self, df: DataFrame, mark=None, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version, then make it current; return the new version."""
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        version = now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/versions/{version}"
        written = materialize_table(df, path, partition_by)
        entry = self.spark.createDataFrame(
            [(version, now, mark)], "version string, published_at timestamp_ntz, mark timestamp_ntz")
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return written


class TableSet:
    """Several keyed tables that change together: a reader sees all of a refresh or nothing of it.

    A hash of its key divides each table into ``PARTS`` parts with a folder each. ``replace_keys`` writes the
    parts that hold the given keys anew, in folders that no reader knows yet; other parts are neither read nor
    written. ``publish`` makes everything written since the last call current through one manifest row, along
    with ``marks``, the times up to which sources were read. A run that fails before ``publish`` leaves every
    table as it was. One writer at a time.
    """

    #: Fixed for the life of a stored table: a key must stay in its part.
    PARTS = 32
    #: More keys than this are joined by a shuffle: a broadcast passes through Spark's driver.
    BROADCAST_KEYS = 500_000

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.manifest = VersionedTable(spark, f"{self.root}/published")
        self.written: set[str] = set()
        self.superseded: list[str] = []
        self.discard()

    def discard(self) -> None:
        """Forget what was written since the last publication."""
        self.pending: dict[str, str | None] = {}
        self.schemas: dict[str, str] = {}
        self.published: dict | None = None

    def state(self) -> dict:
        """``number`` of publications, ``folders`` by table and part, ``schemas`` by table and ``marks`` by source."""
        current = self.manifest.read()
        return {"number": 0, "folders": {}, "schemas": {}, "marks": {}} if current is None else current.first().asDict()

    def read(self, name: str) -> DataFrame | None:
        """The published table, or None before its first publication."""
        now = self.state()
        return self._rows(name, now["folders"], now["schemas"])

    def read_keys(self, name: str, key: str, keys: DataFrame) -> DataFrame | None:
        """The published rows whose ``key`` is among ``keys`` (one column), from the parts that can hold them."""
        now = self.state()
        if name not in now["schemas"]:
            return None
        kind = StructType.fromJson(json.loads(now["schemas"][name]))[key].dataType
        keys = keys.select(F.col(keys.columns[0]).cast(kind).alias("__key"))
        parts, keys = self._parts_of(keys)
        rows = self._rows(name, now["folders"], now["schemas"], parts)
        return rows.join(keys, F.col(key) == F.col("__key"), "left_semi")

    def _part(self, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self.PARTS)).cast("int")

    def _parts_of(self, keys: DataFrame) -> tuple[set[int], DataFrame]:
        """The parts that can hold ``keys``, and the keys, marked for a shuffle where they are many."""
        counts = dict(keys.groupBy(self._part("__key")).count().collect())
        return set(counts), keys.hint("merge") if sum(counts.values()) > self.BROADCAST_KEYS else keys

    def _rows(self, name: str, folders: dict[str, str | None], schemas: dict[str, str],
              parts: set[int] | None = None) -> DataFrame | None:
        if name not in schemas:
            return None
        schema = StructType.fromJson(json.loads(schemas[name]))
        wanted = [f"{name}/{part}" for part in (range(self.PARTS) if parts is None else parts)]
        paths = [f"{self.root}/{folders[key]}" for key in wanted if folders.get(key)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace_keys(self, name: str, rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
        """Put ``rows`` in place of the table's rows whose ``key`` is among ``keys``; return the whole new table.

        ``keys`` has one column and holds the keys of all ``rows``. Null keys are not supported.
        """
        # nobody else publishes while this object writes, so the manifest is read once for all tables of a refresh
        now = self.published = self.published or self.state()
        folders, schemas = {**now["folders"], **self.pending}, {**now["schemas"], **self.schemas}
        # equal numbers of different types would hash to different parts
        keys = keys.select(F.col(keys.columns[0]).cast(rows.schema[key].dataType).alias("__key"))
        touched, keys = self._parts_of(keys)
        if not touched:
            self.schemas.setdefault(name, schemas.get(name) or rows.schema.json())
            return self._rows(name, folders, {**schemas, **self.schemas})
        old = self._rows(name, folders, schemas, touched)
        merged = rows if old is None else old.join(keys, F.col(key) == F.col("__key"), "left_anti").unionByName(rows)
        folder = f"{name}/{uuid.uuid4().hex}"
        placed = merged.withColumn("__part", self._part(key)).hint("rebalance", F.col("__part"))
        stored = materialize_table(placed, f"{self.root}/{folder}", ["__part"])
        filled = {int(file.rsplit("/__part=", 1)[1].split("/")[0]) for file in stored.inputFiles()}
        new = {f"{name}/{p}": f"{folder}/__part={p}" if p in filled else None for p in touched}
        self.pending.update(new)
        self.schemas[name] = merged.schema.json()
        return self._rows(name, {**folders, **new}, {**schemas, **self.schemas})

    def publish(self, marks: dict[str, datetime] | None = None) -> None:
        now = self.state()
        folders = {k: v for k, v in {**now["folders"], **self.pending}.items() if v}
        row = (now["number"] + 1, folders, {**now["schemas"], **self.schemas}, {**now["marks"], **(marks or {})})
        self.manifest.publish(self.spark.createDataFrame(
            [row], "number bigint, folders map<string,string>, schemas map<string,string>, marks map<string,timestamp_ntz>"))
        replaced = {now["folders"].get(key) for key in self.pending}
        self.superseded += sorted(replaced & self.written)
        self.written |= {v for v in self.pending.values() if v}
        self.discard()

    def remove_superseded(self) -> None:
        """Delete part folders that this object wrote and has since replaced.

        For long-lived jobs, at a time when no reader uses an earlier publication any more.
        """
        context = self.spark.sparkContext
        for folder in self.superseded:
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        self.superseded = []


def max_value(df: DataFrame, col: str | Column):
    """The greatest value of a column (None for an empty frame), as one small aggregate."""
    column = F.col(col) if isinstance(col, str) else col
    return df.agg(F.max(column).alias("m")).first()["m"]
