"""Stored tables on plain Parquet folders.

* :func:`write_table` replaces a whole table (a rerun rewrites, never appends).
* :func:`append_rows` appends rows to a log table without touching existing files.
* :class:`BatchStore` is a keyed upsert table for incremental and streaming
  jobs.  Each batch of changes is written under its own batch id (a replay of
  the same id overwrites that folder, so replays are idempotent) and then
  recorded in a commit log; readers see only committed batches and resolve the
  current row of each key by arrival order.  :meth:`BatchStore.compact` folds
  the committed batches into a new base folder, never overwriting one that may
  be read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cadence.operators.changelog import latest_per_key


def write_table(df: DataFrame, location: str, key: Sequence[str] = (),
                partitions: int | None = None, clustered: bool = False) -> None:
    """Replace the table at ``location`` with ``df``.

    With a ``key`` the rows are hash-partitioned and sorted by it, so each file
    holds a disjoint slice of keys and later key lookups read few row groups.
    ``clustered`` says the rows already come partitioned by the key (for
    example straight out of a per-key ranking), so only the sort is added.
    """
    out = df
    if key:
        if not clustered:
            out = (out.repartition(partitions, *key) if partitions else out.repartition(*key))
        out = out.sortWithinPartitions(*key)
    out.write.mode("overwrite").option("compression", "snappy").parquet(location)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location)


def read_or_empty(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """The table at ``location``, or no rows while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_rows(df: DataFrame, location: str) -> None:
    """Append ``df`` to the log at ``location``; existing files stay as they are."""
    df.write.mode("append").option("compression", "snappy").parquet(location)


class BatchStore:
    """Keyed upsert table made of committed change batches.

    Change rows carry the table's columns plus ``order`` columns (larger wins)
    and a boolean ``deleted`` flag (tombstone).  ``key`` columns identify rows.
    """

    def __init__(self, spark: SparkSession, location: str, key: Sequence[str],
                 order: Sequence[str], deleted: str = "_deleted"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.key = list(key)
        self.order = list(order)
        self.deleted = deleted
        self._ids: list[int] | None = None
        self._bases: list[int] | None = None

    @property
    def _batches(self) -> str:
        return f"{self.location}/batches"

    @property
    def _commits(self) -> str:
        return f"{self.location}/commits"

    @property
    def _base_root(self) -> str:
        return f"{self.location}/bases"

    def _read_ids(self, path: str) -> list[int]:
        try:
            rows = self.spark.read.json(path).select("batch_id").distinct().collect()
        except Exception as exc:  # nothing written yet
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return []
            raise
        return sorted(int(r[0]) for r in rows)

    def base_ids(self) -> list[int]:
        """Batch ids at which a compacted base was written."""
        if self._bases is None:
            self._bases = self._read_ids(f"{self._base_root}/log")
        return self._bases

    def compact(self, upto: int | None = None) -> int | None:
        """Fold all committed batches up to ``upto`` (default: all) into a new
        base folder; later reads start from the newest base instead of every
        batch.  The base is written to a folder of its own and logged last, so
        readers of the previous state are never disturbed; a logged base is
        complete, and compacting there again leaves it as it is.  Deletions stay
        in the base, so an older version that arrives late does not bring its key
        back.  Returns the base's batch id."""
        ids = [i for i in self.committed_ids() if upto is None or i <= upto]
        if not ids:
            return None
        top = ids[-1]
        if top in self.base_ids():
            return top
        write_table(self.current(upto=top, keep_deleted=True),
                    f"{self._base_root}/data/batch_id={top}", self.key)
        marker = self.spark.createDataFrame([(top, str(uuid.uuid4()))],
                                            "batch_id long, token string")
        marker.coalesce(1).write.mode("overwrite").json(f"{self._base_root}/log/batch_id={top}")
        self._bases = sorted(set(self.base_ids()) | {top})
        return top

    def write_batch(self, batch_id: int, changes: DataFrame) -> None:
        """Store one batch of changes and commit it.  Writing the same batch id
        again replaces its rows, so a replayed batch changes nothing."""
        if self.deleted not in changes.columns:
            changes = changes.withColumn(self.deleted, F.lit(False))
        # Keep only the newest change per key within the batch: smaller files and
        # cheaper reads; the result of reading the store is the same.
        compacted = latest_per_key(changes, self.key, [F.col(c).desc_nulls_last()
                                                       for c in self.order])
        write_table(compacted, f"{self._batches}/batch_id={int(batch_id)}", self.key,
                    clustered=True)
        marker = self.spark.createDataFrame([(int(batch_id), str(uuid.uuid4()))],
                                            "batch_id long, token string")
        marker.coalesce(1).write.mode("overwrite").json(f"{self._commits}/batch_id={int(batch_id)}")
        self._ids = sorted(set(self.committed_ids()) | {int(batch_id)})

    def committed_ids(self) -> list[int]:
        """Ids of committed batches, read once from the commit log and then kept
        up to date by this writer (one small row per batch)."""
        if self._ids is None:
            try:
                rows = self.spark.read.json(self._commits).select("batch_id").distinct().collect()
            except Exception as exc:  # nothing committed yet
                if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                    rows = []
                else:
                    raise
            self._ids = sorted(int(r[0]) for r in rows)
        return self._ids

    def committed(self) -> DataFrame:
        """Ids of committed batches as a DataFrame."""
        return self.spark.createDataFrame([(i,) for i in self.committed_ids()], "batch_id long")

    def changes(self, upto: int | None = None, only: int | None = None) -> DataFrame | None:
        """Committed change rows (of batches ``<= upto``, or of batch ``only``)
        with their ``batch_id``; None when there are none."""
        if only is not None:
            ids = [i for i in self.committed_ids() if i == only]
            if not ids:
                return None
            return self.spark.read.option("basePath", self._batches).parquet(
                f"{self._batches}/batch_id={only}")
        bases = [b for b in self.base_ids() if upto is None or b <= upto]
        start = bases[-1] if bases else None
        ids = [i for i in self.committed_ids()
               if (upto is None or i <= upto) and (start is None or i > start)]
        parts = []
        if start is not None:
            parts.append(self.spark.read.option("basePath", f"{self._base_root}/data").parquet(
                f"{self._base_root}/data/batch_id={start}"))
        if ids:
            parts.append(self.spark.read.option("basePath", self._batches).parquet(
                *[f"{self._batches}/batch_id={i}" for i in ids]))
        if not parts:
            return None
        rows = parts[0]
        for extra in parts[1:]:
            rows = rows.unionByName(extra)
        return rows

    def current(self, columns: Sequence[str] | None = None, keep_deleted: bool = False,
                upto: int | None = None) -> DataFrame | None:
        """Newest committed row per key (tombstoned keys removed unless
        ``keep_deleted``), as of batch ``upto`` if given; None when empty."""
        rows = self.changes(upto)
        if rows is None:
            return None
        order: list[Column] = [F.col(c).desc_nulls_last() for c in self.order]
        latest = latest_per_key(rows, self.key, order + [F.col("batch_id").desc()])
        if not keep_deleted:
            latest = latest.filter(~F.col(self.deleted))
        cols = list(columns) if columns else [c for c in rows.columns if c != "batch_id"]
        return latest.select(*cols)


def write_bucketed(df: DataFrame, table: str, key: Sequence[str], buckets: int,
                   location: str) -> None:
    """Create or replace catalog table ``table`` at ``location``, hash-bucketed
    and sorted by ``key`` (Snappy Parquet).  Later joins and aggregations on the
    key read the buckets without shuffling them again."""
    (df.write.mode("overwrite").format("parquet").option("compression", "snappy")
     .option("path", location).bucketBy(buckets, *key).sortBy(*key).saveAsTable(table))


def define_model(df: DataFrame, name: str, materialized: str = "view",
                 location: str | None = None) -> DataFrame:
    """Name an intermediate result for later SQL: a temporary view (evaluated
    lazily where it is used) or a stored table at ``location`` (evaluated once,
    which also cuts lineage).  Returns the DataFrame to select from."""
    if materialized == "view":
        df.createOrReplaceTempView(name)
        return df
    if materialized == "table":
        if not location:
            raise ValueError("a stored model needs a location")
        write_table(df, location)
        stored = df.sparkSession.read.parquet(location)
        stored.createOrReplaceTempView(name)
        return stored
    raise ValueError("materialized must be 'view' or 'table'")
