"""Stream readers for the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.tables import RAW_SCHEMAS


def read_feed_stream(spark: SparkSession, folder: str, name: str,
                     max_files_per_trigger: int | None = None,
                     file_glob: str | None = "{name}*.parquet") -> DataFrame:
    """Stream feed ``name`` in ``folder`` from the earliest file on, with the feed's
    declared schema (no inference).  By default everything named ``<name>*.parquet``
    is read, single files as well as folders of part files; pass ``file_glob=None``
    for a landing folder that holds one feed.  Files are taken in arrival order;
    ``max_files_per_trigger`` bounds each micro-batch."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob.format(name=name)}" if file_glob else folder)
