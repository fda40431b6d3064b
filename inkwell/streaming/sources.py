"""Streaming file sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkwell.sources import schemas


def stream_table(spark: SparkSession, directory: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` landing in ``directory``:
    ``<name>.parquet`` and any ``<name>*.parquet`` part added later, each of
    them one file or a folder of files."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{directory.rstrip('/')}/{name}*.parquet")
