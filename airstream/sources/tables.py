"""Landed tables and their schemas.

Each table is one Parquet dataset named `<name>.parquet` under a data
folder. Batch reads go through `spark.read.parquet`, so filters and
column selections made later reach the scan. Streaming reads use the file
source with an explicit schema, over a table that is one file or a folder of
part files, or over a landing folder in which new files appear.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airstream.session import table_path

BUS_RECORDS_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

FRAMES_SCHEMA = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("polled_s", T.LongType()),
    T.StructField("is_error", T.BooleanType()),
    T.StructField("registers", T.ArrayType(T.IntegerType())),
])

MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_s", T.LongType()),
])

STREAM_SCHEMAS = {
    "bus_records": BUS_RECORDS_SCHEMA,
    "register_frames": FRAMES_SCHEMA,
    "sensor_messages": MESSAGES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, landing_dir: str, name: str,
                 max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Streaming read of the files of table `name` as they land in `landing_dir`.

    Without `glob`, the table at `<name>.parquet` is read, a single file as well as a
    folder of part files, so an archived table can be replayed from its data folder. With `glob`, the files of `landing_dir` whose names match are read.
    """
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    else:
        # A pattern that fits this name alone: the file source takes a single file only by pattern.
        landing_dir = os.path.join(landing_dir, f"{name}[.]parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
