"""Streaming inputs: bus records, frames and messages as they land.

A live deployment reads the bus with the Kafka source
(`readStream.format("kafka")`, topic subscription, `startingOffsets`
earliest); that connector is optional, so the jobs also read archived
records from a landing folder with the file source. Each
(topic, partition, offset) is processed once, however late it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.sources.tables import stream_table
from airstream.streaming.offsets import each_offset_once


def kafka_records(spark: SparkSession, servers: str, cfg: AqiConfig = DEFAULT_CONFIG,
                  start: str | int = "latest") -> DataFrame:
    """Records of the readings topic from a live bus (needs the Kafka connector).

    A first run begins at `start`: "latest", "earliest" or epoch seconds. A restart goes on
    from its checkpoint.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", cfg.readings_topic)
    if isinstance(start, int):
        # A partition without a record of that time or later begins with its next one.
        return (reader.option("startingTimestamp", str(start * 1000))
                .option("startingOffsetsByTimestampStrategy", "latest").load())
    return reader.option("startingOffsets", start).load()


def start_positions(archive: DataFrame, start: str | int, path: str, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """The first offset to read in each partition (partition, first_offset), found once and kept at `path`.

    `archive` is what has landed so far. "latest" begins after its last record, "earliest"
    at the beginning and epoch seconds at the smallest offset whose bus timestamp is not
    before them; if a partition has none, at its next record. A restarted job finds
    the positions at `path`, whatever the setting says then.
    """
    spark, name = archive.sparkSession, archive.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(name):
        after = F.max("offset") + 1
        first = F.lit(0) if start == "earliest" else after if start == "latest" else F.coalesce(
            F.min(F.when(F.col("timestamp") >= F.timestamp_seconds(F.lit(start)), F.col("offset"))), after)
        (archive.filter(F.col("topic") == cfg.readings_topic).groupBy("partition").agg(first.cast("long").alias("first_offset"))
         .write.mode("overwrite").parquet(path))
    return spark.read.schema("partition int, first_offset long").parquet(path)


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Streamed records from the first offset of their partition on; a partition that came later is read whole."""
    return (records.join(positions, "partition", "left").filter(F.col("first_offset").isNull() | (F.col("offset") >= F.col("first_offset")))
            .select(*records.columns))


def landed_records(spark: SparkSession, landing_dir: str, cfg: AqiConfig = DEFAULT_CONFIG,
                   glob: str | None = None, max_files_per_trigger: int | None = None,
                   dedupe: bool = True, positions: DataFrame | None = None) -> DataFrame:
    """Archived bus records of the readings topic as a stream.

    With `dedupe`, each offset is kept once and none is too late; the columns are then
    partition, offset, timestamp and value. A job that
    aggregates behind an event-time watermark reads with `dedupe=False` and
    removes copies behind that watermark instead. `positions` are those of
    `start_positions`; without them the whole topic is read.
    """
    recs = stream_table(spark, landing_dir, "bus_records", max_files_per_trigger, glob)
    recs = recs.filter(F.col("topic") == F.lit(cfg.readings_topic))
    if positions is not None:
        recs = from_positions(recs, positions)
    if not dedupe:
        return recs
    return each_offset_once(recs)
