"""Bus records to readings: select the topic, parse envelopes, dedupe, score.

The archive can hold the same (topic, partition, offset) more than once.
Copies are identical, so deduplication happens after decoding, on narrow
rows, with a shuffle keyed by (partition, offset): offsets are unique
within a partition, so that shuffle is uniform whatever the location mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airstream.config import AqiConfig, DEFAULT_CONFIG
from airstream.functions.envelope import ENVELOPE_SCHEMA, READING_MEASURES, envelope_columns, envelope_text
from airstream.functions.scoring import aqi, floor_to
from airstream.operators.parsing import only_object, parse_once, parsed_list

READING_COLUMNS = ["partition", "offset", "device_id", "location", "epoch_s", *READING_MEASURES]


def readings_topic(records: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Records of the readings topic that carry a value (tombstones dropped)."""
    return records.filter((F.col("topic") == F.lit(cfg.readings_topic)) & F.col("value").isNotNull())


def decode_envelopes(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Parse each record value once and lift tags, fields and event time to columns."""
    parsed = parse_once(records, keep, envelope_text(F.col("value")), ENVELOPE_SCHEMA, "env")
    return parsed.select(*keep, *envelope_columns(F.col("env")))


def dedupe_offsets(df: DataFrame) -> DataFrame:
    """One row per (partition, offset) of a single topic.

    Archive copies are identical rows, so a distinct over the decoded row
    is the same as a dedupe on (partition, offset); it runs as a hash
    aggregate with map-side combining, which a keep-first dedupe over
    string columns cannot.
    """
    return df.distinct()


NARROW_DROP = ("device_id", "timestamp")


def decode_records(records: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG, narrow: bool = False) -> DataFrame:
    """Readings of the readings topic, each archived record once.

    Keeps the bus `timestamp` so later steps can tell arrival order. With
    `narrow`, the device name and bus timestamp are dropped before the
    deduplication shuffle, for jobs that use neither (copies stay
    identical on the remaining columns, which include partition and offset).
    """
    decoded = decode_envelopes(readings_topic(records, cfg))
    if narrow:
        decoded = decoded.drop(*NARROW_DROP)
    return dedupe_offsets(decoded)


def complete(readings: DataFrame) -> Column:
    return (F.col("pm2_5").isNotNull() & F.col("pm10").isNotNull() & F.col("no2").isNotNull()
            & F.col("epoch_s").isNotNull())


def score(readings: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Keep complete readings (NaN counts as present), add `aqi` and `minute`."""
    return (readings.filter(complete(readings))
            .withColumn("aqi", aqi(F.col("pm2_5"), F.col("pm10"), F.col("no2"), cfg))
            .withColumn("minute", floor_to(F.col("epoch_s"), cfg.minute_s)))


def scored_records(records: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    return score(decode_records(records, cfg), cfg)


def quarantine(records: DataFrame, cfg: AqiConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every record once, with the first reason it is rejected (NULL when kept).

    Reasons in order: other_topic, tombstone, bad_json, bad_fields,
    no_pollutant, no_time. Kept rows carry the decoded columns; rejected
    rows carry the raw value as text. Copies are removed from these output
    rows, so the shuffle carries raw text only for rejected records.

    A record whose envelope yields the three pollutants and a time is a
    JSON object, so it is kept without the second (object) parse that
    only rejected records need.
    """
    base = parse_once(records, ("topic", "partition", "offset", "value"), envelope_text(F.col("value")),
                      ENVELOPE_SCHEMA, "env")
    cols = base.select("topic", "partition", "offset", "value", F.col("value").cast("string").alias("raw"), "env",
                       *envelope_columns(F.col("env")))
    members = only_object(parsed_list(F.col("raw"), T.MapType(T.StringType(), T.StringType())))
    reason = (F.when(F.col("topic") != F.lit(cfg.readings_topic), F.lit("other_topic"))
              .when(F.col("value").isNull(), F.lit("tombstone"))
              .when(complete(cols), F.lit(None).cast("string"))
              .when(members.isNull(), F.lit("bad_json"))
              .when(F.col("env.fields").isNull()
                    & F.try_element_at(members, F.lit("fields")).isNotNull(), F.lit("bad_fields"))
              .when(F.col("pm2_5").isNull() | F.col("pm10").isNull() | F.col("no2").isNull(),
                    F.lit("no_pollutant"))
              .when(F.col("epoch_s").isNull(), F.lit("no_time")))
    with_reason = cols.withColumn("reason", reason)
    kept = F.col("reason").isNull()
    out = with_reason.select(
        "topic", "partition", "offset", "reason",
        F.when(kept, F.col("location")).alias("location"),
        F.when(kept, F.col("epoch_s")).alias("epoch_s"),
        F.when(~kept, F.col("raw")).alias("raw"),
        *[F.when(kept, F.col(c)).alias(c) for c in ["device_id", *READING_MEASURES]],
    )
    return out.distinct()
