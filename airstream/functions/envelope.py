"""The bridge envelope: wire names, schema, parsing and serialising.

An envelope is `{"fields": {<name>: number, ...}, "name": ..., "tags":
{<name>: string, ...}, "timestamp": <receive seconds>}`. Parsing uses
`from_json` against a fixed schema: a value that is not a JSON object
gives NULL members, a non-numeric member of `fields` (a quoted "NaN" too)
nulls the whole map, a quoted or fractional top-level timestamp is NULL,
bare NaN stays NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("fields", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("timestamp", T.LongType()),
])

# Wire names of the six measurements in wire order, with the column each becomes.
MEASUREMENTS = [
    ("PM2.5", "pm2_5"),
    ("PM10", "pm10"),
    ("CO2", "co2"),
    ("NO2", "no2"),
    ("Temperature", "temperature"),
    ("Humidity", "humidity"),
]
MEASURE_COLUMNS = [c for _, c in MEASUREMENTS]
WIRE_NAME = dict((c, w) for w, c in MEASUREMENTS)
# Column order of readings and averages.
READING_MEASURES = ["pm2_5", "pm10", "no2", "co2", "temperature", "humidity"]
TAG_KEYS = ["location", "device_id"]


# A quoted NaN or infinity among the members of `fields`, which the parser would take for a number.
QUOTED_NON_FINITE = r'("fields"\s*:\s*\{[^{}]*:\s*)"[+-]?(?:NaN|INF|Infinity)"'


def envelope_text(value: Column) -> Column:
    """Text of a record value, in which quoted non-finite fields no longer pass for numbers."""
    text = value.cast("string")
    suspect = text.contains('NaN"') | text.contains('INF"') | text.contains('Infinity"')
    return F.when(suspect, F.regexp_replace(text, QUOTED_NON_FINITE, '$1"text"')).otherwise(text)


def envelope_columns(env: Column) -> list[Column]:
    """device_id, location, epoch_s and the six measurements of a parsed envelope."""
    tags = env.getField("tags")
    fields = env.getField("fields")
    cols = [
        F.try_element_at(tags, F.lit("device_id")).alias("device_id"),
        F.try_element_at(tags, F.lit("location")).alias("location"),
        env.getField("timestamp").alias("epoch_s"),
    ]
    cols += [F.try_element_at(fields, F.lit(WIRE_NAME[c])).alias(c) for c in READING_MEASURES]
    return cols
