"""The stored points: one row per measurement, location tag and time.

The rows lie in buckets, each an hour of a share of the locations. Applying a
micro-batch rewrites only the buckets of the points it revises and then publishes a
list of the current buckets in one step, so readers see a batch whole or not at all, and
reading needs no search for the latest row. The list also names the last batch
applied: applying it again, as a restarted stream does, changes nothing. There is one writer.

Old points can be rolled up to one per hour (`retain`). The list then holds the cutoff,
and revisions of rolled-up minutes, which can't be told from new ones any more, are kept
beside the table in `late/` instead of changing it.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstream.functions.envelope import READING_MEASURES
from airstream.functions.scoring import floor_to
from airstream.operators.points import POINT_COLUMNS, latest_per_point

HOUR_S = 3600
SHARES = 8        # buckets of one hour
KEPT_VERSIONS = 10  # replaced buckets stay this many versions for readers that began earlier
ROLLED_COLUMNS = ["measurement", "location", "time", "resolution", "points", "aqi", *READING_MEASURES]


@dataclass
class State:
    """The table's current buckets, the last batch applied and, after a rollup, the first minute kept as it is."""
    version: int = 0
    last_batch: int | None = None
    cutoff: int | None = None
    buckets: dict[str, str] = field(default_factory=dict)


class PointsTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.replaced: list[list[str]] = []  # buckets that this writer wrote and replaced, by version
        self.own: set[str] = set()

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, name))
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def state(self) -> State:
        """The newest published list."""
        fs, root = self._path("versions")
        names = sorted(s.getPath().getName() for s in fs.listStatus(root)) if fs.exists(root) else []
        names = [n for n in names if n.endswith(".json")]
        if not names:
            return State()
        return State(**json.loads(self.spark.read.text(os.path.join(self.folder, "versions", names[-1]), wholetext=True).first()[0]))

    def _publish(self, state: State, replaced: list[str]) -> None:
        """List `state` as the next version under its final name in one step; drop what no reader needs any more."""
        state.version += 1
        name = f"versions/{state.version:012d}.json"
        fs, unfinished = self._path(f"versions/.{uuid.uuid4().hex}")
        out = fs.create(unfinished, False)
        out.write(bytearray(json.dumps(asdict(state)).encode()))
        out.close()
        if not fs.rename(unfinished, self._path(name)[1]):
            raise RuntimeError(f"another writer published version {state.version} of {self.folder}")
        self.replaced.append([name, *(p for p in replaced if p in self.own)])
        if len(self.replaced) > KEPT_VERSIONS:
            for old in self.replaced.pop(0):
                fs.delete(self._path(old)[1], True)

    def _rows(self, buckets: list[str]) -> DataFrame | None:
        paths = [os.path.join(self.folder, b) for b in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def _write(self, rows: DataFrame, state: State, touched: list[str]) -> None:
        """Store `rows` (with `bucket`) as the new content of the touched buckets."""
        part = f"data/{uuid.uuid4().hex}"
        # One sort by bucket serves both the files and, before it, the choice of the latest row.
        rows.write.partitionBy("bucket").parquet(os.path.join(self.folder, part))
        replaced = [state.buckets[b] for b in touched if b in state.buckets]
        state.buckets.update({b: f"{part}/bucket={b}" for b in touched})
        self.own.update(state.buckets[b] for b in touched)
        self._publish(state, replaced)

    def upsert(self, changes: DataFrame, batch_id: int) -> list[str]:
        """Apply the points of a micro-batch, or of several up to `batch_id`; returns the buckets rewritten.

        `changes` has the point columns, `batch_id` and `latest` (a point's arrival key or
        null). Of several rows for one point the latest arrival stays, then the largest batch.
        """
        state = self.state()
        if state.last_batch is not None and batch_id <= state.last_batch:
            return []
        fresh = changes.select(*POINT_COLUMNS, F.col("minute").alias("time"), F.lit("minute").alias("resolution"), F.lit(1).cast("long").alias("points"),
                               F.col("batch_id").cast("long").alias("batch_id"), "latest", bucket_of(F.col("minute"), F.col("location")).alias("bucket"))
        if state.cutoff is not None:
            late = fresh.filter(F.col("minute") < state.cutoff)
            late.drop("bucket").write.mode("overwrite").parquet(os.path.join(self.folder, f"late/batch_id={batch_id}"))
            fresh = fresh.filter(F.col("minute") >= state.cutoff)
        touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
        state.last_batch = batch_id
        if not touched:
            self._publish(state, [])
            return []
        stored = self._rows([state.buckets[b] for b in touched if b in state.buckets])
        if stored is not None:
            fresh = fresh.unionByName(stored.withColumn("bucket", bucket_of(F.col("minute"), F.col("location"))))
        self._write(latest_per_point(fresh.repartition("bucket"), ("bucket",)), state, touched)
        return touched

    def retain(self, keep_s: int) -> int:
        """Roll up the points of hours that ended `keep_s` before the newest minute; returns the buckets rewritten.

        An hour's points of a location become one with their means, in which each counts
        once. Running it again changes nothing until newer points move the cutoff.
        """
        state = self.state()
        if not state.buckets:
            return 0
        newest = max(int(b.split("_")[0]) for b in state.buckets)
        rows = self._rows([path for b, path in state.buckets.items() if int(b.split("_")[0]) == newest])
        cutoff = rows.agg(floor_to(F.max("minute") - keep_s, HOUR_S)).first()[0]
        begin = state.cutoff if state.cutoff is not None else None
        old = [b for b in state.buckets if int(b.split("_")[0]) < cutoff and (begin is None or int(b.split("_")[0]) >= begin)]
        if not old:
            return 0
        stored = self._rows([state.buckets[b] for b in old])
        hour = floor_to(F.col("minute"), HOUR_S)
        rolled = stored.groupBy("measurement", "location", hour.alias("time")).agg(
            *(F.avg(c).alias(c) for c in ["aqi", *READING_MEASURES]), F.count("*").alias("points"), F.max("batch_id").alias("batch_id"))
        rolled = rolled.select(*(F.col("time").alias("minute") if c == "minute" else c for c in POINT_COLUMNS), "time", F.lit("hour").alias("resolution"),
                               "points", "batch_id", F.lit(None).cast(stored.schema["latest"].dataType).alias("latest"),
                               bucket_of(F.col("time"), F.col("location")).alias("bucket"))
        state.cutoff = cutoff
        self._write(rolled.repartition("bucket"), state, old)
        return len(old)

    def read(self) -> DataFrame:
        """All points, with their `time`, `resolution`, `points` and the `batch_id` that wrote them."""
        state = self.state()
        rows = self._rows(list(state.buckets.values()))
        if rows is None:
            doubles = ", ".join(f"{c} double" for c in ["aqi", *READING_MEASURES])
            return self.spark.createDataFrame([], f"measurement string, location string, minute long, {doubles}, time long, resolution string, "
                                                  "points long, batch_id long")
        return rows.drop("latest")


def bucket_of(minute: Column, location: Column) -> Column:
    """A point's bucket: its hour's first second and a share of the locations."""
    return F.concat(floor_to(minute, HOUR_S).cast("string"), F.lit("_"), F.pmod(F.xxhash64(location), F.lit(SHARES)).cast("string"))
