"""Each bus record once, with state that does not grow with the records.

Offsets of a partition arrive almost without gaps. What was seen is therefore kept as
intervals of offsets, merged as they meet, for each range of `RANGE` offsets: a range
read in full is one interval, and a record of any age is told from a copy. Ranges are
the state's keys, so a busy partition is spread over tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

RANGE_BITS = 16
RECORD = ["partition", "offset", "micros", "value"]  # what passes through Python of each record
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def unseen(offsets: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in `offsets` of the first copy of each that lies in none of the intervals [first, last]."""
    distinct, places = np.unique(offsets, return_index=True)
    if len(first):
        interval = np.searchsorted(first, distinct, side="right") - 1
        places = places[(interval < 0) | (distinct > last[interval])]
    return np.sort(places)


def merged(offsets: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals with new offsets added; neighbours become one."""
    if not len(offsets):
        return first, last
    first, last = np.append(first, offsets), np.append(last, offsets)
    order = np.argsort(first)
    first, last = first[order], last[order]
    gap = first[1:] > last[:-1] + 1
    return first[np.append(True, gap)], last[np.append(gap, True)]


class NewOffsets(StatefulProcessor):
    """Passes on the records whose offsets were not seen before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "first array<long>, last array<long>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        state = self.seen.get()
        first, last = (np.array(x, dtype=np.int64) for x in (state if state else ([], [])))
        for part in rows:
            offsets = part["offset"].to_numpy()
            new = unseen(offsets, first, last)
            if len(new):
                first, last = merged(offsets[new], first, last)
                yield part.iloc[new][RECORD]
        self.seen.update((first.tolist(), last.tolist()))

    def close(self) -> None:
        pass


def each_offset_once(records: DataFrame) -> DataFrame:
    """A stream of bus records without repeated (topic, partition, offset), however late copies or records come.

    Returns partition, offset, timestamp and value. Python handles records one by one, and each
    column costs time there, a timestamp most of all: times pass as whole microseconds.
    The state needs the RocksDB store, which is set for the session's streams.
    """
    # The process that sets up the state does not see shipped packages, so the code travels with the plan.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    records.sparkSession.conf.set(PROVIDER, ROCKSDB)
    narrow = records.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("micros"), "value",
                            F.shiftright("offset", RANGE_BITS).alias("range"))
    new = narrow.groupBy("topic", "partition", "range").transformWithStateInPandas(
        NewOffsets(), narrow.select(*RECORD).schema, "Append", "None")
    return new.select("partition", "offset", F.timestamp_micros("micros").alias("timestamp"), "value")
