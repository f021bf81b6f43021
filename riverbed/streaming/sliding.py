"""Counts over sliding windows on a stream, by a state that holds only the current window.

For each group of keys and block of windows the state has the counts per slide that these windows
still need. As the watermark advances, what enters a window is added and what leaves it subtracted,
and the result is a row for every stretch of windows in which a key's count stays the same. No count
is copied to all windows that contain it. A task holds one group and block at a time, so a
micro-batch may span any length of time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed._shipping import ship_with_tasks

ship_with_tasks(__name__)

STEPS = "key string, total long, first_end long, last_end long"
STATE = "reported long, panes binary"
GROUPS = 32
BLOCK_LENGTHS = 24  # Windows that end within so many window lengths are a block.


def combine_panes(rows: DataFrame, slide_us: int) -> DataFrame:
    """Count the rows of each slide and key within each batch, so that a hot key is few rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.Table.from_batches([batch]).group_by(["time", "key"]).aggregate([([], "count_all")])
            yield from counts.rename_columns(["time", "key", "n"]).to_batches()

    pane = F.timestamp_micros(F.floor(F.unix_micros("time") / F.lit(slide_us)) * F.lit(slide_us))
    return rows.select(pane.alias("time"), "key").mapInArrow(run, "time timestamp, key string, n long")


def count_steps(panes: pd.DataFrame, after: int, upto: int, length: int) -> pd.DataFrame:
    """Counts per key in the windows that end in ``after`` + 1 to ``upto``, as stretches of equal count.

    ``panes`` has ``pane``, ``key`` and ``n``. Pane p is in the windows that end in p + 1 to
    p + ``length``.
    """
    enters = (panes["pane"] + 1).clip(lower=after + 1)
    leaves = (panes["pane"] + length + 1).clip(lower=after + 1)
    changes = pd.DataFrame({"key": pd.concat([panes["key"]] * 2), "first_end": pd.concat([enters, leaves]),
                            "change": pd.concat([panes["n"], -panes["n"]])})
    changes = changes[changes["first_end"] <= upto].groupby(["key", "first_end"], as_index=False)["change"].sum()
    changes["total"] = changes.groupby("key")["change"].cumsum()
    changes["last_end"] = changes.groupby("key")["first_end"].shift(-1, fill_value=upto + 1) - 1
    return changes.loc[changes["total"] > 0, ["key", "total", "first_end", "last_end"]]


def sliding_count_steps(stream: DataFrame, ts: str, key: str, size_s: int, slide_s: int,
                        lateness: str, groups: int = GROUPS) -> DataFrame:
    """Counts of each value of ``key`` over windows of ``size_s`` seconds, one per ``slide_s``, once they are final.

    Returns ``key``, ``total``, ``first_end`` and ``last_end``: the count holds for all windows
    that end in this range, ends being numbered in slides since 1970. A window is final when the
    watermark, the latest time less ``lateness``, reaches its end; all counts of a window come in
    the same micro-batch. A row whose key is null is counted nowhere but lets time pass, so a
    heartbeat closes the last windows of a source that has fallen silent. Rows without a time are
    left out.
    """
    length = size_s // slide_s
    span = BLOCK_LENGTHS * length

    def advance(group: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        start, stop = int(group[1]) * span, (int(group[1]) + 1) * span  # the block's windows end in start + 1 to stop
        upto = min(state.getCurrentWatermarkMs() // (slide_s * 1000), stop)
        new = [b.assign(pane=b["time"].astype("datetime64[us]").astype("int64") // (slide_s * 1_000_000))
               for b in batches if len(b)]  # a group that only timed out gets an untyped empty batch
        # Heartbeats must get this far: a filter on the key would be moved before the watermark.
        panes = pd.concat([b[["pane", "key", "n"]] for b in new]).dropna() if new else pd.DataFrame(
            {"pane": np.empty(0, np.int64), "key": np.empty(0, object), "n": np.empty(0, np.int64)})
        reported = upto
        if state.exists:
            reported, stored = state.get
            panes = pd.concat([pa.ipc.open_stream(stored).read_pandas(), panes])
        elif len(panes):
            reported = max(int(panes["pane"].min()), start)
        panes = panes.groupby(["pane", "key"], as_index=False)["n"].sum()
        if upto > reported:
            yield count_steps(panes, reported, upto, length)
            panes, reported = panes[panes["pane"] + length > upto], upto
        if not len(panes) or upto == stop:
            if state.exists:
                state.remove()
            return
        sink = pa.BufferOutputStream()
        table = pa.Table.from_pandas(panes, preserve_index=False)
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(table)
        state.update((reported, sink.getvalue().to_pybytes()))
        state.setTimeoutTimestamp((max(reported, upto, int(panes["pane"].min())) + 1) * slide_s * 1000)

    rows = stream.select(F.col(ts).alias("time"), F.col(key).cast("string").alias("key")).where("time IS NOT NULL")
    panes = combine_panes(rows, slide_s * 1_000_000).withWatermark("time", lateness)
    # Pane p is in the windows that end in p + 1 to p + length, so in one block or two.
    pane = F.floor(F.unix_micros("time") / F.lit(slide_s * 1_000_000))
    blocks = F.array_distinct(F.array(F.floor(pane / span), F.floor((pane + (length - 1)) / span)))
    return (panes.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups))).withColumn("block", F.explode(blocks))
            .groupBy("group", "block").applyInPandasWithState(advance, STEPS, STATE, "append", "EventTimeTimeout"))
