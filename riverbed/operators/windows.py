"""Time-window aggregation and top-k ranking.

Tumbling windows use Spark's ``window`` directly. Sliding windows whose slide is
much finer than their size (five minutes sliding by one second) would copy every
row ``size / slide`` times if given to ``window``; instead rows are first summed
per slide-sized pane and per key, and only the pane sums are copied to the
windows that contain them. Aggregates therefore have to be sums (counts are sums
of ones). All steps are partitioned by key or by window; nothing is gathered in a
single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def seconds(text: str | int) -> int:
    """Length of an interval such as ``5 minutes``, or a number of seconds itself."""
    if isinstance(text, int):
        return text
    amount, unit = text.split()
    factor = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60,
              "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}[unit]
    return int(amount) * factor


def tumbling(df: DataFrame, ts: str, size: str, keys: Sequence[str],
             aggs: Mapping[str, Column] | None = None) -> DataFrame:
    """Aggregate per tumbling window ``[start, start + size)`` of ``ts`` and per key.

    Rows with a null time belong to no window. Default aggregate: ``total`` rows.
    """
    aggs = aggs or {"total": F.count(F.lit(1))}
    grouped = df.groupBy(F.window(F.col(ts), size).alias("window"), *keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()])
    return grouped.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), *keys, *aggs.keys())


def _window_size(size: str | int, slide: str | int) -> tuple[int, int, int]:
    size_s, slide_s = seconds(size), seconds(slide)
    if size_s % slide_s:
        raise ValueError("window size must be a multiple of the slide")
    return size_s, slide_s * _MICROS, size_s // slide_s


def _pane_sums(df: DataFrame, ts: str, slide_us: int, keys: Sequence[str],
               measures: Mapping[str, Column]) -> DataFrame:
    pane = F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_us)).alias("_pane")
    return (df.where(F.col(ts).isNotNull())
            .groupBy(pane, *keys)
            .agg(*[F.sum(m).alias(name) for name, m in measures.items()]))


def _windows_from_panes(pane_sums: DataFrame, size_s: int, slide_us: int, n: int,
                        keys: Sequence[str], names: Sequence[str], keep_block: bool) -> DataFrame:
    # Block b holds window ends b*n+1 .. (b+1)*n (in panes); pane p feeds ends p+1 .. p+n.
    first_block = F.floor(F.col("_pane") / n)
    last_block = F.floor((F.col("_pane") + (n - 1)) / n)
    by_block = (pane_sums
                .withColumn("window_block", F.explode(F.array_distinct(F.array(first_block, last_block))))
                .repartition("window_block"))
    lo = F.greatest(F.col("_pane") + 1, F.col("window_block") * n + 1)
    hi = F.least(F.col("_pane") + n, (F.col("window_block") + 1) * n)
    ends = by_block.select("window_block", F.explode(F.sequence(lo, hi)).alias("_end"),
                           *keys, *names)
    window_sums = ends.groupBy("window_block", "_end", *keys).agg(
        *[F.sum(name).alias(name) for name in names])
    end_ts = F.timestamp_micros(F.col("_end") * F.lit(slide_us))
    block = ["window_block"] if keep_block else []
    return window_sums.select(
        *block,
        (end_ts - F.make_dt_interval(secs=F.lit(size_s))).alias("window_start"),
        end_ts.alias("window_end"), *keys, *names)


def sliding_sums(df: DataFrame, ts: str, size: str | int, slide: str | int,
                 keys: Sequence[str], measures: Mapping[str, Column],
                 keep_block: bool = False) -> DataFrame:
    """Sums of ``measures`` per key over windows ``[end - size, end)``, ``end`` a multiple of ``slide``.

    Only windows holding at least one row are produced. ``size`` must be a
    multiple of ``slide``. Output: ``window_start, window_end, *keys, *measures``.

    Plan: rows are summed per pane (one slide long) and key, a partial-then-final
    aggregate. Window ends are grouped into blocks of one window length; the
    sums over each block's ends are step functions built from the panes entering
    and leaving (see ``_step_counts``), so only pane sums are shuffled, by
    block, and each window costs one row per key instead of one per pane. With
    ``keep_block`` the ``window_block`` column is kept for follow-up operators
    partitioned by block.
    """
    size_s, slide_us, n = _window_size(size, slide)
    names = list(measures)
    panes = _pane_sums(df, ts, slide_us, keys, {**measures, "_rows": F.lit(1)})
    sums = _step_sums(panes, list(keys), names + ["_rows"], n, "_rows")
    end_ts = F.timestamp_micros(F.col("_end") * F.lit(slide_us))
    block = ["window_block"] if keep_block else []
    return sums.select(
        *block,
        (end_ts - F.make_dt_interval(secs=F.lit(size_s))).alias("window_start"),
        end_ts.alias("window_end"), *keys, *[F.col(m).cast("long").alias(m) for m in names])


def _step_sums(panes: DataFrame, keys: list[str], names: list[str], n: int,
               presence: str) -> DataFrame:
    """Per block and key, the window sums of ``names`` at every end where ``presence`` > 0."""
    bucket = F.floor(F.col("_pane") / n)
    nxt = bucket + 1

    def event(block: Column, pos: Column, sign: int) -> Column:
        return F.struct(block.alias("window_block"), pos.alias("_pos"),
                        *[(F.col(m) * sign).alias(m) for m in names])
    events = panes.select(*keys, F.explode(F.array(
        event(bucket, F.col("_pane") + 1, 1),
        event(nxt, nxt * n + 1, 1),
        event(nxt, F.col("_pane") + n + 1, -1),
    )).alias("_ev")).select("_ev.*", *keys).repartition("window_block", *keys)
    changes = events.groupBy("window_block", *keys, "_pos").agg(*[F.sum(m).alias(m) for m in names])
    order = Window.partitionBy("window_block", *keys).orderBy("_pos")
    running_frame = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = changes.select(
        "window_block", *keys, "_pos",
        *[F.sum(m).over(running_frame).alias(m) for m in names],
        F.coalesce(F.lead("_pos").over(order), (F.col("window_block") + 1) * n + 1).alias("_next"))
    present = steps.where((F.col(presence) > 0) & (F.col("_next") > F.col("_pos")))
    return present.select("window_block", *keys, *names,
                          F.explode(F.sequence(F.col("_pos"), F.col("_next") - 1)).alias("_end"))


# Panes are checked for neighbours within blocks of this many windows.
_LONELY_BLOCK_WINDOWS = 288


def sliding_top_k(df: DataFrame, ts: str, size: str | int, slide: str | int, key: str,
                  k: int = 10, prune_lone: bool = True) -> DataFrame:
    """The ``k`` most frequent values of ``key`` in every sliding window, ties by key ascending.

    Output: ``window_start, window_end, rank, <key>, total`` for every window
    holding at least one row.

    Two exact reductions keep the work near one row per window and present key:

    * A value seen once in a pane, with no other pane of it closer than one
      window length, counts 1 in every window containing that pane, where it
      ranks only among the values counting 1 by text; any such value in the
      window's top ``k`` is also among the ``k`` smallest lone values of its own
      pane, so each pane keeps only those (a top-k limited before its shuffle).
      Neighbours are looked up within blocks of panes, and a pane near a block
      edge is treated as not lone, which only costs work.
    * Counts are built per window block and key as step functions from the
      panes entering and leaving (``_step_counts``), not by copying every pane
      to each of its windows, and keys below a per-block lower bound on the
      ``k``-th count are dropped.

    Every step is partitioned by key or by (block, key), and every ranking is a
    top-k limited before its shuffle, so neither a hot value nor a burst of
    traffic in one time bucket is gathered in a single task.

    ``prune_lone=False`` gives the plain plan (every pane copied to its
    windows), kept as the simple reference.
    """
    size_s, slide_us, n = _window_size(size, slide)
    panes = _pane_sums(df, ts, slide_us, [key], {"total": F.lit(1)})
    if not prune_lone:
        counts = _windows_from_panes(panes, size_s, slide_us, n, [key], ["total"], True)
        ranked = top_k(counts, ["window_block", "window_end"], [F.desc("total"), F.asc(key)], k)
        return ranked.select("window_start", "window_end", F.col("rank").cast("int"), key, "total")
    block_len = n * _LONELY_BLOCK_WINDOWS
    lone_block = F.floor(F.col("_pane") / block_len)
    neighbours = Window.partitionBy(key, lone_block).orderBy("_pane")
    gap_before = F.col("_pane") - F.coalesce(F.lag("_pane").over(neighbours),
                                             lone_block * block_len - 1)
    gap_after = F.coalesce(F.lead("_pane").over(neighbours),
                           (lone_block + 1) * block_len) - F.col("_pane")
    lone = (F.col("total") == 1) & (gap_before >= n) & (gap_after >= n)
    marked = panes.withColumn("_lone", lone)
    # The k smallest lone values of each pane; the limit is applied before the
    # shuffle, so a pane holding a large share of the rows never meets in one task.
    lone_kept = top_k(marked.where("_lone"), ["_pane"], [F.asc(key)], k, "_r")
    kept = (marked.where(~F.col("_lone")).select("_pane", key, "total")
            .unionByName(lone_kept.select("_pane", key, "total")))
    return _ranked_ends(_step_counts(kept, key, n, k), key, size_s, slide_us, k)


def _ranked_ends(counts: DataFrame, key: str, size_s: int, slide_us: int, k: int) -> DataFrame:
    end_ts = F.timestamp_micros(F.col("_end") * F.lit(slide_us))
    counts = counts.select("window_block",
                           (end_ts - F.make_dt_interval(secs=F.lit(size_s))).alias("window_start"),
                           end_ts.alias("window_end"), key, "total")
    ranked = top_k(counts, ["window_block", "window_end"], [F.desc("total"), F.asc(key)], k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), key, "total")


def top_k_of_steps(steps: DataFrame, key: str, size: str | int, slide: str | int, k: int = 10) -> DataFrame:
    """The ``k`` highest counts of every window, as in ``sliding_top_k``, from counts given as steps.

    A step says that ``key`` has ``total`` in all windows whose ends, numbered in slides, are in
    ``first_end`` to ``last_end``. All counts of a window must be there.
    """
    size_s, slide_us, n = _window_size(size, slide)
    block = lambda end: F.floor((F.col(end) - 1) / n)
    present = steps.withColumn("window_block", F.explode(F.sequence(block("first_end"), block("last_end")))).select(
        "window_block", key, "total", F.greatest("first_end", F.col("window_block") * n + 1).alias("_pos"),
        F.least(F.col("last_end") + 1, (F.col("window_block") + 1) * n + 1).alias("_next"))
    return _ranked_ends(_step_ends(present, key, n, k), key, size_s, slide_us, k)


def _step_counts(panes: DataFrame, key: str, n: int, k: int | None = None) -> DataFrame:
    """Window counts per key as step functions, one row per window end where the key is present.

    For window ends in block ``b`` (``b*n+1 .. (b+1)*n``) only panes of buckets
    ``b-1`` and ``b`` matter: a pane ``p`` of bucket ``b`` enters at end ``p+1``;
    one of bucket ``b-1`` is present from the block start (the carry) and leaves
    at end ``p+n+1``. Summing these changes in end order gives the count, which
    is constant up to the next change, so each key costs one row per end where
    it is present instead of one per pane and end.

    With ``k``, keys that cannot reach the top ``k`` anywhere in a block are
    dropped first, exactly: a key present at every end of the block with
    smallest count ``m`` has at least ``m`` at each end, so the ``k``-th largest
    of these minima bounds the ``k``-th count at every end from below, and a key
    whose largest count in the block is below that bound is always outranked.
    Steps are partitioned by block and key, so a burst of traffic in one block
    is spread over many tasks; the bounds are one row per block and are
    broadcast.
    """
    bucket = F.floor(F.col("_pane") / n)
    nxt = bucket + 1
    events = panes.select(key, F.explode(F.array(
        F.struct(bucket.alias("window_block"), (F.col("_pane") + 1).alias("_pos"),
                 F.col("total").alias("_delta")),
        F.struct(nxt.alias("window_block"), (nxt * n + 1).alias("_pos"), F.col("total").alias("_delta")),
        F.struct(nxt.alias("window_block"), (F.col("_pane") + n + 1).alias("_pos"),
                 (-F.col("total")).alias("_delta")),
    )).alias("_ev")).select("_ev.*", key).repartition("window_block", key)
    changes = events.groupBy("window_block", key, "_pos").agg(F.sum("_delta").alias("_delta"))
    order = Window.partitionBy("window_block", key).orderBy("_pos")
    steps = changes.select(
        "window_block", key, "_pos",
        F.sum("_delta").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.coalesce(F.lead("_pos").over(order), (F.col("window_block") + 1) * n + 1).alias("_next"))
    present = steps.where((F.col("total") > 0) & (F.col("_next") > F.col("_pos")))
    return _step_ends(present, key, n, k)


def _step_ends(present: DataFrame, key: str, n: int, k: int | None) -> DataFrame:
    """One row per window end for steps that lie within blocks, without keys that cannot reach the top ``k``."""
    if k is not None:
        per_key = Window.partitionBy("window_block", key)
        covered = F.sum(F.col("_next") - F.col("_pos")).over(per_key) == n
        floor = F.when(covered, F.min("total").over(per_key)).otherwise(F.lit(0))
        first = F.row_number().over(per_key.orderBy("_pos")) == 1
        marked = present.select("*", F.max("total").over(per_key).alias("_max"),
                                F.when(first, floor).alias("_floor"))
        floors = marked.where(F.col("_floor").isNotNull()).select("window_block", "_floor")
        # One row per block of window ends: the size is fixed by the time span, not the data.
        bounds = (top_k(floors, ["window_block"], [F.desc("_floor")], k, "_r")
                  .groupBy("window_block")
                  .agg(F.when(F.count(F.lit(1)) == k, F.min("_floor")).otherwise(0).alias("_bound")))
        present = (marked.join(F.broadcast(bounds), "window_block", "left")
                   .where(F.col("_max") >= F.coalesce(F.col("_bound"), F.lit(0)))
                   .drop("_max", "_floor", "_bound"))
    return present.select("window_block", key, "total",
                          F.explode(F.sequence(F.col("_pos"), F.col("_next") - 1)).alias("_end"))


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int = 10,
          rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k without gaps.

    ``row_number`` under a ``<= k`` filter is planned as a group limit that is also
    applied before the shuffle, so no group is ever gathered whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
