"""Mixing sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.offsets import running_offsets
from riverbed.llm.text import SPACE, SPACES, let, word_count
from riverbed.session import materialise

BLOCK_WORDS = 128
BLOCKS_PER_SHARD = 8192
MAX_REPEATS = 2
ROUNDS = 12


def cyclic_weights(sources: DataFrame, weights: list[int]) -> DataFrame:
    """Give the sources ``weights`` in turn, in code point order with null last."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))


def source_targets(sources: DataFrame, share: float, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share ``share`` times all words among sources by weight, none above its limit.

    ``sources`` has one row per source: ``source``, ``source_size``, ``weight``. A target
    stops at ``max_repeats`` times the source's size and the excess goes to the others by
    weight. Sources fill up in the order of limit to weight, so one pass over them finds
    the level at which the total is met.
    """
    limited = sources.withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
    by_level = Window.orderBy(F.col("_limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    left = (F.sum("source_size").over(everything) * F.lit(float(share))
            - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
    weights = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumn("_level", left / weights)
    fits = F.when(F.col("_level") <= F.col("_limit") / F.col("weight"), F.col("_level"))
    return (levels.withColumn("_level", F.max(fits).over(everything))
            .withColumn("target", F.least("_limit", F.coalesce(
                F.col("_level") * F.col("weight"), F.col("_limit"))))
            .drop("_limit", "_level"))


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Position of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1.

    Each round pairs every index with a partner and swaps the pair or not, by a hash of
    the pair, which permutes a range of any size without a stored table.
    """
    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), size) - x + size, size)
        coin = F.xxhash64(F.greatest(x, partner), key, r).bitwiseAND(F.lit(1))
        return F.when(coin == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap)


def draw_slots(sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Fill the mix: one row per slot with its output shard and the source's block it takes.

    A source gets as many slots as its target needs, and each falls on a shard by a hash,
    so a source's counts over the shards are multinomial while its total is fixed. Slots run
    through a permutation of the source's blocks, and start over once all are taken.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - passes * F.col("source_size")
    planned = (sources.filter("source_size > 0 AND target > 0")
               .withColumn("_blocks", blocks.cast("long"))
               .withColumn("_slots", (passes * blocks + F.least(
                   F.round(rest / block_words), blocks)).cast("long"))
               .filter("_slots > 0"))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("_slots").over(Window.partitionBy(F.lit(1)))
                                         / BLOCKS_PER_SHARD))
    step = 4096
    runs = (planned.withColumn("_shards", shards.cast("long"))
            .select(F.col("source").alias("_from"), "_blocks", "_slots", "_shards",
                    F.xxhash64(F.lit(seed), F.col("source")).alias("_key"),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slots") - 1,
                                         F.lit(step).cast("long"))).alias("_run"))
            .repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_from", "_run"))
    slots = runs.withColumn("slot", F.explode(F.sequence(
        F.col("_run"), F.least(F.col("_run") + step, F.col("_slots")) - 1)))
    return slots.select(
        "_from", "slot", F.floor(F.col("slot") / F.col("_blocks")).alias("repeat"),
        F.pmod(F.xxhash64("_key", "slot"), F.col("_shards")).alias("shard"),
        permuted(F.pmod("slot", "_blocks"), F.col("_blocks"), F.col("_key")).alias("_index"))


def mix(docs: DataFrame, weights: list[int], share: float, id_col: str = "doc_id",
        source_col: str = "source", text_col: str = "text", block_words: int = BLOCK_WORDS,
        seed: int = 17) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix the documents' words so that each source has its weight in the result.

    The words of a source, document after document, are packed into blocks of
    ``block_words``; ``draw_slots`` says which blocks each output shard takes, and a join by
    block index finds the documents behind them. No word is taken more than twice.

    Returns three tables: the mix, one row per slot and document in it (``shard``, ``slot``,
    ``repeat``, 0 when a block is first taken, ``source``, the id, ``copy``, and the span of the
    document taken, ``first_word`` and ``n_words``); the documents with ``source``, ``size`` and
    ``copy``; and the sources with ``source_size``, ``weight`` and ``target``. ``copy`` numbers
    the rows that share an id, from 1; null ids count as one id. A null source is a source of its
    own; documents without words are in no block. The same input and ``seed`` give the same mix.
    """
    same_id = Window.partitionBy(id_col).orderBy("source", "size")
    sized = materialise(docs.select(
        F.col(id_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
        .withColumn("copy", F.row_number().over(same_id)), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialise(source_targets(cyclic_weights(totals, weights), share), "mix-sources")
    packed = running_offsets(sized.filter("size > 0").withColumn("_row", F.struct(id_col, "copy")),
                             "source", "_row", "size", "_start")
    last = F.floor((F.col("_start") + F.col("size") - 1) / block_words)
    pieces = (packed.withColumn("_block", F.explode(F.sequence(
                  F.floor(F.col("_start") / block_words), last)))
              .withColumn("_from_word", F.greatest(F.col("_block") * block_words, "_start"))
              .withColumn("n_words", F.least((F.col("_block") + 1) * block_words,
                                             F.col("_start") + F.col("size")) - F.col("_from_word"))
              .withColumn("first_word", F.col("_from_word") - F.col("_start")))
    slots = materialise(draw_slots(sources, block_words, seed), "mix-slots")  # so that joins know its size
    taken = pieces.join(slots, F.col("source").eqNullSafe(F.col("_from"))
                        & (F.col("_block") == F.col("_index")))
    return (taken.select("shard", "slot", "repeat", "source", id_col, "copy", "first_word", "n_words"),
            sized, sources)


def mixed_texts(docs: DataFrame, taken: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The documents as the mix has them, ``taken`` being the first table of ``mix``.

    A document has a row for each time that it is taken, with the words taken then and the
    spaces after them; its other columns stay. Ids must not repeat in ``docs``.
    """
    spans = taken.groupBy(F.col(id_col).alias("_id"), "repeat").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_spans"),
        F.sum("n_words").alias("_taken"))
    text = F.col(text_col)
    pieces = F.split(F.ltrim(text, F.lit(SPACES)), f"(?<={SPACE})(?!{SPACE})", -1)
    cut = let(pieces, lambda p: F.array_join(F.flatten(F.transform("_spans", lambda s: F.slice(
        p, s["first_word"].cast("int") + 1, s["n_words"].cast("int")))), ""))
    return docs.join(spans, F.col(id_col) == F.col("_id")).withColumn(
        text_col, F.when(F.col("_taken") == word_count(text), text).otherwise(cut)
    ).select(docs.columns)
