"""Interleaving of sources by proportionate-fair (Pfair) scheduling.

The documents of each source are dealt into blocks. A source with share s of a
frame of F slots has to place its j-th block (from 0) between its release at
floor(j * F / s) and its deadline at ceil((j + 1) * F / s). Filling each slot with
the released block whose deadline comes first keeps every source less than one
block away from its target at any point of the order.

Shares are whole numbers that add up to the frame, so the schedule repeats with
every frame and no source ever drifts from its share. It is worked out once, for a
frame of bounded length, and every block of the corpus finds its slot from its
number alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consultflow.operators.joins import bounded_broadcast, join_dimension
from consultflow.operators.numbering import numbered

# Longest frame, in slots, and the part of it that is worked out at once.
FRAME = 100_000
STRETCH = 1000
# Beyond a stretch, a source with less than this part of all shares gets no slots of its own; this bounds the sources of the schedule.
OWN_SLOTS = 100
# Frame of two pools; its square fits a long.
HALVES = 1 << 30
# Name of the pool of small sources; keys of single sources are empty or start with "=".
SMALL = "*"
# Documents of a source that are numbered together, on average; bounds the rows of one task.
NUMBERED_TOGETHER = 2_000


def tempered_shares(docs: DataFrame, power: float = 0.5, source: str = "source") -> DataFrame:
    """Target shares (``pool``, ``share``) that lift small sources over their natural size.

    The share of a source is proportional to its number of documents to ``power``, and
    counted in slots of a frame that is nearly as long as possible. There is a row for
    every source, and one with a null name for documents without a source.
    """
    weights = docs.groupBy(F.col(source).alias("pool")).agg(F.pow(F.count("*"), F.lit(power)).alias("weight")).checkpoint()
    total = weights.agg(F.sum("weight")).first()[0] or 1.0
    # A tenth is left for the many sources that are rounded up to one slot.
    return weights.select("pool", F.greatest(F.round(F.col("weight") * (0.9 * FRAME / total)), F.lit(1)).cast("long").alias("share"))


def frame_schedule(shares: DataFrame) -> DataFrame:
    """Slots of one frame: ``pool``, ``share``, ``turn`` (0 to share - 1), ``slot``, ``frame``.

    ``shares`` has ``pool`` and a positive whole ``share``; the frame is their sum. A
    first fold over the frame only counts the turns that each pool has had when a
    stretch begins; the stretches are then filled independently of one another.
    """
    listed = shares.agg(F.sort_array(F.collect_list(F.struct("pool", "share"))).alias("pools"), F.sum("share").cast("int").alias("frame"))
    listed = listed.filter("frame > 0")
    frame, pools = F.col("frame"), F.col("pools")

    def first_deadline(turns: Column, slot: Column) -> Column:
        """Index of the pool whose next block is released and has the earliest deadline."""
        length = frame.cast("double")
        waiting = F.zip_with(pools, turns, lambda p, turn: F.struct(p["share"].alias("share"), turn.alias("turn")))
        ready = F.transform(waiting, lambda x, i: F.when(
            F.floor(x["turn"] * length / x["share"]) <= slot,
            F.struct(F.ceil((x["turn"] + 1) * length / x["share"]).alias("deadline"), i.alias("i")),
        ))
        return F.array_min(ready)["i"]

    def after(turns: Column, chosen: Column) -> Column:
        return F.transform(turns, lambda turn, i: turn + F.when(i == chosen, 1).otherwise(0))

    def bound(value: Column, use) -> Column:
        """``use(value)`` with the value worked out once."""
        return F.element_at(F.transform(F.array(value), use), 1)

    def count(state: Column, slot: Column) -> Column:
        saved = F.when(slot % STRETCH == 0, F.concat(state["saved"], F.array(state["turns"]))).otherwise(state["saved"])
        return F.struct(bound(first_deadline(state["turns"], slot), lambda c: after(state["turns"], c)).alias("turns"), saved.alias("saved"))

    def fill(state: Column, slot: Column) -> Column:
        return bound(first_deadline(state["turns"], slot), lambda c: F.struct(
            after(state["turns"], c).alias("turns"), F.concat(state["filled"], F.array(c)).alias("filled")
        ))

    none = F.transform(pools, lambda _: F.lit(0))
    start = F.struct(none.alias("turns"), F.array().cast("array<array<int>>").alias("saved"))
    saved = F.aggregate(F.sequence(F.lit(0), frame - 1), start, count, lambda s: s["saved"])
    stretches = listed.select("pools", "frame", F.posexplode(saved).alias("stretch", "turns"))
    begin, end = F.col("stretch") * STRETCH, F.least(F.col("stretch") * STRETCH + STRETCH, frame)
    start = F.struct(F.col("turns").alias("turns"), F.array().cast("array<int>").alias("filled"))
    filled = F.aggregate(F.sequence(begin, end - 1), start, fill, lambda s: s["filled"])
    slots = stretches.select("pools", "frame", begin.alias("begin"), F.posexplode(filled).alias("at", "i")).withColumn("slot", F.col("begin") + F.col("at"))
    turn = F.row_number().over(Window.partitionBy("i").orderBy("slot")) - 1
    return slots.select(F.element_at("pools", F.col("i") + 1).alias("p"), turn.alias("turn"), "slot", "frame").select(
        "p.pool", "p.share", "turn", "slot", "frame"
    )


def _halved(pools: DataFrame) -> DataFrame:
    """``pools`` (``_pool``, ``share``) with ``path``: how to get from a block of a pool to its slot among all of them.

    The pools are numbered by share. The bits of the number, from the last one on,
    name the halves that a pool belongs to. A step of the path holds the slots
    ``own`` that its half has of ``HALVES``, and ``late``, which is 1 for the second half.
    """
    placed = numbered(pools, [], ["share", "_pool"], "_place").checkpoint()
    levels = max(placed.count() - 1, 0).bit_length()
    steps = placed.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(levels - 1)) if levels else F.array().cast("array<int>")))
    steps = steps.withColumn("_late", F.expr("shiftright(_place, _level) % 2")).withColumn("_both", F.expr("shiftright(_place, _level + 1)"))
    first, second = (F.sum(F.when(F.col("_late") == late, F.col("share"))) for late in (0, 1))
    part = F.round(first / (first + second) * HALVES).cast("long")
    # A half without a counterpart has all slots, and needs no step.
    halves = steps.groupBy("_level", "_both").agg(F.greatest(F.lit(1), F.least(part, F.lit(HALVES - 1))).alias("_part"), second.alias("_second"))
    halves = halves.filter("_second IS NOT NULL").drop("_second").checkpoint()
    own = F.when(F.col("_late") == 0, F.col("_part")).otherwise(HALVES - F.col("_part"))
    paths = join_dimension(steps, halves, {"_level": "_level", "_both": "_both"}).groupBy("_pool").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_level").alias("level"), own.alias("own"), F.col("_late").alias("late")))).alias("path")
    )
    return pools.join(paths, "_pool", "left")


def _slot_of_all(block: str, path: str) -> Column:
    """Slot among all small pools of a ``block`` of one of them; the block itself without a ``path``.

    The first half of two has the slots floor(j * F / own), the second the slots
    ceil((j + 1) * F / own) - 1: together every slot once, each at its release or deadline.
    """
    whole = f"at div step.own * {HALVES}L"
    return F.expr(
        f"coalesce(aggregate({path}, {block}, (at, step) -> "
        f"{whole} + ((at % step.own + step.late) * {HALVES}L - step.late) div step.own), {block})"
    )


def _numbered(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with ``_number``, counting the rows of each ``_pool`` from 0 in a shuffled order.

    The rows of a pool are hashed into bins of about equal size, as many as its
    size asks for. Bins are counted first; a row is then numbered within its bin
    only, so that a source with a large part of all rows spreads over many tasks.
    """
    sizes = docs.groupBy("_pool").agg(F.ceil(F.count("*") / NUMBERED_TOGETHER).alias("_bins")).checkpoint()
    sized = join_dimension(docs, sizes, {"_pool": "_pool"})
    dealt = sized.withColumn("_order", F.xxhash64(F.col(key))).withColumn("_bin", F.pmod("_order", "_bins")).drop("_bins")
    counts = dealt.groupBy("_pool", "_bin").agg(F.count("*").alias("n"))
    before = Window.partitionBy("_pool").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pool").alias("_p"), F.col("_bin").alias("_b"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset")
    ).checkpoint()
    within = F.row_number().over(Window.partitionBy("_pool", "_bin").orderBy("_order", key)) - 1
    same = (F.col("_pool") == F.col("_p")) & (F.col("_bin") == F.col("_b"))
    return dealt.withColumn("_within", within).join(bounded_broadcast(offsets), same).withColumn(
        "_number", F.col("_offset") + F.col("_within")
    ).drop("_order", "_bin", "_within", "_p", "_b", "_offset")


def _pools(shares: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every ``_pool`` with its ``_top`` and ``path``, and the ``share`` of every top pool (``pool``) in slots of a frame.

    The small ones go together into one top pool that is large enough itself. Shares
    that add up to a frame of bounded length are slots as they are.
    """
    total = shares.agg(F.sum("share")).first()[0] or 0
    least = 0 if total <= STRETCH else -(-total // OWN_SLOTS)
    small, large = F.sum(F.when(F.col("share") < least, F.col("share"))), F.min(F.when(F.col("share") >= least, F.col("share")))
    found = shares.agg(small.alias("small"), large.alias("large")).first()
    if found["small"] and found["small"] < least:
        least = found["large"] + 1
    tops = shares.withColumn("_top", F.when(F.col("share") < least, F.lit(SMALL)).otherwise(F.col("_pool")))
    slots = F.round(F.sum("share") * min(1.0, FRAME / max(total, 1))).cast("int")
    frame = tops.groupBy(F.col("_top").alias("pool")).agg(slots.alias("share"))
    path = "array<struct<level: int, own: bigint, late: bigint>>"
    if found["small"]:
        halved = _halved(tops.filter(F.col("_top") == SMALL).select("_pool", "share"))
        tops = tops.join(halved.select("_pool", F.col("path").cast(path).alias("path")), "_pool", "left")
    else:
        tops = tops.withColumn("path", F.lit(None).cast(path))
    return tops.select("_pool", "_top", "path").checkpoint(), frame


def mixed(
    docs: DataFrame, shares: DataFrame, block: int = 16, key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """``docs`` with ``mix_slot`` and ``mix_place``: sorted by both, the sources follow their target shares.

    ``shares`` has any number of rows of ``pool`` and a positive whole ``share``.
    Sources it does not name, and null sources, belong to the pool with a null name,
    which gets a share of 1 if it has none of its own. ``block`` documents take a slot.
    Sources with a hundredth of all shares or more stay less than a block away from their
    target at any point, smaller ones less than three. Shares that add up to more than
    ``FRAME`` are rounded to slots of such a frame first.
    Every row is placed exactly once, repeated ones too. When a source runs out,
    its slots stay empty and the others keep their proportions to each other.
    Earlier columns of the two names are replaced.
    """
    def named(name: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))

    shares = shares.select(named("pool").alias("_pool"), F.col("share").cast("long").alias("share")).checkpoint()
    names = shares.select(F.col("_pool").alias("_name"), "_pool")
    pooled = join_dimension(docs.drop("mix_slot", "mix_place").withColumn("_name", named(source)), names, {"_name": "_name"}, "left")
    pooled = pooled.drop("_name").withColumn("_pool", F.coalesce("_pool", F.lit("")))
    if shares.filter("_pool = ''").isEmpty() and not pooled.filter("_pool = ''").isEmpty():
        shares = shares.unionByName(shares.sparkSession.range(1).select(F.lit("").alias("_pool"), F.lit(1).cast("long").alias("share")))
    pools, frame = _pools(shares)
    plan = frame_schedule(frame).checkpoint()
    numbers = _numbered(pooled, key).withColumn("_block", F.floor(F.col("_number") / block))
    blocks = join_dimension(numbers, pools, {"_pool": "_pool"}).withColumn("_block", _slot_of_all("_block", "path"))
    wide = plan.groupBy("pool", "share", "frame").agg(F.array_sort(F.collect_list(F.struct("turn", "slot"))).alias("turns"))
    wide = wide.select(F.col("pool").alias("_p"), F.col("share").alias("_share"), F.col("frame").alias("_frame"), F.col("turns").alias("_turns"))
    # The frame bounds the table that is broadcast.
    placed = blocks.join(F.broadcast(wide), F.col("_top") == F.col("_p"))
    turn = F.element_at("_turns", (F.col("_block") % F.col("_share") + 1).cast("int"))["slot"]
    return placed.withColumn("mix_slot", F.floor(F.col("_block") / F.col("_share")) * F.col("_frame") + turn).withColumn(
        "mix_place", (F.col("_number") % block).cast("int")
    ).select(*[c for c in docs.columns if c not in ("mix_slot", "mix_place")], "mix_slot", "mix_place")


def in_order(placed: DataFrame) -> DataFrame:
    """Rows dealt to partitions by slot and sorted, so that files are read in the mixed order."""
    parts = placed.sparkSession.sparkContext.defaultParallelism
    return placed.repartitionByRange(max(parts, placed.rdd.getNumPartitions()), "mix_slot", "mix_place").sortWithinPartitions(
        "mix_slot", "mix_place"
    )
