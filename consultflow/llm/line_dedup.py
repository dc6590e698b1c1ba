"""Removal of repeated runs of lines by a suffix array over line sequences.

Every document is a sequence of line ids (blank lines left out). Prefix doubling
sorts the suffixes of all documents at once: a first round ranks single lines,
and each further round ranks runs of twice as many lines by the pair of ranks of
their halves. Suffixes with equal rank form an interval whose members share that
many lines. A suffix that shares its prefix with no other leaves the process, so
only repeated text is carried along.

The rank of a run of any length follows from two overlapping runs whose length
is a power of two. With it, every run that just reaches the minimum number of
words is looked up; all copies but the first are deleted. Longer repeated runs
consist of such runs that overlap, and so disappear as a whole.

All steps are DataFrame operations. Hot lines are counted before they are
shuffled, and no group of copies is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consultflow.operators.graph import dealt_anew
from consultflow.operators.joins import bounded_broadcast


def _identity(key: str, text: str) -> Column:
    """Rows with equal key and text are one document."""
    return F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text"))


def lines_of(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Lines that hold a word: ``doc``, ``pos`` (0, 1, ...), ``at`` (index in the text), ``line``, ``words``."""
    numbered = F.transform(F.split(F.col(text), "\n"), lambda x, i: F.struct(i.alias("at"), x.alias("line")))
    held = F.filter(numbered, lambda x: F.trim(F.translate(x["line"], "\t\x0b\x0c\r", "    ")) != "")
    exploded = docs.select(_identity(key, text).alias("doc"), F.posexplode(held).alias("pos", "x"))
    return exploded.select(
        "doc", "pos", "x.at",
        # Two hashes with different input keep distinct lines apart at any corpus size.
        F.struct(F.xxhash64("x.line").alias("a"), F.xxhash64(F.lit(1), "x.line").alias("b")).alias("line"),
        F.regexp_count("x.line", F.lit(r"\S+")).alias("words"),
    )


def _ranked(runs: DataFrame, by: str) -> DataFrame:
    """Rows of ``runs`` whose ``by`` occurs more than once, with its ``rank`` in sort order.

    Equal values are counted first, so only distinct ones are sorted. The ids grow
    with the partition and the place in it, so they follow the order over the
    whole range; the checkpoint fixes them.
    """
    repeated = runs.groupBy(by).agg(F.count("*").alias("n")).filter("n > 1").select(by)
    parts = runs.sparkSession.sparkContext.defaultParallelism
    ranks = (
        repeated.repartitionByRange(parts, by).sortWithinPartitions(by)
        .select(by, F.monotonically_increasing_id().alias("rank")).checkpoint()
    )
    return runs.join(dealt_anew(ranks), by).drop(by)


def suffix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """Ranks of repeated runs: ``length`` (1, 2, 4, ... up to ``longest``), ``doc``, ``pos``, ``rank``.

    ``lines`` holds repeated lines with their ``rank``.
    """
    current, length = lines.select("doc", "pos", "rank"), 1
    levels = [current.withColumn("length", F.lit(1))]
    while 2 * length <= longest:
        ahead = Window.partitionBy("doc").orderBy("pos").rangeBetween(length, length)
        pairs = current.withColumn("next", F.first("rank").over(ahead)).filter("next IS NOT NULL")
        pairs = pairs.select("doc", "pos", F.struct("rank", "next").alias("pair"))
        current, length = _ranked(pairs, "pair").checkpoint(), 2 * length
        if current.isEmpty():
            break
        levels.append(current.withColumn("length", F.lit(length)))
    ranks = levels[0]
    for level in levels[1:]:
        ranks = ranks.unionByName(level)
    return ranks


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """Runs ``doc``, ``pos``, ``end`` of repeated lines that just reach ``min_words``.

    For every line there is one that starts and one that ends with it. Word
    counts are added up along the document; the other end of a run is the nearest
    line at which the sum has grown by enough.
    """
    along = Window.partitionBy("doc").orderBy("pos")
    summed = lines.select("doc", "pos", "words", F.sum("words").over(along).alias("after"))
    summed = summed.withColumn("before", F.col("after") - F.col("words"))
    none = F.lit(None).cast("int")

    def nearest(edge: str, wanted: Column, order: list[Column]) -> DataFrame:
        marks = summed.select("doc", F.col(edge).alias("at"), F.lit(0).alias("asks"), F.col("pos").alias("mark"), none.alias("pos"))
        asked = summed.select("doc", wanted.alias("at"), F.lit(1).alias("asks"), none.alias("mark"), "pos")
        seen = Window.partitionBy("doc").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        found = marks.unionByName(asked).withColumn("mark", F.last("mark", ignorenulls=True).over(seen))
        return found.filter("asks = 1 AND mark IS NOT NULL")

    forward = nearest("after", F.col("before") + min_words, [F.desc("at"), F.asc("asks"), F.desc("mark")])
    backward = nearest("before", F.col("after") - min_words, [F.asc("at"), F.asc("asks"), F.asc("mark")])
    return forward.select("doc", "pos", F.col("mark").alias("end")).unionByName(
        backward.select("doc", F.col("mark").alias("pos"), F.col("pos").alias("end"))
    ).distinct()


def repeated_lines(docs: DataFrame, min_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to delete: ``doc``, ``at`` (line index in the text)."""
    # Stored once, since lines are counted before they are ranked and texts are costly to split.
    lines = lines_of(docs, key, text).repartition("doc").dropDuplicates(["doc", "pos"]).checkpoint()
    lines = _ranked(lines, "line").checkpoint()
    # Lines hold a word each, so a run that just reaches the minimum has at most that many.
    ranks = suffix_ranks(lines, min_words)
    runs = shortest_runs(lines, min_words).withColumn("lines", F.col("end") - F.col("pos") + 1).filter(F.col("lines") <= min_words)
    power = F.pow(F.lit(2), F.floor(F.log2("lines"))).cast("int")
    named = (
        runs.withColumn("length", power)
        .join(ranks.withColumnRenamed("rank", "left"), ["length", "doc", "pos"])
        .withColumn("half", F.col("end") - F.col("length") + 1)
        .join(ranks.select("length", "doc", F.col("pos").alias("half"), F.col("rank").alias("right")), ["length", "doc", "half"])
        .select("doc", "pos", "lines", F.struct("lines", "left", "right").alias("run")).checkpoint()
    )
    firsts = named.groupBy("run").agg(F.min(F.struct("doc", "pos")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    # A copy that overlaps the first one within its document is part of it.
    later = (F.col("doc") != F.col("first.doc")) | (F.col("pos") >= F.col("first.pos") + F.col("lines"))
    copies = named.join(dealt_anew(firsts), "run").filter(later)
    covered = copies.select("doc", F.explode(F.sequence("pos", F.col("pos") + F.col("lines") - 1)).alias("pos")).distinct()
    return lines.join(covered, ["doc", "pos"]).select("doc", "at")


def without_repeats(docs: DataFrame, min_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of ``text``.

    A run counts if it has at least ``min_words`` words and occurs before, in
    another document (smaller key first, null keys before all) or further up in
    the same one. Every distinct line stays in the corpus at least once. Rows with
    equal key and text count as one document and are cut alike. Null and empty
    texts stay as they are; a text that consists of copies becomes empty. Other
    columns are passed on.
    """
    cuts = (
        repeated_lines(docs, min_words, key, text).groupBy("doc")
        .agg(F.collect_set("at").alias("_cut")).select("doc.id", "doc.text", "_cut").toDF("_id", "_hash", "_cut").checkpoint()
    )
    same = F.col(key).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_hash"))
    kept = F.filter(F.split(F.col(text), "\n"), lambda x, i: ~F.array_contains("_cut", i))
    joined = docs.join(bounded_broadcast(cuts), same, "left")
    return joined.withColumn(text, F.when(F.col("_cut").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))).select(docs.columns)
