"""Bounded samples of labelled texts for the classifiers, and the held-out split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consultflow.operators.joins import bounded_broadcast

FOLDS = 5
# Values that the draw of a key can take.
DRAWS = 1 << 40


def held_out(key: Column) -> Column:
    """True for the fifth of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, rows: int, max_chars: int, key: str = "doc_id", text: str = "text", even: bool = False
) -> list[tuple[str, object]]:
    """At most ``rows`` whole texts with their label, the same ones on every run.

    ``labels`` has the columns ``key`` and ``label``. Held-out documents, null
    labels, null texts and texts above ``max_chars`` are never drawn, so the
    sample is at most ``rows * max_chars`` characters. Labels are drawn first and
    alone; only the texts of the drawn keys are then read. An ``even`` sample has
    equally many of each label, as far as there are, so that rare ones are in it.
    """
    usable = labels.filter(F.col("label").isNotNull() & F.col(key).isNotNull() & ~held_out(F.col(key)))
    draw = F.pmod(F.xxhash64(key), F.lit(DRAWS))
    order = [draw, F.col(key), F.col("label")]
    if even:
        # The number of rows with a label tells below which draw about twice as many lie as are wanted. Only those are ranked.
        counts = usable.groupBy("label").agg((2.0 * rows / F.count("*") * DRAWS).alias("_below"))
        few = usable.join(bounded_broadcast(counts), "label").filter(draw < F.col("_below"))
        turn = F.row_number().over(Window.partitionBy("label").orderBy(*order))
        usable, order = few.select(key, "label", turn.alias("_turn")), [F.col("_turn"), *order]
    drawn = usable.orderBy(*order).limit(rows).select(key, "label")
    # The limit bounds the broadcast side to ``rows`` keys with a label.
    found = docs.select(key, text).filter(F.length(text) <= max_chars).join(F.broadcast(drawn), key)
    chosen = found.select(key, text, "label").orderBy(key, "label").limit(rows).collect()
    return [(row[text], row["label"]) for row in chosen]
