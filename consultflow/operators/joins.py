"""Keyed joins on the consultation key.

Every job joins the large submissions table to small per-consultation
dimensions. A dimension is broadcast only after a bounded count proves it
small. Beyond the bound the join moves both sides, and keys that hold a large
part of the submissions are split: their fact rows are dealt over several
salted keys, and only their dimension rows are repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension ever broadcast: at most this many rows and this many bytes
# of row content (measured as JSON text). Overridable per session.
BROADCAST_MAX_ROWS_CONF = "consultflow.broadcast.maxRows"
BROADCAST_MAX_BYTES_CONF = "consultflow.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_ROWS = 200_000
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _setting(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def broadcast_max_rows(df: DataFrame) -> int:
    return _setting(df, BROADCAST_MAX_ROWS_CONF, DEFAULT_BROADCAST_MAX_ROWS)


def fits_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> bool:
    """True if ``df`` holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    One small job reads at most ``max_rows + 1`` rows and measures their
    count and content size, so the check stays cheap even when the
    dimension turns out to be large.
    """
    row_limit = broadcast_max_rows(df) if max_rows is None else max_rows
    byte_limit = _setting(df, BROADCAST_MAX_BYTES_CONF, DEFAULT_BROADCAST_MAX_BYTES) if max_bytes is None else max_bytes
    content = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    probe = df.limit(row_limit + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.length(content)), F.lit(0)).alias("bytes")
    ).first()
    return probe["rows"] <= row_limit and probe["bytes"] <= byte_limit


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Hint ``df`` for broadcast if it is proven small; see ``fits_broadcast``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def hot_keys(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with more rows than an even share of a task: ``_hot0``, ... and ``_chunks``.

    There are fewer of them than tasks, whatever the size of the table.
    """
    tasks = max(fact.sparkSession.sparkContext.defaultParallelism, int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = fact.groupBy(*[F.col(k).alias(f"_hot{i}") for i, k in enumerate(keys)]).agg(F.count("*").alias("_n")).checkpoint()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.filter(F.col("_n") * tasks > total).withColumn(
        "_chunks", F.ceil(F.col("_n") * tasks / F.lit(max(total, 1))).cast("int")
    ).drop("_n")


def join_dimension(fact: DataFrame, dimension: DataFrame, keys: dict[str, str], how: str = "inner") -> DataFrame:
    """Join a fact table to a dimension; ``keys`` maps fact columns to dimension columns.

    Key columns of equal name appear once in the result. Null keys match nothing.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    side = dimension.withColumns({n: F.col(d) for n, d in zip(names, keys.values())}).drop(*[d for f, d in keys.items() if f == d])
    same = [F.col(f) == F.col(n) for f, n in zip(keys, names)]
    if fits_broadcast(dimension):
        return fact.join(F.broadcast(side), same, how).drop(*names)
    hot = F.broadcast(hot_keys(fact, list(keys)))
    chunks = F.coalesce("_chunks", F.lit(1))
    marks = [f"_hot{i}" for i in range(len(keys))]
    # The salt depends on the row alone, so a task that runs again deals its rows alike.
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns]), chunks).cast("int")
    salted = fact.join(hot, [F.col(f) == F.col(m) for f, m in zip(keys, marks)], "left").withColumn("_salt", salt)
    repeated = side.join(hot, [F.col(n) == F.col(m) for n, m in zip(names, marks)], "left").withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), chunks - 1))
    ).drop("_chunks", *marks)
    joined = salted.drop("_chunks", *marks).join(repeated, [*same, F.col("_salt") == F.col("_copy")], how)
    return joined.drop("_salt", "_copy", *names)
