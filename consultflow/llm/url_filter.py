"""URL filter: rules for hosts and paths, and boosted trees for all other URLs.

A rule like ``example.com/de/`` names a host and the start of a path; it fits the
host and its subdomains, and the longest fitting rule decides. URLs that no rule
covers are judged by gradient-boosted trees on lexical features of the URL alone:
its length and depth, the share of digits, the entropy of its characters, the
number of parameters and hyphens, and how often URLs with the same host ending or
the same first folder were blocked. These rates count all labelled URLs; the trees learn from a
sample of them. URLs that a rule covers are a ready source of labels.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consultflow.operators.joins import join_dimension

# Strength of the overall rate in the rate of a host ending, in URLs.
PRIOR = 20.0
# Labelled URLs are counted in so many groups; a URL that trees learn from gets the rates of the other groups.
FOLDS = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lowered) and path of a URL; both empty if it is null or has no ``://``."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), upper, lower)
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. ``rules`` maps ``host/path`` to its verdict."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def _parts(host: Column, path: Column) -> list[Column]:
    """The parts whose block rates are features: last label of the host, its last two, first folder."""
    folder = F.concat(F.lit("/"), F.regexp_extract(path, "^/([^/]*)/", 1))
    return [F.substring_index(host, ".", -1), F.substring_index(host, ".", -2), folder]


def _with_rates(urls: DataFrame, counts: DataFrame, overall: float, url: str, fold: Column | None = None) -> DataFrame:
    """``urls`` with ``_host``, ``_path`` and the block rates of their parts (``_rates``).

    ``counts`` has ``place``, ``part`` and, for each fold, ``seen`` and ``blocked``.
    The URL's own ``fold`` is left out of its rates, if given.
    """
    host, path = host_and_path(F.col(url))
    rated, rates = urls.withColumns({"_host": host, "_path": path}), []

    def count(folds: str) -> Column:
        total = F.aggregate(folds, F.lit(0).cast("long"), lambda a, n: a + n)
        return total if fold is None else total - F.get(folds, fold)

    for i, part in enumerate(_parts(F.col("_host"), F.col("_path"))):
        side = counts.filter(F.col("place") == i).select(
            F.col("part").alias("_part"), F.col("seen").alias(f"_seen{i}"), F.col("blocked").alias(f"_blocked{i}")
        )
        rated = join_dimension(rated.withColumn("_part", part), side, {"_part": "_part"}, "left").drop("_part")
        rate = (count(f"_blocked{i}") + PRIOR * overall) / (count(f"_seen{i}") + PRIOR)
        rates.append(F.coalesce(rate, F.lit(overall)))
    return rated.withColumn("_rates", F.array(*rates))


def _features(url: str, host: str, path: str, rates: list[float]) -> list[float]:
    counts = Counter(url)
    size = max(1, len(url))
    query = url.partition("?")[2]
    return [
        float(len(url)),
        float(len(host)),
        float(path.count("/")),
        float(host.count(".")),
        sum(map(str.isdigit, url)) / size,
        -sum(n / size * math.log2(n / size) for n in counts.values()),
        float(query.count("&") + 1 if query else 0),
        float(url.count("-")),
        *rates,
    ]


class UrlModel:
    """Trained trees with the counts of all labelled URLs by their parts."""

    def __init__(self, trees, counts: DataFrame | None, overall: float):
        self.trees, self.counts, self.overall = trees, counts, overall

    def with_score(self, urls: DataFrame, url: str = "url", name: str = "score") -> DataFrame:
        """``urls`` with the probability that a URL is to be blocked.

        Without any labelled URL, or with labels of one kind only, it is their overall rate.
        """
        if self.trees is None:
            return urls.withColumn(name, F.lit(self.overall))

        @F.arrow_udf(T.ArrayType(T.DoubleType()))
        def features(url: pa.Array, host: pa.Array, path: pa.Array, rates: pa.Array) -> pa.Array:
            rows = zip(url.to_pylist(), host.to_pylist(), path.to_pylist(), rates.to_pylist())
            return pa.array([_features(u or "", h, p, r) for u, h, p, r in rows], pa.list_(pa.float64()))

        rated = _with_rates(urls, self.counts, self.overall, url)
        scored = self.trees.transform(rated.withColumn("_features", array_to_vector(features(F.col(url), "_host", "_path", "_rates"))))
        return scored.withColumn(name, vector_to_array("_probability")[1]).select(
            *[F.col(f"`{c}`") for c in urls.columns if c != name], name
        )


def fit(labelled: DataFrame, rows: int = 20_000, trees: int = 10, depth: int = 4, url: str = "url") -> UrlModel:
    """Train on the ``labelled`` URLs (``url``, ``blocked`` as a boolean); repeated ones count once.

    The block rates of URL parts count all of them. The trees learn from at most
    ``rows``, those with the smallest URL hashes, so the sample is the same on
    every run. The rates they learn with come from other URLs, since a rate that
    counts a URL, or leaves out just that one, gives its label away.
    """
    usable = labelled.filter(F.col(url).isNotNull() & F.col("blocked").isNotNull())
    usable = usable.select(F.col(url).alias("url"), F.col("blocked").cast("int").alias("y")).distinct().checkpoint()
    fold = (F.crc32("url") % FOLDS).cast("int")
    parts = usable.select("y", fold.alias("fold"), F.posexplode(F.array(*_parts(*host_and_path(F.col("url"))))).alias("place", "part"))

    def by_fold(value: Column) -> Column:
        return F.array(*[F.sum(F.when(F.col("fold") == f, value).otherwise(0)) for f in range(FOLDS)])

    counts = parts.groupBy("place", "part").agg(by_fold(F.lit(1)).alias("seen"), by_fold(F.col("y")).alias("blocked")).checkpoint()
    overall = usable.agg(F.avg("y")).first()[0] or 0.0
    if overall in (0.0, 1.0):
        return UrlModel(None, None, overall)
    sample = usable.orderBy(F.xxhash64("url"), "url", "y").limit(rows)
    drawn = _with_rates(sample, counts, overall, "url", fold).select("url", "y", "_host", "_path", "_rates").collect()
    data = [(float(r.y), _features(r.url, r._host, r._path, r._rates)) for r in sorted(drawn, key=lambda r: (r.url, r.y))]
    frame = labelled.sparkSession.createDataFrame(data, "label double, features array<double>")
    frame = frame.coalesce(1).select("label", array_to_vector("features").alias("_features"))
    booster = GBTClassifier(
        labelCol="label", featuresCol="_features", predictionCol="_prediction", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7
    )
    return UrlModel(booster.fit(frame).setProbabilityCol("_probability").setRawPredictionCol("_raw"), counts, overall)


def judged(pages: DataFrame, rules: dict[str, str], model: UrlModel | None = None, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the trees' ``score``.

    Without a model, one is trained from the URLs that the rules cover. Null and
    empty URLs are judged by the trees like any other; repeated rows get equal
    verdicts. Earlier columns of these names are replaced.
    """
    host, path = host_and_path(F.col(url))
    names = ["host", "path", "rule", "verdict", "score"]
    known = pages.drop(*names).withColumns({"host": host, "path": path})
    known = known.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    if model is None:
        model = fit(known.filter("rule IS NOT NULL").select(url, (by_rule == "block").alias("blocked")), url=url)
    scored = model.with_score(known, url)
    by_score = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(by_rule, by_score))
