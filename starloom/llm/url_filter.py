"""Allow and block verdicts for URLs, from host rules and a learned model.

Rules decide the URLs they fit. The others are judged by gradient-boosted
trees on lexical features, trained on labelled URLs. The fitted trees become
one column expression, so scoring is part of the query.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs that train the trees at most, the first by hash. Statistics
#: of suffixes come from all labelled URLs.
TRAINING_ROWS = 20_000
TREES, DEPTH = 10, 3

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "hyphens", "suffix_rate"]


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, under a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host and path. The host follows the first ``://`` and has A-Z in
    lower case; a URL that is NULL or has no ``://`` has neither."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract("url", parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract("url", parts, 2), F.lit(""))})


def with_rule(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add rule, the name of the longest that fits, and rule_verdict."""
    longest = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    pick = lambda value: F.coalesce(*[F.when(rule.fits(), F.lit(value(rule))) for rule in longest], F.lit(None).cast("string"))
    return pages.withColumns({"rule": pick(lambda rule: rule.name), "rule_verdict": pick(lambda rule: rule.verdict)})


def _with_features(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url"), F.lit(""))
    length = F.length(url)
    counts = F.transform(F.array_distinct(F.split(url, "")), lambda c: length - F.length(F.replace(url, c, F.lit(""))))
    mass = F.aggregate(counts, F.lit(0.0), lambda total, n: total + F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0))
    return pages.withColumns(
        {
            "length": length.cast("double"),
            "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
            "digit_ratio": F.when(length > 0, F.regexp_count(url, F.lit("[0-9]")) / length).otherwise(0.0),
            "entropy": F.when(length > 0, F.log2(F.greatest(length, F.lit(1)).cast("double")) - mass / length).otherwise(0.0),
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
            "host_labels": F.regexp_count("host", F.lit("[^.]+")).cast("double"),
            "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
            "suffix": F.regexp_extract("host", r"([^.]*)$", 1),
        }
    )


def _trees(model) -> Column:
    """The fitted trees' weighted sum as an expression over the features."""
    total = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        lines = iter(line.strip() for line in tree.toDebugString.splitlines()[1:] if line.strip())
        total = total + _branch(lines) * F.lit(weight)
    return total


def _branch(lines) -> Column:
    line = next(lines)
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    number, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _branch(lines)
    next(lines)  # the matching "Else"
    return F.when(F.col(FEATURES[int(number)]) <= float(threshold), below).otherwise(_branch(lines))


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """Add host, path, rule, verdict (``allow`` or ``block``) and score, the
    trees' leaning towards a block, to pages (url and any columns). Columns of
    these names are replaced.

    The trees learn from ``labelled`` (url, verdict), or else from the URLs of
    pages that a rule decides. Without URLs of both verdicts there is nothing
    to learn, and what no rule decides is allowed. NULL and empty URLs are
    judged like any other.
    """
    names = [c for c in pages.columns if c not in {"host", "path", "rule", "verdict", "score"}]
    urls = with_rule(with_host_and_path(pages.select(F.struct(*names).alias("_page"), F.col("url").cast("string").alias("url"))), rules)
    if labelled is None:
        known = urls.where(F.col("rule_verdict").isNotNull()).select("url", "host", "path", F.col("rule_verdict").alias("verdict"))
    else:
        known = with_host_and_path(labelled.select(F.col("url").cast("string").alias("url"), "verdict"))
    known = _with_features(known).withColumn("label", (F.col("verdict") == "block").cast("double"))
    # Smoothed, so that rare suffixes stay near the middle.
    rates = known.groupBy("suffix").agg(((F.sum("label") + 1) / (F.count("label") + 2)).alias("suffix_rate"))
    rated = lambda rows: rows.join(rates, "suffix", "left").fillna(0.5, ["suffix_rate"])
    sample = known.orderBy(F.xxhash64("url"), "url").limit(TRAINING_ROWS)
    training = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rated(sample)).select("features", "label").checkpoint()
    classes = training.agg(F.count_distinct("label")).first()[0]
    scored = rated(_with_features(urls))
    if classes == 2:
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(training)
        scored = scored.withColumn("score", _trees(model))
    else:
        scored = scored.withColumn("score", F.lit(0.0))
    learned = F.when(F.col("score") > 0, "block").otherwise("allow")
    return scored.select("_page.*", "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict"), "score")
