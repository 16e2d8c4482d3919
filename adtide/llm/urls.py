"""Block or allow pages by their URL: policy rules first, then a learned model.

A rule names a host and the start of a path.  It covers the host with all
its subdomains, and the longest fitting rule decides.  Gradient-boosted
trees judge the other URLs from their wording alone: length, depth, digits,
entropy, parameters, hyphens, and how often labelled URLs with the same host
suffix are blocked.  They learn from labelled URLs, of which at most
``LABELLED_URLS`` are used; every URL is then judged.

Defined results: a null URL or one without ``://`` has an empty host and
path and no rule; without labels of both kinds the model gives every URL the
one label it knows, or allows it; repeated rows give repeated results.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.session import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LABELLED_URLS = 20_000
TREES, DEPTH = 10, 3
# Policy: host with path start, and the verdict for what lies below it.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
# Words that mark a host as unwanted; hosts that carry one label the training URLs.
BLOCKED_HOST_WORDS = ("adult", "bets", "casino", "pills", "spam", "ads")
FEATURES = ["url_length", "host_length", "path_length", "depth", "digit_ratio", "entropy", "parameters",
            "hyphens", "labels", "suffix_blocked"]


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (lower case) and ``path`` to rows with a ``url``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.substr("url", at + 3)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return (urls.withColumn("host", F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")))
            .withColumn("path", F.coalesce(F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0), F.lit(""))))


def with_rule(urls: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Add the longest fitting ``rule`` and its ``rule_verdict`` (null: none fits)."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return urls.withColumn("rule", rule).withColumn("rule_verdict", verdict)


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the lexical features; ``suffixes`` holds ``suffix, suffix_blocked``."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    share = F.transform(F.array_distinct(F.split(url, "")),
                        lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length)
    entropy = F.aggregate(F.filter(share, lambda p: p > 0), F.lit(0.0), lambda s, p: s - p * F.log2(p))
    number = lambda pattern, text: F.regexp_count(text, F.lit(pattern)).cast("double")
    rows = (urls.withColumn("url_length", F.length(url).cast("double"))
            .withColumn("host_length", F.length("host").cast("double"))
            .withColumn("path_length", F.length("path").cast("double"))
            .withColumn("depth", number("/", F.col("path")))
            .withColumn("digit_ratio", number("[0-9]", url) / length)
            .withColumn("entropy", entropy)
            .withColumn("parameters", number("[?&][^=&#]+=", url))
            .withColumn("hyphens", number("-", F.col("host")))
            .withColumn("labels", number("[^.]+", F.col("host")))
            .withColumn("suffix", F.substring_index("host", ".", -2)))
    return rows.join(suffixes, "suffix", "left").na.fill(0.5, ["suffix_blocked"])


class UrlModel:
    """Trees over lexical features, with the suffix statistics they were trained on."""

    def __init__(self, suffixes: DataFrame, trees: PipelineModel | None, only_label: float):
        self.suffixes, self.trees, self.only_label = suffixes, trees, only_label

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``model_verdict`` to rows with ``url, host, path``."""
        if self.trees is None:
            return urls.withColumn("model_verdict", F.lit("block" if self.only_label else "allow"))
        # The caller's columns travel in one of their own, so their names cannot clash with those of features.
        rows = urls.select("url", "host", "path", F.struct("*").alias("row"))
        scored = self.trees.transform(with_features(rows, self.suffixes))
        verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
        return scored.select("row.*", verdict.alias("model_verdict"))


def train(labelled: DataFrame, most: int = LABELLED_URLS) -> UrlModel:
    """Learn from ``url, label`` rows (1: block); ``most`` of them, chosen by hash, are used."""
    rows = labelled.where("url is not null and label is not null").distinct()
    rows = written(with_parts(rows.orderBy(F.xxhash64("url"), "url", "label").limit(most)), "url-labels")
    # One half of a vote each way keeps rare suffixes near the middle.
    suffixes = written(rows.groupBy(F.substring_index("host", ".", -2).alias("suffix"))
                       .agg(((F.sum("label") + 0.5) / (F.count("*") + 1)).alias("suffix_blocked")), "url-suffixes")
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return UrlModel(suffixes, None, low or 0)
    trees = GBTClassifier(labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=5)
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]
    return UrlModel(suffixes, Pipeline(stages=stages).fit(written(with_features(rows, suffixes), "url-features")), low)


def labelled_by_host(urls: DataFrame, words: tuple[str, ...] = BLOCKED_HOST_WORDS) -> DataFrame:
    """Label URLs: 1 where a part of the host is one of ``words``, else 0."""
    marked = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words)))
    return with_parts(urls.select("url")).select("url", marked.cast("int").alias("label"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    model = train(labelled_by_host(pages))
    judged = model.judge(with_rule(with_parts(pages)))
    return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", "model_verdict").alias("verdict"))
