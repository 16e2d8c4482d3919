"""Find secrets in every version of every file, scanning each content once.

Each version's text is addressed by its SHA-256.  A ledger keeps, for every
address and rule version, that it was scanned and what was found.  A run
scans only the pairs the ledger lacks, adds them, and joins the findings
back to all versions that hold the content, under whatever path.

Matches are leftmost and non-overlapping for each rule.  Spans count code
points and exclude the end.  Defined results: a null text counts as empty;
an empty text has no findings; repeated rows give repeated results; other
columns pass through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtide.llm.common import documents
from adtide.session import new_run_dir, written


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run is taken whole, so asking for its length here finds the same runs.
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULES = (*BASE_RULES, Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"))
RULES_VERSION = "1"

FINDINGS = "blob string, rules string, kind string, kind_order int, start long, end long"
SCANNED = "blob string, rules string"


def _pieces(rule: Rule, order: int) -> F.Column:
    """For each match of a rule: lengths of the text before it, of itself and of its value."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    gaps = F.split(text, rule.pattern, -1)
    rows = F.transform(F.arrays_zip(matches.alias("m"), values.alias("v"), F.slice(gaps, F.lit(1), F.size(matches)).alias("g")),
                       lambda x, i: F.struct(F.lit(rule.kind).alias("kind"), F.lit(order).alias("kind_order"),
                                             i.alias("i"), F.length(x["g"]).cast("long").alias("gap"),
                                             F.length(x["m"]).cast("long").alias("size"),
                                             (F.length(x["v"]) >= rule.least).alias("counts")))
    return F.when(text.rlike(rule.pattern), rows)


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings ``blob, kind, kind_order, start, end`` in ``blob, text`` rows."""
    empty = F.expr("cast(array() as array<struct<kind:string,kind_order:int,i:int,gap:bigint,size:bigint,counts:boolean>>)")
    found = reduce(F.concat, [F.coalesce(_pieces(r, k), empty) for k, r in enumerate(rules)])
    hits = (blobs.select("blob", found.alias("found")).where(F.size("found") > 0)
            .dropDuplicates(["blob"]).select("blob", F.inline("found")))
    so_far = Window.partitionBy("blob", "kind_order").orderBy("i")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return (hits.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
            .where("counts").select("blob", "kind", "kind_order", "start", "end"))


class Ledger:
    """Two append-only tables below ``folder``: scanned contents and their findings."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        for name, schema in (("scanned", SCANNED), ("findings", FINDINGS)):
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{folder}/{name}")

    def scanned(self) -> DataFrame:
        return self.spark.read.schema(SCANNED).parquet(f"{self.folder}/scanned")

    def findings(self) -> DataFrame:
        return self.spark.read.schema(FINDINGS).parquet(f"{self.folder}/findings")

    def update(self, versions: DataFrame, addresses: DataFrame, rules: tuple[Rule, ...],
               rules_version: str) -> None:
        """Scan the contents of ``version, blob, text`` rows that these rules have not seen.

        Findings are stored before the scanned mark: a run that stops between
        the two is repeated, and readers drop the repeats.
        """
        seen = self.scanned().where(F.col("rules") == rules_version)
        new = written(addresses.groupBy("blob").agg(F.min("version").alias("version"))
                      .join(seen, "blob", "left_anti"), "secret-scan")
        texts = versions.join(new.withColumnRenamed("version", "_v").withColumnRenamed("blob", "_b"),
                              F.col("version").eqNullSafe(F.col("_v")) & (F.col("blob") == F.col("_b")), "left_semi")
        (scan(texts.select("blob", "text"), rules).withColumn("rules", F.lit(rules_version))
         .select("blob", "rules", "kind", "kind_order", "start", "end")
         .write.mode("append").parquet(f"{self.folder}/findings"))
        (new.select("blob", F.lit(rules_version).alias("rules"))
         .write.mode("append").parquet(f"{self.folder}/scanned"))


def scan_versions(versions: DataFrame, ledger: Ledger, rules: tuple[Rule, ...] = RULES,
                  rules_version: str = RULES_VERSION) -> DataFrame:
    """Bring the ledger up to date with ``version, text`` rows and look every row up in it.

    Returns ``version, blob, found``: the findings of the row's content in
    order of start and rule, null where there are none.
    """
    texts = versions.withColumn("text", F.coalesce("text", F.lit("")))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    addresses = written(texts.select("version", "blob"), "secret-addresses")
    ledger.update(texts, addresses, rules, rules_version)
    found = (ledger.findings().where(F.col("rules") == rules_version).distinct().groupBy("blob")
             .agg(F.sort_array(F.collect_list(F.struct("start", "kind_order", "end", "kind"))).alias("found")))
    return addresses.join(found, "blob", "left").select("version", "blob", "found")


def _joined(found: F.Column) -> F.Column:
    return F.array_join(F.transform(found, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def _number(found: str, kind: str) -> F.Column:
    return F.size(F.filter(found, lambda f: f["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per base rule and all spans."""
    versions = documents(spark, tables_dir).select(F.col("doc_id").alias("version"), "text")
    rows = scan_versions(versions, Ledger(spark, new_run_dir(spark, "secret-ledger")))
    found = F.coalesce("found", F.expr("cast(array() as array<struct<start:bigint,kind_order:int,end:bigint,kind:string>>)"))
    rows = rows.withColumn("found", found)
    counts = [_number("found", r.kind).alias(f"n_{r.kind}") for r in BASE_RULES]
    base = F.filter("found", lambda f: f["kind_order"] < len(BASE_RULES))
    return rows.select(F.col("version").alias("doc_id"), *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                       _joined(F.col("found")).alias("spans"))
