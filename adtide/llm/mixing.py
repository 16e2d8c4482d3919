"""Mix document sources to target weights by weighted fair queueing.

Every source's documents are shuffled by a hash and queued, up to
``max_repeats`` times over.  A queued document's virtual finish time is the
number of words queued up to its end divided by its source's weight; taking
documents in the order of that time serves all sources in proportion to
their weights, and a source that runs out leaves its share to the others.
The mix ends where the total budget is spent.  That point is found from the
source totals alone (:func:`source_targets`), so only documents inside the
budget are sorted.

Defined results: a null text has size 0; null is a source of its own and
comes last; repeated rows queue one after the other, each taken as often as its
own place in the queue says; an empty table gives an empty mix.  The same input
always gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtide.llm.common import documents, row_key, word_count
from adtide.session import written

# Documents of one source whose running total is computed together.
DOCS_PER_BUCKET = 1_000
CYCLE = (5.0, 2.0, 1.0)


def cycling_weights(sources: DataFrame, weights: Sequence[float] = CYCLE) -> DataFrame:
    """Add ``weight`` to one row per ``source``: the given weights in turn, by source name."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", values[F.pmod(rank - 1, F.lit(len(weights)))])


def source_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` and ``level`` to ``source, source_size, weight``.

    The budget, ``share`` of all sizes, is dealt by weight; no target exceeds
    ``max_repeats`` times its source's size, and the excess is dealt again.
    ``level`` is the virtual time at which the budget is spent: each target is
    the smaller of its cap and ``weight * level``.
    """
    cap = F.col("source_size") * max_repeats
    order = Window.orderBy("_full_at", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = (sources.withColumn("_full_at", cap / F.col("weight"))
            .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("_left", F.col("_budget") - F.coalesce(F.sum(cap).over(before), F.lit(0)))
            .withColumn("_level", F.col("_left") / F.sum("weight").over(rest)))
    # Sources fill up in this order; the first that does not gives the level, and
    # the values computed for those after it are lower.
    level = F.coalesce(F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everything),
                       F.max("_full_at").over(everything))
    return (rows.withColumn("level", level)
            .withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.col("level")))
            .select(*sources.columns, "target", "level"))


def queue(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``queued``: words of the row's source up to and including it, in shuffled order.

    A source is cut into buckets of the hash range; totals inside a bucket and
    totals over buckets add up, so no task ever holds a whole source.
    """
    buckets = F.lit(max(1, docs.count() // DOCS_PER_BUCKET)).cast("long")
    key = F.xxhash64(F.lit(seed), "doc_id")
    rows = (docs.withColumn("_key", F.shiftrightunsigned(key, 1))
            .withColumn("_bucket", F.floor(F.col("_key") / F.lit(2.0 ** 63) * buckets))
            .withColumn("_source", F.struct(F.col("source").isNull().alias("none"),
                                            F.coalesce("source", F.lit("")).alias("name"))))
    inside = (Window.partitionBy("_source", "_bucket").orderBy("_key", *docs.columns)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy("_source").orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    totals = (rows.groupBy("_source", "_bucket").agg(F.sum("size").alias("_total"))
              .select("_source", "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    return (rows.withColumn("_inside", F.sum("size").over(inside)).join(totals, ["_source", "_bucket"])
            .withColumn("queued", F.col("_before") + F.col("_inside"))
            .drop("_source", "_bucket", "_key", "_inside", "_before"))


def mix(docs: DataFrame, weights: Sequence[float] = CYCLE, share: float = 1.5, max_repeats: int = 2,
        seed: int = 17) -> DataFrame:
    """Queue ``doc_id, source, size`` rows and say how often the mix takes each.

    Returns one row per input row with ``source_size, target, times`` and
    ``finish_times`` (virtual finish time of each repeat taken).
    """
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(cycling_weights(totals, weights), share, max_repeats), "mix-targets")
    repeats = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    finish = F.transform(repeats, lambda k: (F.col("queued") + k * F.col("source_size")) / F.col("weight"))
    renamed = targets.withColumnRenamed("source", "_of")
    return (queue(docs, seed).join(renamed, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
            .withColumn("finish_times", F.filter(finish, lambda t: t <= F.col("level") * (1 + 1e-12)))
            .withColumn("times", F.size("finish_times"))
            .drop("queued", "weight", "level"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """Rows of ``docs`` in mixing order, a row for each time the mix takes it."""
    keyed = docs.withColumn("_row", row_key(docs))
    sized = written(keyed.select("doc_id", "source", word_count("text").alias("size"), "_row"), "mix-sizes")
    # Rows with one key are the same in every column, so one of them stands for all places they take.
    taken = mix(sized, **options).groupBy("_row").agg(F.flatten(F.collect_list("finish_times")).alias("_finish"))
    return (keyed.dropDuplicates(["_row"]).join(taken, "_row")
            .withColumn("_at", F.explode("_finish")).orderBy("_at", "doc_id", "_row").select(*docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's target."""
    docs = documents(spark, tables_dir)
    sized = written(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target",
                             (F.col("size") * F.col("times")).alias("taken"))
