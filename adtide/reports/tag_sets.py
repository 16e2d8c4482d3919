"""Tag names that report rows carry together.

Rows may hold hundreds of names, and every part of a frequent set is frequent
too, so listing all frequent sets can take forever.  Only *closed* sets are
searched: those that no further name can join without losing a row.  Each is
found once, from a smaller closed set and one more name (prefix-preserving
extension), so the work follows the length of the result.

Rows are first reduced to distinct sets of frequent names with their number
of rows.  Each step of the search reads these once and counts all sets in
question; what a task returns is one row per such set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.functions.tags import row_tag_names
from adtide.plans import tables as tb
from adtide.session import new_run_dir

SHARE_PERCENT = 2
SET_SCHEMA = "tag_names string, size int, rows bigint, lift double"


def _held_by(sets: DataFrame, wanted: list[frozenset[int]], width: int) -> dict[int, tuple[int, frozenset[int]]]:
    """For each wanted set: the rows that hold it, and all names that these rows share."""
    questions = np.zeros((len(wanted), width), dtype=bool)
    for k, names in enumerate(wanted):
        questions[k, list(names)] = True
    questions = np.packbits(questions, axis=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, shared = np.zeros(len(questions), dtype=np.int64), np.full(questions.shape, 255, dtype=np.uint8)
        for batch in batches:
            held = np.zeros((batch.num_rows, width), dtype=bool)
            names = batch.column(0)
            held[np.repeat(np.arange(batch.num_rows), np.diff(names.offsets.to_numpy())), names.flatten().to_numpy()] = True
            held, times = np.packbits(held, axis=1), batch.column(1).to_numpy()
            for k, question in enumerate(questions):
                found = ((held & question) == question).all(axis=1)
                if found.any():
                    rows[k] += times[found].sum()
                    shared[k] &= np.bitwise_and.reduce(held[found], axis=0)
        some = np.flatnonzero(rows)
        bits = np.unpackbits(shared[some], axis=1, count=width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), pa.array(rows[some]), pa.array([np.flatnonzero(b).astype(np.int32) for b in bits],
                                                                        pa.list_(pa.int32()))], names=["k", "n", "shared"])

    parts = sets.mapInArrow(count, "k int, n long, shared array<int>")
    number = parts.groupBy("k").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("tasks"))
    common = (parts.select("k", F.explode("shared").alias("name")).groupBy("k", "name").agg(F.count(F.lit(1)).alias("tasks"))
              .groupBy("k", "tasks").agg(F.collect_list("name").alias("shared")))
    return {r.k: (r.n, frozenset(r.shared)) for r in number.join(common, ["k", "tasks"]).collect()}


def frequent_sets(report: DataFrame, percent: int = SHARE_PERCENT, tags: str = "pytags") -> DataFrame:
    """Closed sets of two or more tag names that at least ``percent`` % of the rows hold.

    ``lift`` compares their rows with what the names' own shares would give
    if they were independent.  The sets found are kept on the driver, as is
    the list of frequent names (at most ``100 / percent`` times the names of
    an average row).
    """
    spark, total = report.sparkSession, report.count()
    names = report.select(F.explode(row_tag_names(tags)).alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    known = {r.name: r.n for r in names.where(F.col("n") * 100 >= F.lit(total * percent)).collect()}
    order = sorted(known, key=lambda name: (known[name], name))
    if not order:
        return spark.createDataFrame([], SET_SCHEMA)
    place = spark.createDataFrame([({name: k for k, name in enumerate(order)},)], "place map<string, int>")
    root = new_run_dir(spark, "tag_sets")
    numbers = F.array_sort(F.filter(F.transform(row_tag_names(tags), lambda n: F.col("place")[n]), lambda k: k.isNotNull()))
    # One row with the frequent names, which are few.
    (report.crossJoin(F.broadcast(place)).select(numbers.alias("names")).where(F.size("names") > 0)
     .groupBy("names").agg(F.count(F.lit(1)).alias("times")).write.parquet(root))
    sets = spark.read.parquet(root)

    found: dict[frozenset[int], int] = {}
    open_: list[tuple[frozenset[int], int]] = [(frozenset(), -1)]
    while open_:
        asked = [(base | {k}, base, k) for base, last in open_ for k in range(last + 1, len(order)) if k not in base]
        held = _held_by(sets, [a[0] for a in asked], len(order)) if asked else {}
        open_ = []
        for place_, (rows, closed) in held.items():
            _, base, k = asked[place_]
            # The same closed set also comes from other names; it counts where no smaller name was added.
            if rows * 100 >= total * percent and not any(name < k for name in closed - base):
                found[closed] = rows
                open_.append((closed, k))

    def row(names: frozenset[int], rows: int) -> tuple:
        chance = float(np.prod([known[order[k]] / total for k in names]))
        return ",".join(sorted(order[k] for k in names)), len(names), rows, rows / total / chance

    return spark.createDataFrame([row(s, n) for s, n in found.items() if len(s) > 1], SET_SCHEMA)


def frequent_tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of tag names that at least 2% of all report rows carry together."""
    return frequent_sets(tb.report_base(spark, tables_dir))
