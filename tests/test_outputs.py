"""Files that enrichment runs leave, measured and cleared.  All lines are made up for the test."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from adtide.reports import outputs
from adtide.sinks.files import write_hour_lines
from adtide.sources.logs import read_written_lines
from tests.conftest import data_dir, duck_rows, normalized


def test_files_are_measured_as_written(spark, tmp_root):
    lines = [(f"line {n} é", "20260301", "05") for n in range(500)] + [("", "20260301", "06")]
    write_hour_lines(spark.createDataFrame(lines, "value string, pday string, phour string"), tmp_root, 3, rows_per_file=100)
    got = outputs.output_files(read_written_lines(spark, tmp_root).withColumn("outcome", F.lit("matched"))).collect()
    big, small = sorted(got, key=lambda r: r.phour)
    written = [f.read_bytes() for f in Path(tmp_root).glob("pday=20260301/phour=05/*.txt")]
    assert (big.files, big.lines, big.bytes) == (len(written), 500, sum(map(len, written)))
    assert len(written) > 1 and big.max_file_lines == max(f.count(b"\n") for f in written)
    assert tuple(small) == ("20260301", "06", "matched", 1, 1, 1, 1)


def test_sizes_of_all_hours(spark):
    d = data_dir("sf0.001")
    columns, want = duck_rows(d, outputs.OUTPUT_SIZES_SQL)
    got = outputs.enrich_output_files(spark, d).collect()
    assert normalized([[r[c] for c in columns] for r in got]) == normalized(want)
    assert all(r.files <= 20 and r.max_file_lines * r.files >= r.lines for r in got)


def test_only_rerun_hours_hold_stale_output(spark):
    schema = "value string, pday string, phour string, outcome string, file_name string"
    stored = [("a", "20260301", "05", "matched", "part-0"), ("a", "20260301", "05", "matched", "part-0"),
              ("b", "20260301", "05", "matched", "part-1"), ("c", "20260301", "05", "unmatched", "part-0"),
              ("d", "20260301", "06", "matched", "part-0")]
    now = [("new", "20260301", "05", "unmatched", None), ("x", "20260302", "05", "matched", None)]
    got = outputs.stale_outputs(spark.createDataFrame(stored, schema), spark.createDataFrame(now, schema), ["2026030105"])
    assert [tuple(r) for r in got.collect()] == [("20260301", "05", "matched", 2, 3)]
