"""Streaming jobs split their input over several micro-batches and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from adtide.plans import enrich as E
from adtide.plans import tables as tb
from adtide.sources.logs import LOG_SCHEMA
from adtide.streaming.enrich import EnrichState, match_rates, run_streaming_enrich
from adtide.streaming.publish import run_streaming_publish
from adtide.streaming.rollup import REPORT_SCHEMA, current_rollup, run_streaming_rollup
from tests.conftest import data_dir


def _split(df, folder: str, name: str, parts: int, key: str) -> None:
    """Write ``df`` as ``parts`` files named ``<name>.parquet`` in sub-folders."""
    bucketed = df.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(parts)))
    for i in range(parts):
        (bucketed.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.parquet(f"{folder}/in{i}"))


def _stream(spark, folder: str, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_streaming_enrich_over_batches_equals_batch(spark, tmp_root):
    d = data_dir("sf0.001")
    ev, im = tb.event_log(spark, d), tb.impression_log(spark, d)
    # Bids arrive before, with and after the events they belong to.
    _split(ev, tmp_root + "/ev", "event_log", 3, "value")
    _split(im, tmp_root + "/im", "impression_log", 4, "value")
    state = run_streaming_enrich(spark, _stream(spark, tmp_root + "/ev", LOG_SCHEMA),
                                 _stream(spark, tmp_root + "/im", LOG_SCHEMA),
                                 tmp_root + "/state", lateness_hours=1)
    got = state.outputs().select("outcome", "value", "pday", "phour")
    from adtide.sources.logs import take_files, EVENT_FILES
    first, last = take_files(ev, EVENT_FILES).select(
        F.min(F.concat("pday", "phour")), F.max(F.concat("pday", "phour"))).first()
    out = E.enrich(take_files(ev, EVENT_FILES).where(F.concat("pday", "phour").between(first, last)),
                   im)
    want = out.combined().where(F.col("outcome").isin("matched", "unmatched"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rates = match_rates(state)
    from adtide.reports.matching import match_rate_by_hour
    batch = match_rate_by_hour(spark, d).drop("matched_rows")
    assert rates.exceptAll(batch).count() == 0 and batch.exceptAll(rates).count() == 0


def test_batch_stopped_between_state_and_output_is_repeated(spark, tmp_root):
    d = data_dir("sf0.001")
    halves = [[log.where(F.pmod(F.xxhash64("value"), F.lit(2)) == i) for log in
               (tb.event_log(spark, d), tb.impression_log(spark, d))] for i in (0, 1)]
    whole, stopped = EnrichState(spark, tmp_root + "/whole"), EnrichState(spark, tmp_root + "/stopped")
    for batch, lines in enumerate(halves):
        whole.process(*lines, batch)
        stopped.store(*lines, batch)  # the run ends here and starts the batch again
        stopped.process(*lines, batch)
    whole.flush(1)
    stopped.flush(1)
    got, want = stopped.outputs(), whole.outputs()
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_several_tasks_write_one_batch_of_pairs(spark, tmp_root):
    state = EnrichState(spark, tmp_root)
    pairs = spark.range(1000).repartition(4).select(
        F.lit("matched").alias("outcome"), F.col("id").cast("string").alias("value"), F.lit("20260301").alias("pday"),
        F.lit("01").alias("phour"), F.lit(0).alias("batch"))
    state._write(pairs, "out", ("batch",))
    assert len(spark.read.parquet(tmp_root + "/out").inputFiles()) == 4 and state.outputs().count() == 1000


def test_streaming_rollup_restart_does_not_double_count(spark, tmp_root):
    d = data_dir("sf0.001")
    report = tb.report_base(spark, d)
    _split(report, tmp_root + "/in", "report_base", 3, "pytags")
    root = tmp_root + "/rollup"
    first = (spark.readStream.schema(REPORT_SCHEMA).option("maxFilesPerTrigger", 1)
             .option("recursiveFileLookup", "true").parquet(tmp_root + "/in"))
    run_streaming_rollup(spark, first, root)
    # A second start over the same input resumes from the checkpoint: no new rows.
    run_streaming_rollup(spark, first, root)
    from adtide.plans.rollup import rollup_range_of
    want = rollup_range_of(report, "20000101", "29991231")
    got = current_rollup(spark, root)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streaming_publish_counts_each_line_once(spark, tmp_root):
    d = data_dir("sf0.001")
    lines = tb.event_log(spark, d)
    _split(lines, tmp_root + "/in", "event_log", 2, "value")
    stream = _stream(spark, tmp_root + "/in", LOG_SCHEMA)
    for _ in range(2):
        run_streaming_publish(stream, tmp_root + "/ck", outbox=tmp_root + "/outbox")
    got = spark.read.parquet(tmp_root + "/outbox").select("topic", "value")
    want = lines.select(F.lit("vcvr").alias("topic"), "value")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_text_log_stream_takes_only_matching_files(spark, tmp_root):
    from adtide.streaming.sources import run_available, stream_text_log
    rows = [("a\x01b", "20260301", "01"), ("c", "20260301", "02")]
    df = spark.createDataFrame(rows, "value string, pday string, phour string")
    df.write.partitionBy("pday", "phour").text(tmp_root + "/logs")
    # A file that the pattern must skip.
    df.limit(1).write.partitionBy("pday", "phour").json(tmp_root + "/logs_extra")
    stream = stream_text_log(spark, tmp_root + "/logs", pattern="part-*.txt", codecs=None)
    query = (stream.writeStream.format("memory").queryName("text_stream_test")
             .trigger(availableNow=True).option("checkpointLocation", tmp_root + "/ck").start())
    run_available(query)
    got = spark.sql("SELECT value, pday, phour, file_name FROM text_stream_test").collect()
    assert sorted((r.value, r.pday, r.phour) for r in got) == sorted(rows)
    assert all(r.file_name.startswith("part-") for r in got)


def test_tables_stored_as_files_and_as_folders(spark, tmp_root):
    from adtide.streaming.publish import streaming_publish_events
    tb.event_log(spark, data_dir("sf0.001")).repartition(3).write.parquet(tmp_root + "/event_log.parquet")
    folder = streaming_publish_events(spark, tmp_root)
    single = streaming_publish_events(spark, data_dir("sf0.001"))
    assert folder.count() > 0
    assert folder.exceptAll(single).count() == 0 and single.exceptAll(folder).count() == 0
