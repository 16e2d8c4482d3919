"""Lines that were sent once are not sent again.  The lines are made up for the test."""

from __future__ import annotations

import pytest

from adtide.plans import republish as rp
from adtide.plans.publish import read_outbox


def lines(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def box(spark, folder):
    return sorted(r.value for r in read_outbox(spark, folder).collect())


def test_only_further_copies_are_sent_and_a_repeat_sends_nothing(spark, tmp_root):
    record, outbox = tmp_root + "/record", tmp_root + "/outbox"
    rp.record_sent(lines(spark, "a", "a", "b", "gone"), record, "earlier")
    now = lines(spark, "a", "a", "a", "b", "c", "c", "", "A")
    rp.publish_unsent(now, record, outbox=outbox)
    assert box(spark, outbox) == ["", "A", "a", "c", "c"]
    rp.publish_unsent(now, record, outbox=outbox)
    assert box(spark, outbox) == ["", "A", "a", "c", "c"]
    rp.publish_unsent(now.union(lines(spark, "c")), record, outbox=outbox)
    assert box(spark, outbox) == ["", "A", "a", "c", "c", "c"]


def test_a_batch_that_was_not_recorded_is_sent_by_the_next_run(spark, tmp_root, monkeypatch):
    record, outbox = tmp_root + "/record", tmp_root + "/outbox"

    def down(*_):
        raise ConnectionError("no broker")

    with monkeypatch.context() as m:
        m.setattr(rp, "deliver", down)
        with pytest.raises(ConnectionError):
            rp.publish_unsent(lines(spark, "a", "b"), record, outbox=outbox)
    rp.publish_unsent(lines(spark, "b", "c"), record, outbox=outbox)
    assert box(spark, outbox) == ["a", "b", "c"]


def test_many_copies_of_one_line(spark):
    many = spark.range(25_003).selectExpr("'x' AS value")
    sent = lines(spark, "x", "x").groupBy(rp.line_digest().alias("digest")).count().withColumnRenamed("count", "times")
    assert rp.unsent_lines(many, sent).count() == 25_001
