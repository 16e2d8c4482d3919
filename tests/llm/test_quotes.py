"""Quoted replies are linked to what they answer. All messages are made up for the test."""

from __future__ import annotations

import random

from adtide.llm.quotes import conversations, parse, passage_hash

SCHEMA = "archive string, message string, sent long, role string, text string, depth string"


def found(spark, rows):
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return {r.message: (r.conversation, r.depth, r.parent, r.text) for r in conversations(frame).collect()}


def test_parse_levels():
    own, passages = parse("Yes.\n\nOn Monday Ann wrote:\n> One  line,\n> two\n>> deep\n> > deeper one\n\n> three\nBye")
    assert own == "Yes.\n\nBye"
    assert [p["level"] for p in passages] == [0, 1, 2, 1, 0]
    assert passages[1]["hash"] == passage_hash("one line two")
    assert parse(None) == parse("\n \n") == ("", [])


def test_replies_in_order(spark):
    rows = [("a", "1", 1, "user", "How do I sort?\nFast."),
            ("a", "2", 2, "helper", "> how do I sort? fast\n\nUse orderBy."),
            ("a", "3", 3, "user", "Thanks!\n> Use orderBy.\n>> How do I sort?\n>> Fast."),
            ("a", "4", 4, "other", "> How do I sort?\n> Fast.\nOr sort()."),
            ("a", "5", 5, "other", "Gone?\n> never written"),
            ("b", "6", 6, "user", "Elsewhere\n> Use orderBy.")]
    assert found(spark, rows) == {
        "1": ("1", 0, None, "How do I sort?\nFast."), "2": ("1", 1, "1", "Use orderBy."),
        "3": ("1", 2, "2", "Thanks!"), "4": ("1", 1, "1", "Or sort()."),
        "5": ("5", 0, None, "Gone?"), "6": ("6", 0, None, "Elsewhere")}


def test_repeated_words_belong_to_their_latest_writer(spark):
    rows = []
    for i in range(0, 400, 4):
        rows += [("a", f"{i}", i, "user", f"Question {i}"), ("a", f"{i + 1}", i + 1, "helper", f"Yes, done.\n> Question {i}"),
                 ("a", f"{i + 2}", i + 2, "user", f"Thanks for {i}\n> Yes, done.")]
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # the common passage then lies in several ranges
    try:
        got = found(spark, rows)
    finally:
        spark.conf.set(setting, before)
    assert all(got[f"{i + 2}"][:3] == (f"{i}", 2, f"{i + 1}") for i in range(0, 400, 4))


def test_signs_alone_are_told_apart(spark):
    rows = [("a", "1", 1, "user", "!!!"), ("a", "2", 2, "user", "???"), ("a", "3", 3, "user", "> !!!\nWhat?")]
    assert found(spark, rows)["3"][:3] == ("1", 1, "1")


def test_replies_equal_a_plain_loop(spark):
    """Random archives: every parent is found by looking through all earlier messages."""
    rng = random.Random(5)
    words = ["yes", "no", "!!!", "???", "maybe so", "Yes."]
    rows = []
    for i in range(300):
        text = "\n\n".join("> " * rng.choice([0, 0, 1, 2]) + rng.choice(words) for _ in range(rng.randint(1, 4)))
        rows.append((rng.choice("ab"), f"{i:03}", i // 2, "user", text))
    passages = {r[1]: [(p["level"], p["hash"]) for p in parse(r[4])[1]] for r in rows}
    expected = {}
    for archive, message, sent, _, _ in rows:
        best = None
        for level, quoted in passages[message]:
            writers = [(r[2], r[1]) for r in rows if r[0] == archive and r[2] < sent and (0, quoted) in passages[r[1]]]
            if level and writers:
                best = max(best or (-99,), (-level, *max(writers)))
        expected[message] = best and best[2]
    assert {m: parent for m, (_, _, parent, _) in found(spark, rows).items()} == expected


def test_long_chain(spark):
    rows = [("a", f"{i:03}", i, "user", f"text {i}\n> text {i - 1}") for i in range(37)]
    got = found(spark, rows)
    assert {(m, c, d) for m, (c, d, _, _) in got.items()} == {(f"{i:03}", "000", i) for i in range(37)}


def test_odd_rows(spark):
    rows = [(None, "1", None, None, None), (None, "1", None, None, None), (None, None, 1, "user", "x"),
            ("a", "2", 5, "user", "same"), ("a", "3", 5, "user", "> same"), ("a", "4", 6, "user", "> same\n> same")]
    assert set(found(spark, rows)) == {"1", "2", "3", "4"}
    assert found(spark, []) == {}
