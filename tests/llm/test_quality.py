"""Quality measures equal a plain count; thresholds follow each group."""

from __future__ import annotations

from collections import Counter

from adtide.llm.common import documents
from adtide.llm.quality import document_quality, judge, keep_good, measure
from tests.conftest import data_dir

ODD = ["", " \n ", "a", "a b c d e a b c d e", "a a a a a a a a", "x\nx\n x\n\n\nx", "é|<b> $%&*# ÉÉ\x0bz\x1cq",
       "one two three four five six one two three four five seven one two", "    a\r\na\r\n"]


def plain(text):
    words = text.encode().split()
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(grams)
    inside = {i + k for i, g in enumerate(grams) if times[g] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.encode().strip()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def counted(texts):
    got = measure([t.encode() for t in texts])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return list(zip(*[got[n].tolist() for n in names]))


def test_counts():
    assert counted(ODD) == [plain(t) for t in ODD]


def test_documents(spark):
    texts = {r.doc_id: r.text or "" for r in documents(spark, data_dir("sf0.01")).select("doc_id", "text").collect()}
    rows = document_quality(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:6] == plain(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_labelled_documents(spark):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(data_dir("sf0.1") + "/labels.parquet").collect()}
    rows = [r for r in document_quality(spark, data_dir("sf0.1")).collect() if r.doc_id in labels]
    good = [r.kept for r in rows if labels[r.doc_id] == 1 and not r.base_failed]
    poor = [r.kept for r in rows if labels[r.doc_id] == 0]
    assert sum(good) > 0.995 * len(good) and sum(poor) < 0.05 * len(poor)


def test_thresholds_follow_the_group(spark):
    plain_text = " ".join(f"word{i}" for i in range(40))
    marked = " ".join(f"|w{i}" for i in range(40))
    rows = [(i, plain_text, "en", "prose", 1) for i in range(30)] + [(99, marked, "en", "prose", 1)]
    rows += [(100 + i, marked, None, "tables", 1) for i in range(30)] + [(200, None, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")
    kept = {r.doc_id for r in judge(docs).where("kept").collect()}
    assert kept == {r[0] for r in rows} - {99, 200}
    assert keep_good(docs).columns == docs.columns and keep_good(docs).count() == 60
    assert judge(docs.limit(0)).count() == 0


def test_small_groups_with_a_style_of_their_own(spark):
    plain_text = " ".join(f"word{i}" for i in range(40))
    marked = " ".join(f"|w{i}" for i in range(40))
    sizes = {f"tables{n}": n for n in (1, 18, 19, 20, 21)}
    rows = [(plain_text, "en", "prose")] * 300 + [(marked, "en", source) for source, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = {r.source: r["count"] for r in judge(docs).where("kept").join(docs.select("doc_id", "source"), "doc_id")
            .groupBy(docs.source).count().collect()}
    assert kept == {"prose": 300, "tables18": 18, "tables19": 19, "tables20": 20, "tables21": 21}


def test_poor_texts_fail_however_common(spark):
    plain_text = " ".join(f"word{i}" for i in range(40))
    marked = " ".join(f"|||w{i}" for i in range(40))
    poor = {"few": 24, "more": 26, "most": 70}
    rows = [(plain_text if i >= n else marked, "en", source) for source, n in poor.items() for i in range(100)]
    rows += [(plain_text, "en", "clean")] * 100 + [(marked, "en", "single"), (marked, "en", "pair"), (plain_text, "en", "pair")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in judge(docs).where("kept").collect()}
    assert kept == {i for i, r in enumerate(rows) if r[0] == plain_text}
