"""Every stage acts on what the last one kept and passes the documents' columns on."""

from __future__ import annotations

from corpus_pipeline import STAGES
from adtide.llm.common import documents
from adtide.llm.decontaminate import benchmark, normalized, without_items
from adtide.llm.mixing import mixed_documents
from adtide.llm.quality import keep_good
from adtide.llm.shingle_join import keep_one_of_each
from adtide.session import written
from tests.conftest import data_dir


def test_stages(spark):
    d = data_dir("sf0.01")
    docs = documents(spark, d)
    columns, kept = docs.columns, [docs.count()]
    for name, stage in STAGES:
        last, docs = docs, written(stage(spark, docs, d), "pipeline-test")
        kept.append(docs.count())
        if name == "benchmark decontamination":
            items = [normalized(r.text) for r in benchmark(spark, d).collect()]
            assert not any(i in normalized(r.text) for r in docs.collect() for i in items)
            assert docs.select("doc_id").distinct().count() == kept[-1]
        if name != "token sequences":
            assert docs.columns == columns
    mixed = last.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()
    assert [r.doc_id for r in docs.orderBy("start").collect()] == [r.doc_id for r in mixed]
    assert kept[0] > kept[1] > kept[2] > kept[3] > 0.7 * kept[0] and kept[5] == kept[4]


def test_odd_and_empty_documents(spark):
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, " ".join(f"w{i}" for i in range(30)), None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for frame in (docs, docs.limit(0)):
        for _, stage in STAGES:
            frame = written(stage(spark, frame, data_dir("sf0.001")), "pipeline-test")
            frame.count()


def test_rows_are_judged_by_themselves(spark):
    # Made-up texts; a bad and a clean row share a null id, and others a repeated id.
    text = lambda name: " ".join(f"{name}{i}" for i in range(40))
    schema = "doc_id long, text string, lang string, source string"
    texts = lambda df: sorted((r.doc_id or 0, r.text) for r in df.collect())
    frame = lambda *rows: spark.createDataFrame([(*r, "en", "a") for r in rows], schema)

    clean = [(None, text("a")), (7, text("b"))]
    assert texts(keep_good(frame(*clean, (None, "short"), (7, "short")))) == texts(frame(*clean))
    items = spark.createDataFrame([(1, text("item"))], "item_id long, text string")
    assert texts(without_items(frame(*clean, (None, text("item")), (7, text("item"))), items)) == texts(frame(*clean))
    copied = frame(*clean, (3, text("c")), (7, text("c")))
    assert texts(keep_one_of_each(copied)) == texts(frame(*clean, (3, text("c"))))
    for doc_id in (None, 7):
        rows = [(doc_id, text(f"m{i}x")) for i in range(10)] + [(doc_id, text("same"))] * 10
        assert mixed_documents(frame(*rows), share=0.5, max_repeats=1).count() == 10
