"""URL parts and rules equal a plain parser; the model generalises to unseen hosts."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from adtide.llm.urls import RULES, labelled_by_host, page_verdicts, train, with_parts, with_rule
from tests.conftest import data_dir

ODD = [None, "", "example.com/de/", "HTTP://A.Example.NET/EN/", "http://example.net/en/", "https://net", "x://net/",
       "x://a.net?x=/en/", "x://badnet/", "x://example.com/de/x?y#z", "x://y://z", "x://fr.org/fr/a#b?c", "://org/fr/",
       "x://ÄB.org/fr/é", "x://example.com#/de/"]


def plain(url):
    if not url or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(r), r, v) for r, v in RULES for h, p in [r.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_parts_and_rules(spark):
    urls = spark.createDataFrame([(u,) for u in ODD], "url string")
    got = {r.url: (r.host, r.path, r.rule, r.rule_verdict) for r in with_rule(with_parts(urls)).collect()}
    assert got == {u: plain(u) for u in ODD}


def test_pages(spark):
    d = data_dir("sf0.01")
    urls = {r.page_id: r.url for r in spark.read.parquet(d + "/pages.parquet").select("page_id", "url").collect()}
    rows = page_verdicts(spark, d).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule, verdict = plain(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)


def test_model_on_hosts_it_has_not_seen(spark):
    urls = spark.read.parquet(data_dir("sf0.1") + "/pages.parquet").select("url")
    labelled = labelled_by_host(urls)
    unseen = F.pmod(F.xxhash64(F.regexp_extract("url", "://([^/]*)", 1)), F.lit(3)) == 0
    judged = train(labelled.where(~unseen)).judge(with_parts(labelled.where(unseen))).collect()
    right = [(r.model_verdict == "block") == bool(r.label) for r in judged]
    assert any(r.label for r in judged) and sum(right) > 0.95 * len(right)


def test_clashing_column_names(spark):
    rows = spark.createDataFrame([(f"x://{h}.b/c{i}", int(h == "q-q")) for h in ("a", "q-q") for i in range(20)], "url string, label int")
    urls = rows.select("url", *[F.lit(7).alias(c) for c in ("depth", "features", "suffix", "row", "prediction", "label")])
    judged = train(rows).judge(with_parts(urls))
    assert judged.columns == [*urls.columns, "host", "path", "model_verdict"]
    assert all(r.depth == r.features == r.row == 7 and (r.model_verdict == "block") == ("q-q" in r.url) for r in judged.collect())


def test_odd_labels(spark):
    rows = spark.createDataFrame([("x://a.b/c", 1), (None, 0), ("x://a.b/c", 1)], "url string, label int")
    urls = with_parts(spark.createDataFrame([(None,), ("x://q.r",)], "url string"))
    assert {r.model_verdict for r in train(rows).judge(urls).collect()} == {"block"}
    assert {r.model_verdict for r in train(rows.limit(0)).judge(urls).collect()} == {"allow"}
