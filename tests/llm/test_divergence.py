"""The audit against plain counting in whole numbers.  The rows are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from adtide.llm.common import documents
from adtide.llm.divergence import shares, source_divergence
from tests.conftest import data_dir

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, top=200):
    held, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([x or "" for x in r] for r in rows):
        terms = TERM.findall(text.translate(LOWER))
        held[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= 3]
        groups = {s: c for (x, s), c in held.items() if x == lang}
        whole = sum(groups.values(), Counter())

        def share(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 1) // total for t in kept}

        p, q = {s: share(c) for s, c in groups.items()}, share(whole)
        apart = lambda a, b: (a - b) * (a - b) // b
        for s in groups:
            pairs = [(o, sum(apart(p[s][t], p[o][t]) for t in kept)) for o in groups if o != s]
            terms = [(t, apart(p[s][t], q[t])) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, k) for k, (item, value) in enumerate(found[:most], 1)]
    return sorted(out)


def got(df):
    return sorted(tuple(r) for r in df.collect())


def test_documents(spark):
    docs = documents(spark, data_dir("sf0.001"))
    want = brute_force([(r.lang, r.source, r.text) for r in docs.collect()])
    assert got(source_divergence(docs)) == want and {w[2] for w in want} == {"pair", "term"}


@pytest.mark.parametrize("bits", [64, 3])
def test_terms_that_share_a_digest_are_counted_apart(spark, bits):
    rng = random.Random(2)
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", None]),
             " ".join(f"{rng.choice('abXYé')}{rng.choice('abcdö')}" for _ in range(rng.randrange(20)))) for _ in range(60)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(5)
    assert got(source_divergence(docs, digest_bits=bits)) == brute_force(rows)


def test_many_ties_are_cut_by_spelling(spark):
    words = ["".join(rng) for rng in (f"{a}{b}" for a in "zyxwvutsrq" for b in "jihgfedcba")]
    rows = [("en", "a", " ".join(words))] * 3 + [("en", "b", "other words here")] * 3
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4)
    assert got(source_divergence(docs, top=7)) == brute_force(rows, top=7)


def test_odd_rows(spark):
    rows = [("en", "a", None, 1), ("en", "b", "", 2), ("en", "b", "12 -- _", 3), (None, None, "A\x7fa É\x00é", 4), ("fr", "a", "un", 5)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, digest int")
    assert got(source_divergence(docs)) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert got(source_divergence(docs.limit(0))) == []


def test_shares_of_huge_counts_are_exact():
    counts, total = np.array([0, 7, 10 ** 15]), np.array([3 * 10 ** 15])
    assert shares(counts, total).tolist() == [1 + 10 ** 9 * (c + 1) // (3 * 10 ** 15) for c in counts.tolist()]
