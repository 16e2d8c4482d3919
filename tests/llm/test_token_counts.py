"""Token counts equal those of the vocabulary's own library."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from adtide.llm.common import documents
from adtide.llm.token_counts import TokenCounter, count_tokens, document_token_counts
from tests.conftest import data_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD = ["", " ", "  ", "\n", " a", "a ", "a  b", "a \n b", "a\n\nb", "\u00a0x \u00a0 y", "don't we'll I'D",
       "x<|endoftext|>y", "a <|endoftext|> b", "<|endoftext|><|endoftext|>", "aaaaaaaaaaaaaaaaaaaaaaaa", "a" * 5000,
       "漢字仮名交じり文 と 한국어", "é e\u0301 ß ǅ", "1234 ½ ² ٣", "\x1c\x1d \x85 \u2028x", "😀😀 👩‍👩‍👧", "\t\tif x:\r\n\t\t  y",
       "a\x00b", "_ __init__ #*$%", "\u200b \ufeff x", "nbsp\u3000wide"]


def expected(texts):
    library = Tokenizer.from_file(PATH)
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_odd_texts():
    counter = TokenCounter(PATH)
    assert counter.count(ODD) == expected(ODD)
    assert counter.count(ODD) == expected(ODD)  # now from the cache


def test_random_texts():
    rng = random.Random(7)
    signs = "ab eT  \n\t.,'s1٣é漢\u00a0\u2003\x1f\x85<|>!"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(4000)]
    assert TokenCounter(PATH).count(texts) == expected(texts)


def test_documents_match_library(spark):
    rows = documents(spark, data_dir("sf0.001")).select("doc_id", "text").collect()
    want = dict(zip([r.doc_id for r in rows], expected([r.text or "" for r in rows])))
    got = document_token_counts(spark, data_dir("sf0.001")).collect()
    assert {r.doc_id: r.n_tokens for r in got} == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)


def test_nulls_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, None, 6), (None, "a b", 7)], "doc_id long, text string, n_tokens int")
    got = sorted(count_tokens(docs, PATH).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 0, 0), (1, 0, 0), (None, 3, 2)]
    assert count_tokens(docs.limit(0), PATH).count() == 0
