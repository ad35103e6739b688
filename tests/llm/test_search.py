"""Ranked search against a plain version that scores every document."""

import math
import random
import re
from collections import Counter

import pytest

from feedmill.llm import lexical_search, queries
from tests.llm.plain import CAPITALS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall((text or "").translate(CAPITALS))


def _plain(docs, items, k):
    counted = [(i, Counter(_terms(t)), len(_terms(t))) for i, t in docs if _terms(t)]
    total, words = len(counted), sum(n for *_, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    for item, text in items:
        scored = []
        for doc, own, n in counted:
            m = 100 - 50 + (50 * n * total) // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                        for t in set(_terms(text)) if t in own)
            scored += [(-score, doc is not None, doc or 0, doc)] if score > 0 else []
        for rank, (score, *_, doc) in enumerate(sorted(scored)[:k]):
            yield item, rank + 1, doc, -score


@pytest.mark.parametrize("segment, query_words", [(4096, 50_000), (7, 6)])
def test_search_finds_what_scoring_everything_finds(spark, tmp_path, monkeypatch, segment, query_words):
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCUMENTS", segment)
    monkeypatch.setattr(lexical_search, "QUERY_WORDS", query_words)
    random.seed(segment)
    # Made-up texts over few words, so that scores are often equal; copies, null and empty texts, a long one.
    words = ["the", "The", "of", "été", "ÉTÉ", "x1", "naïve", "中文", "rare", "b-c", "don't"]
    texts = [" ".join(random.choices(words, range(11, 0, -1), k=random.randint(0, 12))) for _ in range(400)] + ["the rare x1"] * 90 + [None, "", " - ", "of " * 5000]
    docs = [(random.randint(0, 10**6) * 1000 + i, t) for i, t in enumerate(texts)] + [(None, "rare rare of")]
    items = [(1, "The rare, the RARE x1"), (2, "of"), (3, "unknown"), (4, None), (5, ""), (6, "été 中文 don t"), (None, "b c naïve"), (2, "of"), (7, " ".join(words))]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = list(map(tuple, queries.best_documents(spark, str(tmp_path)).collect()))
    assert sorted(found, key=str) == sorted(_plain(docs, dict(items).items(), 50), key=str)


def test_nothing_to_search(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for name, d, i in (("no-docs", docs.limit(0), items), ("no-items", docs, items.limit(0)), ("common", docs, items)):
        d.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        i.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        # A term that every document has weighs 1000 * ln(4 / 3).
        assert queries.best_documents(spark, f"{tmp_path}/{name}").count() == (name == "common")
