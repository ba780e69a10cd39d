"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from edgeloom.llm.ranked_search import TermList, best_in_block, index_documents, search, terms_of

RANDOM = np.random.default_rng(5)


def expected(items: list[tuple], rows: list[tuple], k: int) -> set[tuple]:
    docs = [(i, Counter(terms_of(t or ""))) for i, t in rows]
    n_docs = sum(1 for _, c in docs if c)
    n_terms = sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    result = set()
    for item in {i for i, _ in items}:
        query = set().union(*(terms_of(t or "") for i, t in items if i == item))
        scored = []
        for i, c in docs:
            m = 50 + 50 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in query
                if t in c
            )
            if score > 0:
                scored.append((-score, i is not None, i))
        result |= {(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k])}
    return result


def test_terms():
    assert terms_of("The École's 2nd\x00try_x a—b") == ["the", "École", "s", "2nd", "try", "x", "a—b"]


@pytest.mark.parametrize("block", [200, 1_000_000])
def test_best_documents_equal_those_of_scoring_all(spark, folder, block):
    # Frequent words are drawn more often, so that lists of every length occur.
    text = lambda n: " ".join(f"t{int(x)}" for x in RANDOM.pareto(0.6, n))
    rows = [(int(i), text(int(RANDOM.integers(1, 60)))) for i in RANDOM.permutation(400)]
    rows += [(900 + k, rows[0][1]) for k in range(20)]  # ties
    rows += [(None, rows[0][1]), (None, None), (950, ""), (951, "?!"), (951, "t0 T0 t1"), (951, "t0 T0 t1")]
    items = [(k, text(12)) for k in range(15)] + [(3, "t1 more"), (50, None), (51, "unknown"), (None, "t0 t2"), (52, rows[0][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, score int")
    queries = spark.createDataFrame([(*r, 1) for r in items], "item_id bigint, text string, doc_id int")
    found = search(queries, index_documents(docs, folder, block), folder, 10).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(items, rows, 10)


def test_no_documents_or_queries(spark, folder):
    none = spark.createDataFrame([], "doc_id bigint, item_id bigint, text string")
    blocks = index_documents(none, folder)
    assert search(none, blocks, folder).count() == 0
    assert search(spark.createDataFrame([(1, "a")], "item_id bigint, text string"), blocks, folder).count() == 0


def test_documents_under_the_least_score_are_left_out():
    lists = []
    for n in (3, 40, 200, 900):
        docs = np.sort(RANDOM.choice(1000, n, replace=False))
        values = RANDOM.integers(1, 100, n)
        lists.append(TermList(docs, values, int(values.max())))
    total = np.zeros(1000, "i8")
    for x in lists:
        total[x.docs] += x.values
    for least in (1, 90, 200, 10_000):
        docs, scores = best_in_block(lists, 1000, least)
        assert docs.tolist() == np.flatnonzero(total >= least).tolist()
        assert scores.tolist() == total[docs].tolist()
