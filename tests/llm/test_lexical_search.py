import math
import re
from collections import Counter

import numpy as np

from sheetfold.llm.lexical_search import EXACT, MAX_IMPACT, query_tiles, search
from tests.llm.frames import documents, made_up_rows, odd_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in TERM.findall(text or ""))


def ranked(rows, queries, top):
    """The ranking, document by document, in whole numbers."""
    found = [(i, terms(t)) for i, t, _ in rows]
    n_docs, n_terms = sum(1 for _, t in found if t), sum(t.total() for _, t in found)
    in_docs = Counter(term for _, t in found for term in t)
    result = []
    for item_id, text in queries:
        scores = []
        for doc_id, t in found:
            length = 75 + 25 * t.total() * n_docs // n_terms
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * in_docs[w] + 1)))
                        * (10**9 * t[w] // (1000 * t[w] + 12 * length)) for w, n in terms(text).items() if w in t)
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        result += [(item_id, n, doc_id, -score) for n, (score, _, _, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(result)


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_matches_scoring_every_document(spark):
    rows = odd_rows()
    queries = [(i, t) for i, t, _ in made_up_rows(count=80)[3:80:2]] + [(900, None), (901, "--"), (902, "no ID id"), (None, "id")]
    for top in (1, 20):
        found = sorted(map(tuple, search(documents(spark, rows).repartition(5), items(spark, queries), top).collect()),
                       key=lambda r: (r[0] is None, r))
        expected = ranked(rows, queries[:-1], top) + ranked(rows, queries[-1:], top)
        assert found == expected


def test_ties_go_to_the_smaller_id_across_tasks_and_tiles(spark):
    rows = [(i, "same words here" if i % 2 else "other", "a") for i in range(3000)]
    found = search(documents(spark, rows).repartition(7), items(spark, [(1, "words"), (1, "words"), (2, "here other")]))
    by_item = {item: [r.doc_id for r in sorted(found.collect(), key=lambda r: r["rank"]) if r.item_id == item] for item in (1, 2)}
    assert by_item[1] == list(range(1, 41, 2))
    assert by_item[2] == list(range(0, 40, 2))


def test_sums_stay_exact_for_very_heavy_queries():
    weights = np.array([40_000, 17, 39_999])
    queries = [np.repeat([0, 1, 2], [500_000, 3, 300_000]), np.array([1]), np.array([], int)]
    tile, = query_tiles(queries, weights)
    assert all((part.sum(axis=1) * MAX_IMPACT < EXACT).all() for part in tile.weights)
    total = np.zeros((2, 3), int)
    for vocabulary, part in zip(tile.terms, tile.weights):
        np.add.at(total.T, vocabulary, part.astype(int).T)
    assert total.tolist() == [[500_000 * 40_000, 3 * 17, 300_000 * 39_999], [0, 17, 0]]


def test_empty_tables(spark):
    assert search(documents(spark, []), items(spark, [(1, "a")])).collect() == []
    assert search(documents(spark, [(1, "a", "s")]), items(spark, [])).collect() == []
    assert search(documents(spark, [(1, None, "s"), (2, "", "s")]), items(spark, [(1, "a")])).collect() == []
