from collections import defaultdict

import pytest

from sheetfold.llm.source_mix import cycled_weights, mix_sources, planned_rows, schedule
from tests.llm.frames import documents, made_up_rows, odd_rows


def size_of(text):
    return len((text or "").encode().split())


def expected_targets(rows):
    """Share the budget by weight, again and again, until no source is above twice its size."""
    sizes = defaultdict(int)
    for _, t, s in rows:
        sizes[s] += size_of(t)
    order = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_sources, targets = 1.5 * sum(sizes.values()), set(order), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if left * weights[s] / total > 2 * sizes[s]}
        if not over:
            targets |= {s: left * weights[s] / total for s in open_sources}
            break
        targets |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_sources -= over
    return sizes, targets


def test_targets_and_taken_words(spark):
    rows = made_up_rows()
    docs = documents(spark, rows)
    sizes, targets = expected_targets(rows)
    plan = planned_rows(schedule(docs, cycled_weights(docs))).collect()
    source_of = {i: s for i, _, s in rows}
    assert sorted(r.doc_id for r in plan) == [i for i, _, _ in rows]
    taken = defaultdict(int)
    for r in plan:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
        assert r.size == size_of(rows[r.doc_id][1])
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)


def test_reruns_agree(spark):
    docs = documents(spark, made_up_rows())
    once, again = (sorted((r.doc_id, r.taken) for r in planned_rows(
        schedule(docs.repartition(n), cycled_weights(docs))).collect()) for n in (1, 5))
    assert once == again


def test_mixed_rows_hold_the_planned_words(spark):
    docs = documents(spark, made_up_rows())
    planned = {r.doc_id: r.taken for r in planned_rows(schedule(docs, cycled_weights(docs))).collect()}
    mixed = mix_sources(docs, cycled_weights(docs))
    assert mixed.columns == docs.columns
    found = defaultdict(int)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in mixed.collect():
        found[r.doc_id] += size_of(r.text)
        assert texts[r.doc_id].startswith(r.text)
    assert found == {i: n for i, n in planned.items() if n}


def test_odd_rows_keep_every_row(spark):
    docs = documents(spark, odd_rows())
    plan = planned_rows(schedule(docs, cycled_weights(docs))).collect()
    assert len(plan) == len(odd_rows())
    assert mix_sources(docs, cycled_weights(docs)).count() > 0


def test_empty_table(spark):
    docs = documents(spark, [])
    assert planned_rows(schedule(docs, cycled_weights(docs))).collect() == []
    assert mix_sources(docs, cycled_weights(docs)).collect() == []
