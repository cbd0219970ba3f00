import hashlib
import re
from collections import defaultdict

import pytest

from sheetfold.llm.exact_dedup import DigestIndex, deduplicate
from tests.llm.frames import documents, made_up_rows, odd_rows


def digest(text):
    return hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).digest()


def test_matches_grouping_by_text(spark):
    rows = made_up_rows()
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[digest(t)].append(i)
    found = deduplicate(documents(spark, rows), DigestIndex(spark)).collect()
    assert {(r.doc_id, bytes(r.digest), r.keep_id, r.group_size, r.kept) for r in found} == {
        (i, d, min(g), len(g), i == min(g)) for d, g in groups.items() for i in g}
    assert len(found) == len(rows)


def test_repeated_rows_and_null_ids_keep_one_row_per_text(spark):
    rows = odd_rows()
    found = deduplicate(documents(spark, rows), DigestIndex(spark)).collect()
    assert len(found) == len(rows)
    assert sum(r.kept for r in found) == len({digest(t) for _, t, _ in rows})


def test_later_batch_drops_what_the_index_has(spark):
    index = DigestIndex(spark)
    first = documents(spark, [(5, "one", "a"), (6, "two", "a")])
    deduplicate(first, index).collect()
    found = deduplicate(documents(spark, [(1, "two", "a"), (2, "three", "a"), (3, "three", "a")]), index)
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in found.collect()) == [
        (1, 6, False), (2, 2, True), (3, 2, False)]
    assert index.rows().count() == 3


def test_batch_run_again_after_a_stop_gives_the_same_result(spark, monkeypatch):
    index = DigestIndex(spark)
    deduplicate(documents(spark, [(5, "old", "a")]), index, "first").collect()
    rows = [(7, "one", "a"), (6, "one", "a"), (8, "old", "a"), (9, None, "a")]
    add = index.append

    def stop_after_writing(texts):
        add(texts)
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch:
        patch.setattr(index, "append", stop_after_writing)
        with pytest.raises(RuntimeError, match="made-up stop"):
            deduplicate(documents(spark, rows), index, "second")
    for _ in range(2):
        found = deduplicate(documents(spark, rows), index, "second").collect()
        assert sorted((r.doc_id, r.keep_id, r.kept) for r in found) == [
            (6, 6, True), (7, 6, False), (8, 5, False), (9, 9, True)]
    assert index.rows().count() == 3
    later = deduplicate(documents(spark, rows), index, "third").collect()
    assert not any(r.kept for r in later)


def test_index_can_be_opened_again_by_path(spark, tmp_path):
    first = DigestIndex(spark, path=str(tmp_path), buckets=4)
    deduplicate(documents(spark, [(1, "one", "a")]), first).collect()
    again = DigestIndex(spark, path=str(tmp_path), buckets=4)
    found = deduplicate(documents(spark, [(2, "one", "a")]), again).collect()
    assert [(r.keep_id, r.kept) for r in found] == [(1, False)]


def test_empty_table(spark):
    assert deduplicate(documents(spark, []), DigestIndex(spark)).collect() == []
