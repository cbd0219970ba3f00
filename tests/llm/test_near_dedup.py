import random

import pytest
import xxhash

from sheetfold.llm.near_dedup import keep_one_per_group, link_fingerprints, near_duplicates
from tests.llm.frames import documents, made_up_rows, odd_rows


def fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest member of each item's component, comparing every pair."""
    items = list(prints)
    parent = {i: i for i in items}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, a in enumerate(items):
        for b in items[:k]:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                a_top, b_top = top(a), top(b)
                parent[max(a_top, b_top)] = min(a_top, b_top)
    return {i: top(i) for i in items}


def test_matches_all_pairs(spark):
    rows = made_up_rows(count=150)
    prints = {i: fingerprint(t) for i, t, _ in rows}
    expected = groups(prints)
    found = near_duplicates(documents(spark, rows)).collect()
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found} == {
        (i, prints[i], expected[i]) for i in prints}


@pytest.mark.parametrize("seed", [1, 2])
def test_links_connect_what_all_pairs_connect(spark, seed):
    pick = random.Random(seed)
    prints = [pick.getrandbits(64) for _ in range(40)]
    for _ in range(500):  # chains of small steps around each start
        prints.append(pick.choice(prints) ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 6))))
    prints = sorted({p - (p >> 63 << 64) for p in prints})
    links = link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all((r.a ^ r.b).bit_count() <= 4 or ((r.a ^ r.b) % (1 << 64)).bit_count() <= 4 for r in links)
    parent = {p: p for p in prints}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for r in links:
        a, b = top(r.a), top(r.b)
        parent[max(a, b)] = min(a, b)
    assert {p: top(p) for p in prints} == groups({p: p % (1 << 64) for p in prints})


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, made_up_rows())
    found = near_duplicates(docs).collect()
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found})


def test_odd_rows_and_empty_table(spark):
    assert near_duplicates(documents(spark, odd_rows())).count() == len(odd_rows())
    assert keep_one_per_group(documents(spark, odd_rows())).count() > 0
    assert near_duplicates(documents(spark, [])).collect() == []
