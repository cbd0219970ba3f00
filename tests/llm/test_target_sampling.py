import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sheetfold.llm.target_sampling import BUCKETS, bracket_cutoff, draw_like_target
from tests.llm.frames import documents, made_up_rows, odd_rows


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def buckets(text):
    return [zlib.crc32(f.encode()) % BUCKETS for f in features(text)]


def drawn(rows, target, percent, min_words, seed):
    """Each row's features, weight, score and rank, worked out one by one."""
    own, other = (Counter(b for text in texts for b in buckets(text)) for texts in ([t for _, t, _ in rows], target))
    def gain(bucket):
        return math.floor(1000 * math.log((other[bucket] + 1) * (own.total() + BUCKETS)
                                          / ((own[bucket] + 1) * (other.total() + BUCKETS))))
    found = []
    for doc_id, text, _ in rows:
        n = len(features(text))
        weight = sum(map(gain, buckets(text))) // n if n else 0
        key = f"{seed}:{'' if doc_id is None else doc_id}"
        uniform = (int(hashlib.sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        found.append([doc_id, n, weight, weight + math.floor(-1000 * math.log(-math.log(uniform)))])
    able = sorted((r for r in found if r[1] >= 2 * min_words - 1), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): n for n, r in enumerate(able[:percent * len(able) // 100], 1)}
    return [(*r, ranks.get(id(r))) for r in found]


def by_text(rows):
    return sorted(map(str, rows))


@pytest.mark.parametrize("percent", [3, 25, 100])
def test_matches_drawing_row_by_row(spark, percent):
    rows, target = made_up_rows(count=300), [t for _, t, _ in made_up_rows(count=9)] + [None, ""]
    found = draw_like_target(documents(spark, rows).repartition(6), spark.createDataFrame([(t,) for t in target], "text string"),
                             percent=percent)
    assert by_text(map(tuple, found.collect())) == by_text(drawn(rows, target, percent, 20, 7))


def test_repeated_rows_and_null_ids(spark):
    rows = odd_rows()
    found = draw_like_target(documents(spark, rows), spark.createDataFrame([("no id",)], "text string"), percent=50, min_words=1)
    expected = drawn(rows, ["no id"], 50, 1, 7)
    rows_found = found.collect()
    assert by_text(tuple(r)[:4] for r in rows_found) == by_text(r[:4] for r in expected)
    ranks = sorted((r["rank"], r.score) for r in rows_found if r["rank"])
    assert ranks == sorted((r[4], r[3]) for r in expected if r[4])


def test_bracket_is_widened_until_it_holds_the_place(spark):
    pick = random.Random(4)
    for values in ([pick.gauss(0, 900) for _ in range(4000)], [5] * 2000 + [pick.randint(0, 9) for _ in range(2000)]):
        values = sorted(map(int, values), reverse=True)
        scores = spark.createDataFrame([(v,) for v in values], "score long").repartition(5, F.rand(1))
        for wanted in (1, 7, 1000, 3999, 4000):
            for error in (0.2, 0.0001):
                low, high, above = bracket_cutoff(scores, wanted, error)
                assert low <= values[wanted - 1] <= high
                assert above == sum(v > high for v in values) < wanted


def test_documents_like_the_target_are_preferred(spark):
    pick = random.Random(8)
    near, far = ([f"{c}{i}" for i in range(60)] for c in "nf")
    rows = [(i, " ".join(pick.choices(near if i % 4 == 0 else far, k=40)), "a") for i in range(800)]
    target = spark.createDataFrame([(" ".join(pick.choices(near, k=40)),) for _ in range(500)], "text string")
    chosen = [r.doc_id for r in draw_like_target(documents(spark, rows), target).collect() if r["rank"]]
    assert len(chosen) == 200
    assert sum(i % 4 == 0 for i in chosen) > 150  # 50 by chance


def test_empty_tables(spark):
    target = spark.createDataFrame([], "text string")
    assert draw_like_target(documents(spark, []), target).collect() == []
    found = draw_like_target(documents(spark, [(1, "word " * 50, "a"), (2, None, "a")]), target, percent=100).collect()
    assert sorted((r.doc_id, r.n_features, r["rank"]) for r in found) == [(1, 99, 1), (2, 0, None)]
