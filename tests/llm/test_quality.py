import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetfold.llm.boosted_trees import fit_boosted_trees, sigmoid
from sheetfold.llm.quality_rules import judge_by_rules
from sheetfold.llm.site_quality import judge_by_site, keep_good
from tests.llm.frames import documents, made_up_rows, odd_rows


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def good_and_bad(count=400):
    """Invented good prose and invented bad documents full of symbols, with their labels."""
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(300)]
    rows = []
    for i in range(count):
        picked = pick.choices(words, k=pick.randint(30, 80))
        rows.append((i, " ".join(picked) if i % 4 else " | ".join(f"{w}$$" for w in picked), f"s{i % 3}"))
    return rows


def test_statistics_match_a_plain_count(spark):
    rows = made_up_rows()
    line = "one two three four five six seven eight nine"
    rows += [(900, f"{line}\n{line}\n \n \nx#|", "a"), (901, "go " * 30, "a"), (902, f"{line} x {line}\r\n", "a")]
    found = judge_by_rules(documents(spark, rows), labelled(spark, [])).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == {
        i: statistics(t) for i, t, _ in rows}
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in found)


@pytest.mark.parametrize("judge", [
    judge_by_rules, lambda docs, labels: judge_by_site(docs, labels, F.col("source"), F.col("lang"))])
def test_held_out_documents_are_judged_rightly(spark, judge):
    rows = good_and_bad()
    known = labelled(spark, [(i, int(i % 4 > 0), 0) for i in range(0, 400, 2)])
    found = judge(documents(spark, rows), known).where("doc_id % 2 = 1 or doc_id % 4 = 0").collect()
    assert np.mean([r.kept == (r.doc_id % 4 > 0) for r in found]) > 0.97


def test_sites_pull_only_as_far_as_they_are_known(spark):
    rows = good_and_bad() + [(1000, "", "rare")]
    known = labelled(spark, [(i, int(i % 4 > 0), 0) for i in range(400)])
    found = {r.host: r for r in judge_by_site(documents(spark, rows), known, F.col("source"), F.col("lang")).collect()}
    shares = [found[s].path_share for s in ("s0", "s1", "s2")]
    assert min(shares) - 0.1 <= found["rare"].path_share <= max(shares) + 0.1


def test_odd_rows_and_empty_tables(spark):
    docs, known = documents(spark, odd_rows()), labelled(spark, [(1, 1, 0), (2, 0, 0), (None, 0, 0), (3, None, 1), (1, 1, 0)])
    assert judge_by_rules(docs, known).count() == len(odd_rows())
    assert judge_by_site(docs, known, F.col("source"), F.col("lang")).count() == len(odd_rows())
    assert keep_good(docs, known, F.col("source"), F.col("lang")).columns == docs.columns
    none = documents(spark, [])
    assert judge_by_rules(none, known).collect() == []
    assert judge_by_site(none, known, F.col("source"), F.col("lang")).collect() == []


def test_constrained_feature_never_raises_the_score():
    pick = np.random.default_rng(4)
    features = pick.normal(size=(3000, 3))
    labels = (pick.random(3000) < sigmoid(2 * features[:, 0] - features[:, 1] + np.sin(5 * features[:, 1]))).astype(int)
    model = fit_boosted_trees(features, labels, {1: -1})
    free = model.log_odds(features)
    assert np.corrcoef(free, features[:, 0])[0, 1] > 0.7
    steps = np.linspace(-3, 3, 50)
    for row in features[:40]:
        line = np.tile(row, (50, 1))
        line[:, 1] = steps
        assert np.all(np.diff(model.log_odds(line)) <= 1e-9)
