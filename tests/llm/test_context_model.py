import random
import re
import tracemalloc
from collections import Counter, defaultdict
from math import log10

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sheetfold.llm import context_model
from sheetfold.llm.context_model import ORDER, _needs_of_block, score_texts
from tests.llm.frames import documents, made_up_rows, odd_rows


def held_out():
    return F.col("doc_id") % 5 == 1


def plain_scores(rows):
    """Word and byte scores, one byte at a time."""
    def lower(text):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")

    def tokens(text):
        return re.findall(r"[^\x20\x09-\x0D]+", lower(text)) + [None]

    train = [t for i, t, _ in rows if i % 5 != 1]
    counts = Counter(w for t in train for w in tokens(t))
    follow = defaultdict(Counter)
    for t in train:
        raw = b"\0" * ORDER + lower(t).encode() + b"\xff"
        for i in range(ORDER, len(raw)):
            for k in range(ORDER + 1):
                follow[raw[i - k:i]][raw[i]] += 1
    total = sum(counts.values())

    def chance(context, byte):
        ruled_out, p = set(), 1.0
        for k in range(len(context), -1, -1):
            seen = {b: n for b, n in follow[context[len(context) - k:]].items() if b not in ruled_out}
            whole = sum(seen.values()) + len(seen)
            if byte in seen:
                return p * seen[byte] / whole
            if seen:
                p *= len(seen) / whole
                ruled_out |= set(seen)
        return p / (256 - len(ruled_out))

    out = {}
    for i, t, _ in rows:
        words, raw = tokens(t), b"\0" * ORDER + lower(t).encode() + b"\xff"
        out[i] = (len(words), sum(counts[w] > 0 for w in words), total,
                  sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words),
                  sum(log10(chance(raw[k - ORDER:k], raw[k])) for k in range(ORDER, len(raw))))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 3000])
def test_matches_scores_taken_byte_by_byte(spark, block_bytes):
    rows = made_up_rows()
    expected = plain_scores(rows)
    found = score_texts(documents(spark, rows), held_out(), block_bytes).collect()
    assert len(found) == len(rows)
    for r in found:
        n_tokens, n_known, total, base, score = expected[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 5 == 1, n_tokens, n_known, total)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)


def test_words_and_grams_that_many_blocks_need_are_written_once(spark, monkeypatch):
    written = {}

    def staged(df, purpose, write=context_model.staged):
        written[purpose] = write(df, purpose)
        return written[purpose]

    monkeypatch.setattr(context_model, "staged", staged)
    score_texts(documents(spark, made_up_rows()), held_out(), 3000).count()
    needs = written["needs"]
    assert needs.count() == needs.select("word", "gram").distinct().count()


def test_odd_rows_and_empty_table(spark):
    assert score_texts(documents(spark, odd_rows()), held_out()).count() == len(odd_rows())
    assert score_texts(documents(spark, []), held_out()).collect() == []


def test_a_block_takes_little_memory_for_its_text():
    pick = random.Random(4)
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(500)]
    texts = [" ".join(pick.choices(words, k=1000)) for _ in range(800)]
    rows = pd.DataFrame({"text": texts, "held_out": [i % 5 == 1 for i in range(len(texts))]})
    tracemalloc.start()
    needs = _needs_of_block((0,), rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    train = sum(len(t) + 1 for t, out in zip(texts, rows["held_out"]) if not out)
    assert needs["n"][needs["gram"] >= 0].sum() == train and needs["gram"][needs["gram"] >= 0].is_unique
    assert peak < 25 * sum(map(len, texts))
