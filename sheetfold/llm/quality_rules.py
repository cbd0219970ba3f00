"""Quality rules over document statistics, learned as boosted trees from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.boosted_trees import fit_boosted_trees, sigmoid
from sheetfold.llm.work import staged

WINDOW_WORDS = 8
STATISTICS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
    "n_repeat_words": "long", "n_lines": "long", "n_distinct_words": "long", "n_upper": "long",
    "n_digits": "long", "n_marks": "long",
}
SYMBOLS = "#*$%&|<>"
# Features the trees see, and those that may only lower the score as they grow.
FEATURES = ("n_words", "word_length", "symbols", "dup_lines", "repeat_words", "line_length",
            "distinct_words", "upper", "digits", "marks")
ONLY_WORSE = ("symbols", "dup_lines", "repeat_words")
# Labelled documents the trees are fitted on, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_BLANKS = np.array([32, 9, 10, 11, 12, 13])
_SYMBOLS = np.frombuffer(SYMBOLS.encode(), dtype=np.uint8)
_MARKS = np.frombuffer(b"!?.,;:", dtype=np.uint8)


def _repeated_words(words: list[bytes], window: int) -> int:
    """Words that lie in a window of words which the text has at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    rolled = np.zeros(n, dtype=np.uint64)
    for i in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    order = np.argsort(rolled)
    same = rolled[order][1:] == rolled[order][:-1]
    alike = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    if not len(alike):
        return 0
    # Equal hashes only point at candidates; the words themselves decide.
    windows = [tuple(words[i:i + window]) for i in alike.tolist()]
    times = Counter(windows)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    for at, found in zip(alike.tolist(), windows):
        if times[found] > 1:
            covered[at] += 1
            covered[at + window] -= 1
    return int((np.cumsum(covered) > 0).sum())


def _measure(text: str | None) -> tuple[int, ...]:
    raw = (text or "").encode("utf-8")
    words = raw.split()  # splits at exactly the blank and the characters from tab to carriage return
    counts = np.zeros(256, dtype=np.int64)
    codes = np.frombuffer(raw, dtype=np.uint8)
    for at in range(0, len(codes), 1 << 20):
        counts += np.bincount(codes[at:at + (1 << 20)], minlength=256)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    characters = len(raw) - counts[0x80:0xC0].sum()
    return (len(words), int(characters - counts[_BLANKS].sum()), int(counts[_SYMBOLS].sum()),
            len(lines) - len(set(lines)), _repeated_words(words, WINDOW_WORDS), len(lines),
            len(set(words)), int(counts[65:91].sum()), int(counts[48:58].sum()),
            int(counts[_MARKS].sum()))


def text_statistics(text: Column) -> Column:
    """A struct of the ``STATISTICS`` of a text; a null or empty text has zeros."""
    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in STATISTICS.items()))
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_measure(t) for t in texts], columns=list(STATISTICS), dtype="int64")

    return measured(text)


def _features(stats: pd.DataFrame) -> np.ndarray:
    words, chars = stats["n_words"].clip(lower=1), stats["word_chars"].clip(lower=1)
    return np.column_stack([
        stats["n_words"], chars / words, stats["n_symbols"] / chars,
        stats["n_dup_lines"] / stats["n_lines"].clip(lower=1), stats["n_repeat_words"] / words,
        words / stats["n_lines"].clip(lower=1), stats["n_distinct_words"] / words,
        stats["n_upper"] / chars, stats["n_digits"] / chars, stats["n_marks"] / words]).astype(float)


def judge_by_rules(docs: DataFrame, labels: DataFrame, min_score: float = 0.5,
                   training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Measure every document and decide whether it is good enough to keep.

    ``labels(doc_id, quality)`` marks some documents as good (1) or bad (0). Returns one row per row
    of ``docs``: ``doc_id``, the ``STATISTICS``, ``base_failed`` (under 20 words, or over 30 % of the
    words in passages that the text repeats), ``score`` (chance of being good) and ``kept``. Without
    labels of both kinds every document gets the same score and only the base rules decide. Labels
    that are null or name no document are ignored.
    """
    measured = staged(docs.select("doc_id", text_statistics(F.col("text")).alias("stats"))
                      .select("doc_id", "stats.*"), "statistics")
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy(
        F.col("doc_id").alias("labelled")).agg(F.max("quality").alias("quality"))
    sample = measured.join(known, F.col("doc_id") == F.col("labelled")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(training_rows).toPandas()
    model = fit_boosted_trees(_features(sample), sample["quality"].to_numpy(),
                              {FEATURES.index(f): -1 for f in ONLY_WORSE})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(stats: pd.DataFrame) -> pd.Series:
        return pd.Series(sigmoid(shared.value.log_odds(_features(stats))))

    failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return measured.withColumn("base_failed", failed).withColumn(
        "score", scored(F.struct(*STATISTICS))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= min_score))
