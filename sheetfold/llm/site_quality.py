"""Quality classification of documents by their words and by the sites they come from.

A classifier weighs the words of each document. Its evidence is combined with what is known of the
document's host and of the path below it: each site's share of good documents, shrunk
towards the level above it in proportion to how little was seen of the site.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.boosted_trees import sigmoid
from sheetfold.llm.work import staged, without

# Labelled documents the classifier is fitted on, at most; chosen by a hash of their id.
TRAINING_ROWS = 8_000
# Features a text can have; words are hashed to them.
FEATURES = 1 << 18
_MARKS = b"!?.,;:\"'()[]"


def _text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and their values.

    Its distinct words, without case and end marks, share a weight that keeps long texts comparable.
    Features of its form, each of full weight, tell how many words in ten are capitals, carry symbols
    or are new, and how long the text is.
    """
    from zlib import crc32

    words = (text or "").encode("utf-8").split()
    distinct = set(words)
    n = max(1, len(words))
    upper = sum(w.isupper() and len(w) > 1 for w in words)
    plain = {w.strip(_MARKS) for w in distinct}
    odd = sum(not w.isalnum() and w.isascii() for w in plain)
    form = (b"\0capitals %d" % (10 * upper // n), b"\0symbols %d" % (10 * odd // max(1, len(plain))),
            b"\0distinct %d" % (10 * len(distinct) // n), b"\0length %d" % len(words).bit_length())
    found = np.fromiter((crc32(w.lower()) % FEATURES for w in (*sorted(plain), *form)), dtype=np.int64)
    values = np.full(len(found), 1 / np.sqrt(max(1, len(plain))))
    values[-len(form):] = 1.0
    return found, values


class WordEvidence:
    """Logistic regression over hashed text features, fitted by gradient steps on a sample."""

    def __init__(self, texts: list[str | None], good: np.ndarray, steps: int = 150, ridge: float = 1e-3):
        rows = [_text_features(t) for t in texts]
        self.weights, self.offset = np.zeros(FEATURES), 0.0
        if not 0 < good.sum() < len(good):
            return
        columns, values = (np.concatenate(part) for part in zip(*rows))
        of_row = np.repeat(np.arange(len(rows)), [len(found) for found, _ in rows])
        balance = np.where(good > 0, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
        speed = np.full(FEATURES, 1e-8)
        for _ in range(steps):
            log_odds = np.bincount(of_row, self.weights[columns] * values, len(rows)) + self.offset
            slope = (good - sigmoid(log_odds)) * balance
            step = np.bincount(columns, slope[of_row] * values, FEATURES) / len(rows) - ridge * self.weights
            speed += step * step
            self.weights += 0.5 * step / np.sqrt(speed)
            self.offset += slope.mean()

    def log_odds(self, text: str | None) -> float:
        found, values = _text_features(text)
        return float((self.weights[found] * values).sum() + self.offset)


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _strength(groups: DataFrame, share: Column, above: Column) -> Column:
    """How many documents of its own a group needs to outweigh the level above it.

    Compares how far the groups' shares lie from the level above with how far chance alone would
    take them. The less they differ beyond chance, the stronger the pull.
    """
    n, within = F.col("n"), above * (1 - above)
    beyond = F.sum(n * F.pow(share - above, 2)) - F.sum(within)
    spread = F.greatest(beyond / F.sum(n), F.lit(1e-6))
    found = groups.agg((F.sum(within * n) / F.sum(n) / spread - 1).alias("strength"))
    return F.least(F.greatest(found.scalar(), F.lit(1.0)), F.lit(1e6))


def judge_by_site(docs: DataFrame, labels: DataFrame, host: Column, path: Column,
                  min_score: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Chance that each document is good, from its words, its host and the path below the host.

    ``labels(doc_id, quality)`` marks some documents as good (1) or bad (0). Returns one row per row
    of ``docs``: ``doc_id, host, path, evidence`` (log odds by the words alone, good and bad equally
    likely), ``host_share`` and ``path_share`` (estimated share of good documents), ``score`` and
    ``kept``. A null host or path is a site like any other; a null or empty text brings the evidence
    of an empty text. Labels that are null or name no document are ignored; without labels of both
    kinds the evidence is 0 and every document stays.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy(
        F.col("doc_id").alias("labelled")).agg(F.max("quality").alias("quality"))
    chosen = docs.select("doc_id").join(known, F.col("doc_id") == F.col("labelled")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    sample = docs.select("doc_id", "text").join(
        F.broadcast(chosen.select("labelled", "quality").distinct()),
        F.col("doc_id") == F.col("labelled")).select("text", "quality").toPandas()
    good = (sample["quality"].to_numpy() > 0).astype(float)
    shared = docs.sparkSession.sparkContext.broadcast(WordEvidence(list(sample["text"]), good))
    prior = float(np.clip(good.mean() if 0 < good.sum() < len(good) else 0.5, 0.01, 0.99))

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.log_odds(t) for t in texts], dtype="float64")

    rows = staged(docs.select(F.col("doc_id"), host.cast("string").alias("host"),
                              path.cast("string").alias("path"),
                              evidence(F.col("text")).alias("evidence")), "evidence")
    chance = 1 / (1 + F.exp(-F.col("evidence") - _log_odds(F.lit(prior))))
    paths = rows.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum(chance).alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = F.coalesce(hosts.agg(F.sum("good") / F.sum("n")).scalar(), F.lit(prior))
    own = F.col("good") / F.col("n")

    pull = _strength(hosts, own, overall)
    hosts = staged(hosts.select(F.col("host").alias("of_host"), (
        (F.col("good") + pull * overall) / (F.col("n") + pull)).alias("host_share")), "hosts")
    paths = staged(paths.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))), "paths")
    pull = _strength(paths, own, F.col("host_share"))
    sites = paths.select("of_host", F.col("path").alias("of_path"), "host_share", (
        (F.col("good") + pull * F.col("host_share")) / (F.col("n") + pull)).alias("path_share"),
        F.xxhash64("host", "path").alias("site"))

    # The hash is an extra join key, so that adaptive execution can split a host with very many rows.
    joined = rows.join(sites, (F.xxhash64("host", "path") == F.col("site"))
                       & F.col("host").eqNullSafe(F.col("of_host"))
                       & F.col("path").eqNullSafe(F.col("of_path")))
    score = 1 / (1 + F.exp(-F.col("evidence") - _log_odds(F.col("path_share"))))
    return joined.select("doc_id", "host", "path", "evidence", "host_share", "path_share",
                         score.alias("score"), (score >= min_score).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, host: Column, path: Column,
              min_score: float = 0.5) -> DataFrame:
    """The documents that the classifier keeps, with their columns unchanged."""
    judged = judge_by_site(docs, labels, host, path, min_score)
    return without(docs, judged.where(~F.col("kept")))
