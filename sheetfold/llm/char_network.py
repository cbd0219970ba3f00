"""A small convolutional network over characters, trained on all examples of a table."""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.boosted_trees import sigmoid
from sheetfold.llm.work import staged

# Printable ASCII has a code each; every other character shares one, and 0 is padding.
CODES = 97


def encode_windows(windows: list[str], width: int) -> np.ndarray:
    """Character codes of texts cut or padded to ``width``."""
    out = np.zeros((len(windows), width), dtype=np.int64)
    for row, window in zip(out, windows):
        codes = np.frombuffer(window[:width].encode("utf-32-le"), dtype="<u4").astype(np.int64)
        row[:len(codes)] = np.where((codes >= 32) & (codes < 127), codes - 31, CODES - 1)
    return out


@dataclass
class CharNetwork:
    """Filters slide over the characters; each one's strongest answers before, in and after the
    candidate feed one output. ``slope`` and ``shift`` calibrate it to a log odds, and ``cut`` is the
    least log odds of a finding."""

    parts: tuple[tuple[int, int], ...]
    filters: np.ndarray  # (filter width, character code, filter)
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    slope: float = 1.0
    shift: float = 0.0
    cut: float = np.inf

    def _answers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = len(self.filters)
        length = codes.shape[1] - width + 1
        total = np.zeros((len(codes), length, len(self.bias))) + self.bias
        for k in range(width):
            total += self.filters[k][codes[:, k:k + length]]
        places = np.stack([low + total[:, low:min(high, length)].argmax(axis=1)
                           for low, high in self.parts], axis=1)
        return np.maximum(np.take_along_axis(total, places, axis=1), 0), places

    def log_odds(self, codes: np.ndarray) -> np.ndarray:
        out = [np.zeros(0)]
        for at in range(0, len(codes), 2048):
            strongest, _ = self._answers(codes[at:at + 2048])
            out.append(np.einsum("npf,pf->n", strongest, self.output) + self.offset)
        return self.slope * np.concatenate(out) + self.shift

    def weights(self) -> np.ndarray:
        """All that training changes, as one vector."""
        return np.concatenate([self.filters.ravel(), self.bias, self.output.ravel(), [self.offset]])

    def with_weights(self, weights: np.ndarray) -> CharNetwork:
        filters, bias, output, offset = np.split(weights, np.cumsum([self.filters.size, self.bias.size, self.output.size]))
        return replace(self, filters=filters.reshape(self.filters.shape), bias=bias,
                       output=output.reshape(self.output.shape), offset=float(offset[0]))

    def step(self, codes: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One gradient step on a batch."""
        strongest, places = self._answers(codes)
        slope = sigmoid(np.einsum("npf,pf->n", strongest, self.output) + self.offset) - labels
        back = slope[:, None, None] * self.output * (strongest > 0) * (rate / len(codes))
        self.output -= rate * (np.einsum("n,npf->pf", slope, strongest) / len(codes) + 1e-4 * self.output)
        self.offset -= rate * slope.mean()
        self.bias -= back.sum(axis=(0, 1))
        filters = np.broadcast_to(np.arange(len(self.bias)), places.shape)
        for k in range(len(self.filters)):
            seen = np.take_along_axis(codes, (places + k).reshape(len(codes), -1), axis=1)
            np.subtract.at(self.filters[k], (seen.reshape(places.shape), filters), back)


def _trained(network: CharNetwork, codes: np.ndarray, labels: np.ndarray, pick: np.random.Generator) -> CharNetwork:
    """The network after one pass over all examples, in which the rarer kind repeats as often as it takes to keep up."""
    network = copy.deepcopy(network)
    kinds = [np.flatnonzero(labels == kind) for kind in (0, 1)]
    most = max(len(rows) for rows in kinds)
    order = pick.permutation(np.concatenate([np.resize(pick.permutation(rows), most) for rows in kinds if len(rows)]))
    for batch in np.array_split(order, max(1, len(order) // 64)):
        network.step(codes[batch], labels[batch], 0.5)
    return network


def _one_round(training: DataFrame, network: CharNetwork, length: int, seed: tuple[int, int]) -> CharNetwork:
    """The mean of the networks that the shards make of ``network``, each shard counting by its examples."""
    def trained(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "known"])
        weights = _trained(network, encode_windows(list(rows["window"]), length), rows["known"].to_numpy(dtype=float),
                           np.random.default_rng((*seed, key[0]))).weights()
        return pd.DataFrame({"at": np.arange(len(weights)), "value": weights * len(rows), "examples": len(rows)})

    mean = training.groupBy("shard").applyInPandas(trained, "at long, value double, examples long").groupBy("at").agg(
        (F.sum("value") / F.sum("examples")).alias("value")).toPandas()
    return network.with_weights(mean.sort_values("at")["value"].to_numpy())


def _calibrate(network: CharNetwork, level: np.ndarray, counts: np.ndarray, min_recall: float) -> None:
    """Set slope, shift and cut from ``counts[level, kind]`` of held-out outputs, with equal say for both kinds."""
    share = counts / counts.sum(axis=0) / 2
    slope, shift = 1.0, 0.0
    square = 1 + (share.sum(axis=1) * level * level).sum()
    for _ in range(200):  # logistic regression of the kind on the output
        chance = sigmoid(slope * level + shift)
        error = share[:, 0] * chance - share[:, 1] * (1 - chance)
        slope -= 0.1 * ((error * level).sum() / square + 1e-3 * (slope - 1))
        shift -= 0.1 * error.sum()
    network.slope, network.shift = float(max(slope, 1e-3)), float(shift)
    found = counts[::-1, 1].cumsum()[::-1] >= min_recall * counts[:, 1].sum()
    network.cut = min(0.0, network.slope * float(level[found].max()) + network.shift)


def fit_char_network(examples: DataFrame, length: int, parts: tuple[tuple[int, int], ...], min_recall: float,
                     filters: int = 16, width: int = 4, rounds: int = 12, seed: int = 1,
                     shard_examples: int = 20_000) -> CharNetwork:
    """Fit the network on all of ``examples(window, known)``, calibrate it on a held-out quarter and set its cut there.

    Examples are dealt into shards of bounded size. In every round each shard trains the network on its own
    examples, and the next round starts from the mean of the shards' networks. The cut is at even odds, or lower
    if it takes that to find ``min_recall`` of the held-out positives. Without examples of both kinds the network
    finds nothing.
    """
    pick = np.random.default_rng(seed)
    network = CharNetwork(parts, pick.normal(0, 0.1, (width, CODES, filters)), np.zeros(filters),
                          pick.normal(0, 0.3, (len(parts), filters)))
    place = F.xxhash64("window")
    rows = staged(examples.select("window", "known", place.alias("place"), (F.pmod(place, F.lit(4)) == 3).alias("held")),
                  "examples")
    sizes = {(r.held, r.known): r["count"] for r in rows.groupBy("held", "known").count().collect()}
    if len(sizes) < 4:
        return network
    shards = 1 + (sizes[False, True] + sizes[False, False]) // shard_examples
    training = rows.where(~F.col("held")).withColumn("shard", F.pmod(F.shiftright("place", 2), F.lit(shards)))
    for at in range(rounds):
        network = _one_round(training, network, length, (seed, at))

    @F.pandas_udf("double")
    def output(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for windows in batches:
            yield pd.Series(network.log_odds(encode_windows(list(windows), length)))

    # Outputs are rounded down to hundredths, so that the levels are few however many examples there are.
    level = F.floor(100 * F.greatest(F.lit(-100.0), F.least(F.lit(100.0), output("window"))))
    levels = rows.where("held").select(level.alias("level"), "known").groupBy("level").agg(
        F.count_if(~F.col("known")).alias("unknown"), F.count_if("known").alias("known")).toPandas().sort_values("level")
    _calibrate(network, levels["level"].to_numpy() / 100, levels[["unknown", "known"]].to_numpy(dtype=float), min_recall)
    return network
