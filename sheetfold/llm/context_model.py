"""Scoring texts with a language model: prediction by partial matching over bytes.

The model is a trie of the byte contexts of the training texts. A byte is predicted from the longest
context; if it never followed that context, the model escapes to the next shorter one, in which the
bytes already ruled out no longer count. Below the shortest context all bytes left are equally likely.

The trie grows with the corpus, so it is never held in one place. Texts are dealt into blocks of
bounded size, and each block gets the part of the model that its own texts need.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.llm.work import staged

# Bytes of context. A text is preceded by zero bytes and ends with a byte that UTF-8 never has.
ORDER = 4
END = 255
BLOCK_BYTES = 16 << 20
# A task works on so many characters of its block at a time, as a gram takes many times the memory of its byte.
PIECE_CHARS = 1 << 20
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _lower(text: str | None) -> bytes:
    return (text or "").encode("utf-8").translate(_LOWER)


def _words(texts: pd.Series) -> list[list[bytes]]:
    """Lower-case words of each text, then an empty one for its end."""
    return [[*_lower(t).split(), b""] for t in texts]


def _grams(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the lower-case texts with its context as one number, and the text that each is in."""
    raw = [_lower(t) for t in texts]
    codes = np.frombuffer(b"".join(b"\0" * ORDER + r + b"\xff" for r in raw), dtype=np.uint8)
    sizes = np.array([len(r) + 1 for r in raw], dtype=np.int64)
    grams = np.zeros(len(codes) - ORDER, dtype=np.int64)
    for k in range(ORDER + 1):
        grams <<= 8
        grams |= codes[k:k + len(grams)]
    of_text = np.repeat(np.arange(len(raw)), sizes)
    return grams[np.arange(len(of_text)) + ORDER * of_text], of_text


def _packed(texts: pd.Series) -> pd.Series:
    """Compressed texts, which take about half the disk while they are dealt into blocks."""
    return texts.map(lambda t: zlib.compress(t.encode("utf-8"), 1), na_action="ignore")


def _unpacked(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.assign(text=rows["text"].map(lambda t: zlib.decompress(t).decode("utf-8"), na_action="ignore"))


def _pieces(rows: pd.DataFrame) -> list[pd.DataFrame]:
    """The rows of a block in pieces of about ``PIECE_CHARS`` characters of text."""
    return [piece for _, piece in rows.groupby(rows["text"].map(lambda t: len(t or "")).cumsum() // PIECE_CHARS)]


def _needs_of_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The distinct words and grams of a block, and how often its training texts have each."""
    words: Counter = Counter()
    found_grams = []
    for piece in _pieces(rows):
        train = ~piece["held_out"].to_numpy()
        for found, known in zip(_words(piece["text"]), train):
            words.update(found if known else dict.fromkeys(found, 0))
        grams, of_text = _grams(piece["text"])
        found_grams.append(np.unique(grams * 2 + train[of_text], return_counts=True))
    marked, counts = (np.concatenate(arrays) for arrays in zip(*found_grams))
    order = np.argsort(marked)
    marked, counts = marked[order], counts[order]
    grams = marked >> 1
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    seen = np.add.reduceat(counts * (marked & 1), first)
    return pd.concat([
        pd.DataFrame({"block": key[0], "word": list(words), "gram": -1, "n": list(words.values())}),
        pd.DataFrame({"block": key[0], "word": None, "gram": grams[first], "n": seen})])


def byte_log_chances(grams: DataFrame) -> DataFrame:
    """Log10 probability of the last byte of each gram after the bytes before it.

    ``grams(gram, n)`` has every gram once with its count in the training texts, which may be 0.
    Returns ``gram, value``. Works up from the empty context: each level looks at most at the 256 bytes
    that can follow one context, and finds the next shorter context by a join.
    """
    levels = [staged(grams, "grams")]
    for order in range(ORDER - 1, -1, -1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        levels.append(staged(levels[-1].groupBy(shorter.alias("gram")).agg(F.sum("n").alias("n")), "grams"))

    same_context = Window.partitionBy("context")
    seen = F.when(F.col("n") > 0, 1).otherwise(0)
    below = None
    for order, level in enumerate(reversed(levels)):
        level = level.withColumn("context", F.shiftright("gram", 8))
        if below is None:
            level = level.select(
                "gram", "n", "context", F.sum("n").over(same_context).alias("total"),
                F.sum(seen).over(same_context).alias("kinds"))
            level = level.withColumn("escaped", 1 / F.greatest(256 - F.col("kinds"), F.lit(1)))
        else:
            # Columns of the next shorter context, in which the bytes seen after this one are ruled out.
            level = level.join(below.select(
                F.col("gram").alias("end"), *[F.col(c).alias(f"{c}_below") for c in ("n", "total", "kinds", "escaped")]),
                F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1)) == F.col("end"))
            level = level.select(
                "*", F.sum("n").over(same_context).alias("total"), F.sum(seen).over(same_context).alias("kinds"),
                F.sum(seen * F.col("n_below")).over(same_context).alias("ruled_out"))
            kinds_left = F.col("kinds_below") - F.col("kinds")
            left = F.col("total_below") - F.col("ruled_out") + kinds_left
            level = level.select("gram", "n", "total", "kinds", F.when(
                F.col("n_below") > 0, F.try_divide("n_below", left)).otherwise(
                F.when(left > 0, kinds_left / left).otherwise(1.0) * F.col("escaped_below")).alias("escaped"))
        below = staged(level.drop("context"), "contexts")
    after = F.col("total") + F.col("kinds")
    return below.select("gram", F.log10(F.when(F.col("n") > 0, F.col("n") / after).otherwise(
        F.when(after > 0, F.col("kinds") / after).otherwise(1.0) * F.col("escaped"))).alias("value"))


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every text with a model learned from those that are not ``held_out``.

    Returns one row per row of ``docs``: ``doc_id, held_out, n_tokens`` (words and the end of the text),
    ``n_known`` (those that the training texts have), ``train_tokens`` (all of the training texts'),
    ``base_score`` (log10 probability by word counts alone, each count raised by a half) and ``score``
    (by the byte contexts). A null text is empty; a null ``held_out`` counts as false.
    """
    sizes = F.sum(F.octet_length("text"))
    blocks = 1 + (docs.agg(sizes).first()[0] or 0) // block_bytes
    rows = docs.select(
        "doc_id", F.pandas_udf(_packed, "binary")("text").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"))

    # One row for each word or gram, with the blocks that need it: a row for each of those is made only for the last shuffle.
    needs = staged(rows.groupBy("block").applyInPandas(
        lambda key, texts: _needs_of_block(key, _unpacked(texts)), "block long, word binary, gram long, n long").groupBy(
        "word", "gram").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")), "needs")
    words, grams = needs.where(F.col("word").isNotNull()), needs.where(F.col("word").isNull())
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = byte_log_chances(grams.select("gram", "n"))
    known = words.select("blocks", "word", "gram", F.col("n").cast("double").alias("value")).unionByName(
        grams.join(values, "gram").select("blocks", "word", "gram", "value")).select(
        F.explode("blocks").alias("block"), "word", "gram", "value")

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        rows = _unpacked(rows)
        is_word = known["gram"].to_numpy() < 0
        count = dict(zip(known["word"][is_word], known["value"][is_word]))
        order = np.argsort(known["gram"].to_numpy()[~is_word])
        grams = known["gram"].to_numpy()[~is_word][order]
        values = known["value"].to_numpy()[~is_word][order]
        return pd.concat([score_piece(piece, count, grams, values) for piece in _pieces(rows)])

    def score_piece(rows: pd.DataFrame, count: dict, sorted_grams: np.ndarray, sorted_values: np.ndarray) -> pd.DataFrame:
        words = _words(rows["text"])
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        found = np.fromiter((count[w] for text in words for w in text), dtype=float, count=lengths.sum())
        of_word = np.repeat(np.arange(len(rows)), lengths)
        base = np.log10((found + 0.5) / (tokens + 0.5 * (kinds + 1)))

        grams, of_text = _grams(rows["text"])
        value = sorted_values[np.searchsorted(sorted_grams, grams)]
        return pd.DataFrame({
            "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": lengths,
            "n_known": np.bincount(of_word, found > 0, len(rows)).astype(np.int64), "train_tokens": tokens,
            "base_score": np.bincount(of_word, base, len(rows)),
            "score": np.bincount(of_text, value, len(rows))})

    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
