"""Near-duplicate detection with SimHash fingerprints and deletion-variant signatures.

Two fingerprints that differ in at most ``d`` bits, cut into ``d // 2 + 1`` segments, have a segment
in which they differ by at most one bit. So each fingerprint is indexed under every segment with
every single bit of it left out: fingerprints that link share at least one such signature, and an
equality grouping finds them all. Exact copies share a fingerprint and are looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.components import connected_components
from sheetfold.llm.work import staged, without

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _fingerprint(text: str | None, shingle_words: int) -> int:
    import xxhash

    # bytes.split() splits at exactly the blank and the characters from tab to carriage return.
    words = (text or "").encode("utf-8").translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    size = min(shingle_words, len(words))
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(line[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - size + 1].tolist(), (starts[size:] - 1).tolist())],
                      dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for block in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[block:block + (1 << 16)].astype("<u8").view(np.uint8),
                             bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text's word shingles, as a long.

    Letters A-Z are lower-cased. Shingles repeat as often as the text has them; a text with fewer
    words than a shingle is one shingle, and one without words (or null) has the fingerprint 0.
    A bit is set if more than half of the shingles' XXH64 hashes have it.
    """
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pd.Series(found.view(np.int64))

    return fingerprints(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    edges = np.linspace(0, 64, max_bits // 2 + 2).astype(int).tolist()
    return list(zip(edges[:-1], edges[1:]))


def signatures(fingerprint: Column, max_bits: int) -> Column:
    """Every segment of the fingerprint with each one of its bits left out, as (bit, rest) pairs."""
    out = []
    for low, high in _segments(max_bits):
        segment = ((1 << (high - low)) - 1) << low
        for bit in range(low, high):
            mask = segment & ~(1 << bit)
            mask -= (mask >> 63) << 64
            out.append(F.struct(F.lit(bit).alias("bit"),
                                fingerprint.bitwiseAND(F.lit(mask)).alias("rest")))
    return F.array(*out)


def _spanning_links(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same members as all pairs within ``max_bits`` would."""
    rest, ends, starts = np.unique(members), [], []
    while len(rest):
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            reached = np.zeros(len(rest), dtype=bool)
            via = np.zeros(len(rest), dtype=members.dtype)
            for node in frontier:
                near = np.flatnonzero(~reached)
                near = near[np.bitwise_count(rest[near] ^ node) <= max_bits]
                reached[near] = True
                via[near] = node
                if reached.all():
                    break
            ends.append(rest[reached])
            starts.append(via[reached])
            frontier, rest = rest[reached], rest[~reached]
    if not ends:
        return members[:0], members[:0]
    return np.concatenate(starts), np.concatenate(ends)


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Not every pair is returned: within one signature, members already connected get no further
    link. The members of a signature come sorted in a stream and only their 8-byte fingerprints are
    held.
    """
    keyed = fingerprints.select("fingerprint", F.explode(
        signatures(F.col("fingerprint"), max_bits)).alias("signature")).select(
        "signature.bit", "signature.rest", "fingerprint")
    keyed = keyed.repartition("bit", "rest").sortWithinPartitions("bit", "rest")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(members):
            a, b = _spanning_links(members.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        open_key, held = None, []
        for batch in batches:
            bit, rest, member = (batch.column(i).to_numpy() for i in range(3))
            if not len(bit):
                continue
            cuts = np.flatnonzero((np.diff(bit) != 0) | (np.diff(rest) != 0)) + 1
            edges = np.concatenate([[0], cuts, [len(bit)]])
            # Signatures with one member give no link; only the longer runs are visited.
            runs = np.flatnonzero(np.diff(edges) > 1)
            if open_key == (bit[0], rest[0]) or (held and len(cuts) == 0):
                runs = np.union1d(runs, [0])
            elif held:
                if sum(map(len, held)) > 1:
                    yield found(np.concatenate(held))
                held, open_key = [], None
            last = len(edges) - 2
            for run in np.union1d(runs, [last]).tolist():
                part = member[edges[run]:edges[run + 1]]
                key = (bit[edges[run]], rest[edges[run]])
                if held and key != open_key:
                    if sum(map(len, held)) > 1:
                        yield found(np.concatenate(held))
                    held = []
                open_key = key
                held.append(part)
        if sum(map(len, held)) > 1:
            yield found(np.concatenate(held))

    return keyed.mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per row of ``docs``: ``doc_id, fingerprint`` (long), ``component_id`` (smallest
    ``doc_id`` of the group). Documents without words share the fingerprint 0 and link like any
    other. A null ``doc_id`` is never a group's smallest unless the group has no other.
    """
    rows = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                              simhash(F.col("text"), shingle_words).alias("fingerprint")),
                  "fingerprints")
    distinct = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "component").select(
        F.col("fingerprint").alias("of"), F.xxhash64("fingerprint").alias("of_hash"), "component_id")
    # The extra hash key lets adaptive execution split a fingerprint that very many documents have.
    return rows.join(named, (F.xxhash64("fingerprint") == F.col("of_hash"))
                     & (F.col("fingerprint") == F.col("of"))).select(
        "doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """The documents that stay: the one with the smallest ``doc_id`` of each near-duplicate group.

    Rows that repeat a ``doc_id`` count as one document and stay or go together.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    return without(docs, found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))))
