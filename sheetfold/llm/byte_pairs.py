"""Byte-level BPE encoding and decoding of document texts.

A piece of text is encoded by taking the longest token at each position and stepping back when it
does not fit the token before it. Two neighbouring tokens fit if merging the bytes of just these two
gives the same two tokens; a row of tokens that all fit their neighbours is exactly what the merges
would give for the whole piece.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Text is cut into pieces by this pattern, and each piece is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Words and pieces remembered per Python worker, each of at most so many characters; a memory is emptied
# when it is full.
MEMORY_PIECES, MEMORY_LENGTH = 200_000, 40
# Tokens in one batch of results, about.
BATCH_TOKENS = 1_000_000


def read_ranks(path: str | None = None) -> tuple[bytes, ...]:
    """Tokens by id from a rank file of base64 tokens; default: the one in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return tuple(token for _, token in ranked)


class PieceEncoder:
    """Encodes text with a fixed vocabulary and remembers the words and pieces it has met."""

    def __init__(self, tokens: tuple[bytes, ...], pattern: str = SPLIT_PATTERN):
        import ahocorasick
        import regex

        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        # A blank after white space may belong to the same piece as what stands before it.
        self.joined_blank = regex.compile(r"[\s\x1c-\x1f\x85] ").search
        self.fits: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int] = {}
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.matches = ahocorasick.Automaton()
        for rank, token in enumerate(tokens):
            self.matches.add_word(token.decode("latin-1"), rank)
        self.matches.make_automaton()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        if self.joined_blank(text):
            return np.frombuffer(b"".join([self._piece(p) for p in self.split(text)]), dtype=np.int32)
        # Every blank now starts a piece, so the text can be cut there and words looked up whole.
        first, *rest = text.split(" ")
        known = self.words
        parts = [self._piece(p) for p in self.split(first)]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = b"".join([self._piece(p) for p in self.split(" " + word)])
                if len(word) <= MEMORY_LENGTH:
                    if len(known) >= MEMORY_PIECES:
                        known.clear()
                    known[word] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), dtype=np.int32)

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = array("i", self._longest_fitting(piece.encode("utf-8"))).tobytes()
            if len(piece) <= MEMORY_LENGTH:
                if len(self.pieces) >= MEMORY_PIECES:
                    self.pieces.clear()
                self.pieces[piece] = ids
        return ids

    def _merged(self, text: bytes) -> list[int]:
        """Merge neighbouring parts, lowest rank first, until no merge is left."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best == len(self.ranks):
                break
            at = ranked.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _fit(self, left: int, right: int) -> bool:
        """Whether the tokens can stand side by side; ``left`` -1 asks for ``right`` on its own."""
        pair = [right] if left < 0 else [left, right]
        known = self._merged(b"".join([self.tokens[t] for t in pair])) == pair
        if len(self.fits) >= MEMORY_PIECES:
            self.fits.clear()
        self.fits[left, right] = known
        return known

    def _next_shorter(self, rank: int) -> int:
        """The longest token that starts the given one and is shorter, or -1."""
        token = self.tokens[rank]
        found = next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1)
                      if token[:n] in self.ranks), -1)
        self.shorter[rank] = found
        return found

    def _longest_fitting(self, text: bytes) -> list[int]:
        if text in self.ranks:
            return [self.ranks[text]]
        chars, end_of_text = text.decode("latin-1"), len(text)
        tokens, fits, shorter = self.tokens, self.fits, self.shorter
        dead, row, at, left = set(), [], 0, -1
        longest = self.matches.iter_long(chars)
        end, rank = next(longest)
        end += 1
        while True:
            moved = False
            while rank >= 0:
                if end not in dead:
                    fit = fits.get((left, rank))
                    if fit or fit is None and self._fit(left, rank):
                        break
                step = shorter.get(rank)
                rank = self._next_shorter(rank) if step is None else step
                end, moved = at + len(tokens[rank]), True
            if rank >= 0:
                row.append(rank)
                if end == end_of_text:
                    return row
                at, left = end, rank
                if moved:  # the matches go on from the end of the longest token, which was not taken
                    longest = self.matches.iter_long(chars, at)
                end, rank = next(longest)
                end += 1
            else:  # nothing fits here: the token before must be a shorter one
                dead.add(at)
                end, rank = at, row.pop()
                at -= len(tokens[rank])
                left = row[-1] if row else -1
                longest = self.matches.iter_long(chars, end)


@lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...], pattern: str) -> PieceEncoder:
    """One encoder per Python worker, as long as vocabulary and pattern stay the same."""
    return PieceEncoder(tokens, pattern)


def encode_texts(docs: DataFrame, tokens: tuple[bytes, ...], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode ``text`` and decode it again.

    Returns one row per row of ``docs``: ``doc_id, source, lang, token_ids`` (array of ints) and
    ``decoded`` (the bytes that these ids stand for). A null or empty text has no ids. Text that looks
    like a special token is ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, bytes_of = _encoder(shared.value, pattern).encode, shared.value.__getitem__
        for batch in batches:
            start = 0
            while start < len(batch):  # results leave in small batches, which bounds their memory
                ids, decoded, size = [], [], 0
                while start + len(ids) < len(batch) and size < BATCH_TOKENS:
                    ids.append(ids_of(batch["text"][start + len(ids)].as_py() or ""))
                    decoded.append(b"".join(map(bytes_of, ids[-1].tolist())))
                    size += len(ids[-1])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))
                rows = batch.slice(start, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["source"], rows["lang"], lists, pa.array(decoded, pa.binary())],
                    ["doc_id", "source", "lang", "token_ids", "decoded"])
                start += len(ids)

    return docs.select("doc_id", "source", "lang", "text").mapInArrow(
        encoded, "doc_id long, source string, lang string, token_ids array<int>, decoded binary")
