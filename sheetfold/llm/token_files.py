"""Token ids of a corpus as compact binary files in document order.

A file is a Parquet file whose rows hold whole documents: their ids and lengths, and their token ids as
blocks of the range coder in ``id_coder``. Spark writes the files, so they land in any store it can
reach, and a task that is run again leaves no second copy.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetfold.llm.byte_pairs import SPLIT_PATTERN
from sheetfold.llm.id_coder import BLOCK_IDS, decode_ids, encode_ids

TOKENIZER_FILE = "byte_bpe_50k.json"
# Bytes per id before coding.
ID_BYTES = 4
# Text that is encoded at a time and fills one row.
PART_BYTES = 16 << 20
# Pieces of text remembered per Python worker, each of at most so many characters.
KNOWN_PIECES, KNOWN_LENGTH = 1_200_000, 40

FILE_SCHEMA = ("range_no int, first long, n_ids long, doc_ids array<long>, lengths array<long>, "
               "blocks array<binary>")


def read_tokenizer(path: str | None = None) -> str:
    """Definition of a tokenizer with byte-level splitting; default: the one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


class _Pieces(dict):
    """Ids by piece of text, worked out when a piece is first met; emptied when full."""

    def __init__(self, merged: Callable[[str], bytes]):
        super().__init__()
        self.merged = merged

    def __missing__(self, piece: str) -> bytes:
        ids = self.merged(piece)
        if len(piece) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes text with the byte-level BPE model of a tokenizer, and remembers the pieces it has met.

    Text is cut by the split pattern of byte-level tokenizers, and the tokenizer's model merges each piece.
    """

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.split = regex.compile(SPLIT_PATTERN).findall
        # Byte-level models spell every byte as a visible character: itself where it is one in Latin-1, and
        # otherwise the next unused character from code point 256 on.
        visible = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
        hidden = [byte for byte in range(256) if byte not in visible]
        spelling = [chr(256 + hidden.index(byte) if byte in hidden else byte) for byte in range(256)]
        spelled, merge = spelling.__getitem__, tokenizer.model.tokenize

        def merged(piece: str) -> bytes:
            return array("I", [t.id for t in merge("".join(map(spelled, piece.encode())))]).tobytes()

        self.pieces = _Pieces(merged)

    def _pieced(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def _word(self, word: str) -> bytes | None:
        """Ids of a blank and a word, or null if the word may share a piece with the blank after it."""
        if word.isalpha():
            return self.pieces[" " + word]
        if not word or word[-1].isspace():
            return None
        if word[:-1].isalpha() and not word[-1].isalnum():  # most often a comma or a full stop
            return self.pieces[" " + word[:-1]] + self.pieces[word[-1]]
        return self._pieced(" " + word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has.

        A blank starts a piece unless white space stands before it, so most texts can be cut at their
        blanks and each different word encoded once.
        """
        words = pc.split_pattern(texts, " ")
        first = np.cumsum([0, *words.value_lengths().to_pylist()])
        coded = words.flatten().dictionary_encode()
        number = coded.indices.to_numpy().copy()
        known = coded.dictionary.to_pylist()
        ids = [*map(self._word, known)]
        unsure = np.zeros(len(ids), bool)
        for n in [n for n, found in enumerate(ids) if found is None]:
            unsure[n], ids[n] = True, b""
        unsure_text = np.logical_or.reduceat(unsure[number], first[:-1]) if len(texts) else unsure
        for n, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            if unsure_text[n]:
                number[start:end] = len(ids)
                ids += [b"", self._pieced(texts[n].as_py())]
            else:  # no blank stands before the first word
                ids.append(self._pieced(known[number[start]]))
            number[start] = len(ids) - 1
        sizes = np.array([*map(len, ids)], np.int32) // ID_BYTES  # a part is too small to overflow
        begin, size = (np.cumsum(sizes, dtype=np.int32) - sizes)[number], sizes[number]
        end = np.cumsum(size, dtype=np.int32)
        at = np.repeat(begin - end + size, size) + np.arange(end[-1] if len(end) else 0, dtype=np.int32)
        return np.frombuffer(b"".join(ids), "<u4")[at], np.diff(np.append(0, end)[first]).astype(np.int64)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """One tokenizer per Python worker, as long as its definition stays the same."""
    return TextEncoder(definition)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``PART_BYTES`` of text; a longer text is a part of its own."""
    part_of = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)) // PART_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part_of)) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize ``docs`` and write the ids to a new folder ``path`` in ascending order of ``doc_id``.

    ``end_id`` follows every document. A null or empty text has no other ids; text that looks like a
    special token is ordinary text. Null ids come first, and rows that repeat a ``doc_id`` follow each
    other in any order. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = _encoder(shared.value).encode, 0
        for rows in (part for batch in batches for part in _parts(batch)):
            ids, lengths = encode(pc.fill_null(rows["text"], ""))
            ids, lengths = np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
            blocks = [encode_ids(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]
            one = [0, len(rows)]
            yield pa.RecordBatch.from_arrays([
                rows["range_no"][:1], pa.array([first]), pa.array([len(ids)]),
                pa.ListArray.from_arrays(one, rows["doc_id"]), pa.ListArray.from_arrays(one, pa.array(lengths)),
                pa.array([blocks], pa.list_(pa.binary())),
            ], ["range_no", "first", "n_ids", "doc_ids", "lengths", "blocks"])
            first += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    ordered.select(F.spark_partition_id().alias("range_no"), "doc_id", "text").mapInArrow(
        packed, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id, start, n_tokens, token_ids``.

    ``start`` counts the ids of all documents before. ``token_ids`` holds each id as four bytes,
    little-endian. A damaged block fails the job.
    """
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    earlier = Window.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("range_no").agg(F.sum("n_ids").alias("n_ids")).select(
        "range_no", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("offset"))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                range_no, first, doc_ids, lengths, blocks = (batch[name][row].as_py() for name in (
                    "range_no", "first", "doc_ids", "lengths", "blocks"))
                ids = b"".join([decode_ids(block).tobytes() for block in blocks])
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array([range_no] * len(ends), pa.int32()), pa.array(doc_ids, pa.int64()),
                    pa.array(first + ends - lengths), pa.array(lengths, pa.int64()),
                    pa.array([ids[ID_BYTES * (e - n):ID_BYTES * e] for e, n in zip(ends.tolist(), lengths)],
                             pa.binary()),
                ], ["range_no", "doc_id", "start", "n_tokens", "token_ids"])

    found = rows.drop("n_ids").mapInArrow(
        unpacked, "range_no int, doc_id long, start long, n_tokens long, token_ids binary")
    return found.join(F.broadcast(offsets), "range_no").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "token_ids")
