"""Find the documents that match each query text best, by a ranking of shared terms.

Queries are a small table and documents a large one. The queries' terms get numbers; documents keep only
those terms. Scoring is then a product of matrices: a tile of queries with the weights of their terms, times
a tile of documents with the impact of these terms in them. All numbers are whole and small enough for
``float64`` to hold every partial sum exactly, so scores do not depend on the order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.llm.terms import terms_of
from sheetfold.llm.work import staged

# Queries are searched in groups of about so many rows and bytes of text, which bounds what is broadcast.
GROUP_QUERIES, GROUP_BYTES = 4_096, 16 << 20
# Queries and documents per tile.
TILE_QUERIES, TILE_DOCS = 64, 512
# A term's impact is below 10^9 / 1000, and float64 holds whole numbers below 2^53 exactly.
MAX_IMPACT, EXACT = 1_000_000, 1 << 53


@dataclass(frozen=True)
class QueryTile:
    """Some queries with a small vocabulary of their own, cut so that each slice's sums stay exact."""

    queries: np.ndarray
    terms: list[np.ndarray]
    weights: list[np.ndarray]


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: how many terms a text has, and which of ``numbers`` how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = shared.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"].cast(pa.binary()):
                words = terms_of(text.as_py())
                found = np.array([n for n in map(number_of, words) if n is not None], np.int32)
                known, often = np.unique(found, return_counts=True)
                sizes.append(len(words))
                terms.append(known)
                counts.append(often)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        counted, "doc_id long, n_terms long, terms array<int>, counts array<long>")


def term_weights(vectors: DataFrame, n_docs: int, n_numbers: int) -> np.ndarray:
    """Weight of each numbered term in thousandths, higher for terms in fewer documents."""
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    numbered = vectors.sparkSession.range(n_numbers).select(F.col("id").cast("int").alias("term")).join(
        found, "term", "left")
    ratio = F.lit(2.0 * n_docs + 2) / (2 * F.coalesce("df", F.lit(0)) + 1)
    weights = np.zeros(n_numbers, np.int64)
    for row in numbered.select("term", F.floor(F.lit(1000) * F.log(ratio)).alias("weight")).toLocalIterator():
        weights[row.term] = row.weight
    return weights


def query_tiles(queries: list[np.ndarray], weights: np.ndarray) -> list[QueryTile]:
    """Cut queries, given as term numbers with repeats, into tiles; queries without terms have no place in one."""
    tiles = []
    filled = [n for n, terms in enumerate(queries) if len(terms)]
    for start in range(0, len(filled), TILE_QUERIES):
        members = filled[start:start + TILE_QUERIES]
        vocabulary = np.unique(np.concatenate([queries[n] for n in members]))
        matrix = np.zeros((len(members), len(vocabulary)), np.int64)
        for row, n in enumerate(members):
            terms, often = np.unique(queries[n], return_counts=True)
            matrix[row, np.searchsorted(vocabulary, terms)] = often * weights[terms]
        slices, room = [([], [])], np.full(len(members), (EXACT - 1) // MAX_IMPACT)
        for column, term in enumerate(vocabulary):
            left = matrix[:, column]
            while left.any():  # what would lift a sum of this slice over the bound goes to the next one
                part = np.minimum(left, room)
                slices[-1][0].append(term)
                slices[-1][1].append(part)
                left, room = left - part, room - part
                if left.any():
                    slices.append(([], []))
                    room = np.full(len(members), (EXACT - 1) // MAX_IMPACT)
        tiles.append(QueryTile(np.array(members), [np.array(terms) for terms, _ in slices if terms],
                               [np.column_stack(parts).astype(float) for _, parts in slices if parts]))
    return tiles


class _Best:
    """The best documents of every query so far; documents that tie with the last one are kept until the end."""

    def __init__(self, n_queries: int, top: int):
        self.top, self.least = top, np.ones(n_queries, np.int64)
        self.found = [np.empty((0, 3), np.int64)]
        self.waiting = 0

    def add(self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        row, column = np.nonzero(scores >= self.least[queries][:, None])
        self.found.append(np.column_stack([queries[row], doc_ids[column], scores[row, column]]))
        self.waiting += len(row)
        if self.waiting > 50 * self.top * len(self.least):
            self.prune()

    def prune(self) -> np.ndarray:
        rows = np.concatenate(self.found)
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], np.arange(len(self.least)))
        rows = rows[np.arange(len(rows)) - first[rows[:, 0]] < self.top]
        query, count = np.unique(rows[:, 0], return_counts=True)
        full = query[count == self.top]
        self.least[full] = rows[np.cumsum(count)[count == self.top] - 1, 2]
        self.found, self.waiting = [rows], 0
        return rows


def _tile_scores(tile: QueryTile, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray, n_docs: int) -> np.ndarray:
    """Scores of a tile's queries in ``n_docs`` documents, whose terms are given by document place."""
    scores = np.zeros((len(tile.queries), n_docs), np.int64)
    for vocabulary, weights in zip(tile.terms, tile.weights):
        column = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = vocabulary[column] == terms
        dense = np.zeros((len(vocabulary), n_docs))
        dense[column[known], places[known]] = impacts[known]
        scores += (weights @ dense).astype(np.int64)
    return scores


def best_per_task(vectors: DataFrame, tiles: list[QueryTile], n_queries: int, n_docs: int, n_terms: int,
                  top: int) -> DataFrame:
    """Each task's ``top`` best documents per query: ``query_no, doc_id, score``."""
    shared = vectors.sparkSession.sparkContext.broadcast(tiles)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(n_queries, top)
        for batch in batches:
            for start in range(0, len(batch), TILE_DOCS):
                tile = batch.slice(start, TILE_DOCS)
                size, doc_ids = tile["n_terms"].to_numpy(), tile["doc_id"].to_numpy()
                places = np.repeat(np.arange(len(tile)), tile["terms"].value_lengths().to_numpy())
                terms, counts = tile["terms"].flatten().to_numpy(), tile["counts"].flatten().to_numpy()
                length = 75 + 25 * size * n_docs // n_terms
                impacts = 1_000_000_000 * counts // (1000 * counts + 12 * length[places])
                for queries in shared.value:
                    best.add(queries.queries, doc_ids, _tile_scores(queries, terms, places, impacts, len(tile)))
        found = best.prune()
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T],
                                         ["query_no", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(searched, "query_no long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents for each row of ``queries(item_id, text)``: ``item_id, rank, doc_id, score``.

    Only documents that share a term with the query are ranked, so a query without terms, null or empty,
    has no rows. Equal scores go to the smaller ``doc_id``, null ids last. Rows of ``docs`` that repeat a
    ``doc_id`` are ranked one by one, and so are other texts under an ``item_id``; rows of ``queries`` that repeat
    as a whole count once. Without documents the result is empty.
    """
    asked = queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    sizes = asked.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(-(-sizes[0] // GROUP_QUERIES), -(-sizes[1] // GROUP_BYTES), 1)
    asked = staged(asked.withColumn("query_group", F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))), "queries")
    found = [_search_group(docs, asked.where(F.col("query_group") == group), top) for group in range(groups)]
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result


def _search_group(docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    spark = docs.sparkSession
    rows = queries.select("item_id", "text").collect()  # a group's size is bounded
    numbers: dict[bytes, int] = {}
    texts = [np.array([numbers.setdefault(t, len(numbers)) for t in terms_of(r.text.encode())], np.int64) for r in rows]

    last_id = F.lit(2**63 - 1)  # stands for a null id, which comes last
    vectors = staged(term_vectors(docs, numbers).withColumn("doc_id", F.coalesce("doc_id", last_id)), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    tiles = query_tiles(texts, term_weights(vectors, n_docs, len(numbers)))
    best = best_per_task(vectors, tiles, len(rows), n_docs, n_terms, top)
    rank = F.row_number().over(Window.partitionBy("query_no").orderBy(F.col("score").desc(), "doc_id"))
    names = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(rows)],
                                  f"query_no long, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return best.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(names), "query_no").select(
        "item_id", "rank", F.nullif("doc_id", last_id).alias("doc_id"), "score")
