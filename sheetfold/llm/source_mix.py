"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order. A document's virtual finish time is
the number of words its source has sent up to and including it, divided by the source's weight.
Serving documents by finish time until the budget is spent gives every source words in proportion
to its weight; a source that runs out leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.work import staged, with_running_totals, word_count

BUDGET = 1.5
PASSES = 2


def cycled_weights(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights for the sources of ``docs`` in code point order (null last), repeating ``weights``."""
    ranked = with_running_totals(docs.select("source").distinct(),
                                 [F.col("source").asc_nulls_last()], {"rank": F.lit(1)})
    in_turn = F.array(*[F.lit(w) for w in weights])
    return ranked.select("source", in_turn[(F.col("rank") % len(weights)).cast("int")].alias("weight"))


def _source_targets(sizes: DataFrame, weights: DataFrame, budget: float, passes: int) -> DataFrame:
    """Words each source gives: in proportion to its weight, at most ``passes`` times its size.

    All sources stop at the same virtual time. It is found by serving sources in the order in which
    they run dry: with the dry ones at their limit, the others share what is left of the budget.
    """
    joined = sizes.join(weights.select(F.col("source").alias("weighted"), "weight"),
                        F.col("source").eqNullSafe(F.col("weighted"))).drop("weighted")
    limit = F.col("source_size") * passes
    ordered = staged(with_running_totals(
        joined, [(limit / F.col("weight")).asc(), F.col("source").asc_nulls_last()],
        {"spent": limit, "gone": F.col("weight")}), "sources")
    whole = ordered.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weights"))
    level = (F.col("words") * budget - F.col("spent")) / (F.col("weights") - F.col("gone"))
    stop = ordered.crossJoin(F.broadcast(whole)).select(
        level.alias("level"), (limit / F.col("weight")).alias("dry")
    ).where(F.col("level") <= F.col("dry")).agg(F.max("level").alias("stop"))
    return ordered.crossJoin(F.broadcast(stop)).select(
        F.col("source").alias("of_source"), "source_size", "weight",
        F.least(limit.cast("double"), F.coalesce(F.col("stop") * F.col("weight"), limit))
        .alias("target"))


def _document_key(source: Column, doc_id: Column, text: Column) -> Column:
    return F.struct(source.alias("source"), doc_id.alias("doc_id"),
                    F.xxhash64(text, F.length(text)).alias("text"))


def schedule(docs: DataFrame, weights: DataFrame, budget: float = BUDGET, passes: int = PASSES,
             seed: int = 7) -> DataFrame:
    """Plan the mix: one row per distinct document with the words the mix takes of it.

    ``weights(source, weight)`` covers every source; ``budget`` is the mix's size as a share of all
    words, and no document is used more than ``passes`` times. Returns ``key`` (source, doc_id, text
    hash), ``copies`` (rows that repeat the document exactly), ``size`` in words, ``source_size``,
    ``weight``, ``target`` (its source's words in the mix), ``sent`` (words of its source before it)
    and ``taken`` per row. The last document of a source is cut where the source reaches its target.
    A text without words takes nothing. Exact repeats share what the mix takes of them equally.
    """
    documents = docs.select(_document_key(F.col("source"), F.col("doc_id"), F.col("text")).alias("key"),
                            word_count(F.col("text")).alias("size"))
    documents = documents.groupBy("key").agg(F.count(F.lit(1)).alias("copies"),
                                             F.max("size").alias("size"))
    documents = with_running_totals(
        documents, [F.col("key.source").asc_nulls_last(), F.xxhash64(F.lit(seed), F.col("key"))],
        {"all_sent": F.col("copies") * F.col("size")})
    sizes = documents.groupBy(F.col("key.source").alias("source")).agg(
        F.sum(F.col("copies") * F.col("size")).alias("source_size"),
        F.min("all_sent").alias("source_start"))
    targets = _source_targets(sizes.drop("source_start"), weights, budget, passes)
    sources = staged(sizes.join(targets.drop("source_size"),
                                F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source"),
                     "sources")
    sent = F.col("all_sent") - F.col("source_start")
    own = F.col("copies") * F.col("size")
    taken = sum(F.greatest(F.lit(0), F.least(own, F.round("target").cast("long") - sent
                                             - F.col("source_size") * lap))
                for lap in range(passes))
    return documents.join(sources, F.col("key.source").eqNullSafe(F.col("source"))).select(
        "key", "copies", "size", "source_size", "weight", "target", sent.alias("sent"),
        F.floor(taken / F.col("copies")).cast("long").alias("taken"))


def planned_rows(plan: DataFrame) -> DataFrame:
    """One row per document of the plan's input, exact repeats included."""
    return plan.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("key.doc_id").alias("doc_id"), F.col("key.source").alias("source"), "size",
        "source_size", "target", "taken")


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word, white space unchanged."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(pieces, F.lit(1), F.greatest(count.cast("int"), F.lit(0))), "")


def mix_sources(docs: DataFrame, weights: DataFrame, budget: float = BUDGET, passes: int = PASSES,
                seed: int = 7) -> DataFrame:
    """The mixed corpus: rows of ``docs`` in the order of their virtual finish time.

    A document the mix uses more than once comes once per pass, and the one that a source's target
    cuts has its text cut there. Columns are those of ``docs``; a null source is a source like any
    other.
    """
    plan = schedule(docs, weights, budget, passes, seed).where(F.col("taken") > 0)
    key = _document_key(F.col("doc.source"), F.col("doc.doc_id"), F.col("doc.text"))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("doc_key", F.xxhash64(key))
    rows = rows.join(plan.withColumn("plan_key", F.xxhash64("key")),
                     (F.col("doc_key") == F.col("plan_key")) & key.eqNullSafe(F.col("key")))
    last = F.ceil(F.col("taken") / F.col("size")) - 1
    rows = rows.withColumn("lap", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    words = F.least(F.col("size"), F.col("taken") - F.col("lap") * F.col("size"))
    finish = (F.col("lap") * F.col("source_size") + F.col("sent") + F.col("size")) / F.col("weight")
    text = F.when(words < F.col("size"), first_words(F.col("doc.text"), words)).otherwise(
        F.col("doc.text"))
    return rows.select("doc", text.alias("mixed_text"), finish.alias("finish")).orderBy(
        "finish", "doc.source", "doc.doc_id").select(*[
            F.col("mixed_text").alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c)
            for c in docs.columns])
