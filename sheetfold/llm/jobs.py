"""Jobs over the ``documents`` of a data folder, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.llm import (
    byte_pairs,
    context_model,
    exact_dedup,
    lexical_search,
    line_dedup,
    near_dedup,
    quality_rules,
    secret_scan,
    site_quality,
    source_mix,
    surrogates,
    target_sampling,
    token_files,
)
from sheetfold.session import new_work_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def _hex(value):
    return F.lower(F.hex(value))


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document.

    The mix has one and a half times the words of the corpus. Sources weigh 5, 2 and 1 in turn and
    give at most twice their own words.
    """
    docs = documents(spark, data_dir)
    plan = source_mix.schedule(docs, source_mix.cycled_weights(docs))
    return source_mix.planned_rows(plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it belongs to."""
    found = near_dedup.near_duplicates(documents(spark, data_dir))
    return found.select("doc_id", F.lpad(_hex("fingerprint"), 16, "0").alias("fingerprint"),
                        "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of being good, from its words, its source and its language there."""
    return site_quality.judge_by_site(documents(spark, data_dir), labels(spark, data_dir),
                                      F.col("source"), F.col("lang"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that earlier documents have in nearly the same words."""
    return line_dedup.drop_repeated_lines(documents(spark, data_dir)).select("doc_id", "text")


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether the quality rules keep it."""
    judged = quality_rules.judge_by_rules(documents(spark, data_dir), labels(spark, data_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "score")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each text by word counts and by a byte model of four fifths of the corpus."""
    return context_model.score_texts(documents(spark, data_dir),
                                     F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    encoded = byte_pairs.encode_texts(documents(spark, data_dir), byte_pairs.read_ranks())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays of all with its text, found with a new digest index."""
    found = exact_dedup.deduplicate(documents(spark, data_dir), exact_dedup.DigestIndex(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept", _hex("digest").alias("text_sha256"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in each document."""
    found = secret_scan.find_secrets(documents(spark, data_dir))
    kinds = F.transform("spans", lambda s: s["kind"])
    count = {kind: (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long")
             for kind in secret_scan.KINDS}
    every = F.array_sort(F.concat("spans", "learned"), lambda a, b: F.coalesce(
        F.nullif(F.signum(a["start"] - b["start"]).cast("int"), F.lit(0)),
        F.signum(_kind_rank(a["kind"]) - _kind_rank(b["kind"])).cast("int")))
    return found.select(
        "doc_id", *[n.alias(f"n_{kind}") for kind, n in count.items()],
        F.sha2(secret_scan.spans_text(F.col("spans")), 256).alias("base_sha256"),
        secret_scan.spans_text(every).alias("spans"))


def _kind_rank(kind):
    return F.array_position(F.array(*[F.lit(k) for k in (*secret_scan.KINDS, secret_scan.LEARNED)]), kind)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text with its personal data replaced.

    The key is the session's ``spark.sheetfold.surrogates.key``; without it every run draws a new one.
    """
    key = spark.conf.get("spark.sheetfold.surrogates.key", None) or secrets.token_hex(32)
    return surrogates.replace_personal_data(documents(spark, data_dir), key).select(
        "doc_id", "text", "entity_kinds")


# Token id that follows every document in the token files.
DOCUMENT_END = 2


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and return where each document lies in them, with a checksum of its ids."""
    path = f"{new_work_dir(spark, 'token-files')}/ids"
    token_files.write_token_files(documents(spark, data_dir), path, token_files.read_tokenizer(), DOCUMENT_END)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to judge how much of it the corpus gives away."""
    return lexical_search.search(documents(spark, data_dir), benchmark(spark, data_dir))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts; others have no rank."""
    return target_sampling.draw_like_target(documents(spark, data_dir), benchmark(spark, data_dir))
