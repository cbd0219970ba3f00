"""Made-up documents for the corpus tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, kept string, size string"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text, source) rows, with further columns that operators also use."""
    return spark.createDataFrame(
        [(i, t, "en", s, None if t is None else len(t), "x", None, "y") for i, t, s in rows], SCHEMA)


def made_up_rows(seed: int = 5, count: int = 60) -> list[tuple]:
    """Invented texts: copies, near copies, empty, blank, null, accented and long ones, three sources."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdeéstr", k=pick.randint(1, 8))) for _ in range(150)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(count)]
    texts += [texts[0], texts[0].replace(" ", "\n\t", 3), texts[1] + " more", texts[2].upper(), None, "", " \n", "é"]
    texts += [" ".join(pick.choices(words, k=9000)), "x" * 50000]
    sources = ["a", "b", "b", "b", None, "é"]
    return [(i, t, pick.choice(sources)) for i, t in enumerate(texts)]


def odd_rows() -> list[tuple]:
    """The made-up rows with repeated rows and null ids."""
    rows = made_up_rows()
    return rows + rows[:3] + [(None, "no id", "a"), (None, "no id", "a"), (None, None, None)]
