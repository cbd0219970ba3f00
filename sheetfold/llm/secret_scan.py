"""Finding passwords, keys and tokens in texts, by patterns and by a character network.

The patterns find secrets that say what they are. The network learns from these findings how a secret
and what stands around it look, and then judges every other long token of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.char_network import encode_windows, fit_char_network
from sheetfold.llm.work import staged

# What a kind's match must look like, and the group and length that it must have.
KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
NAMES = re.compile("password|passwd|secret|token|api_?key", re.IGNORECASE | re.ASCII)
LEARNED = "learned"
# The network looks at tokens of this length with a digit, and at so many characters around them.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")
LETTER = re.compile(r"[^\W\d_]")
BEFORE, INSIDE, AFTER = 24, 40, 12
WIDTH = BEFORE + INSIDE + AFTER
PARTS = ((0, BEFORE - 3), (BEFORE, BEFORE + INSIDE - 3), (BEFORE + INSIDE - 3, WIDTH))
MIN_RECALL = 0.95

SPAN = "struct<start:int,end:int,kind:string>"
FOUND = f"struct<spans:array<{SPAN}>,tokens:array<struct<start:int,end:int,window:string,known:boolean>>>"


def _pattern_spans(text: str) -> list[tuple[int, int, str]]:
    spans = []
    for kind, (pattern, group, least) in KINDS.items():
        if kind != "assign" or NAMES.search(text):
            spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text)
                      if m.end(group) - m.start(group) >= least]
    order = list(KINDS)
    return sorted(spans, key=lambda s: (s[0], order.index(s[2])))


def _tokens(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str, bool]]:
    """Long tokens with the text around them; known if a pattern's finding overlaps them."""
    out = []
    for m in CANDIDATE.finditer(text):
        if not DIGIT.search(m[0]):
            continue
        start, end = m.span()
        # A short token is repeated, so that its length tells nothing; a long one shows both its ends.
        inside = m[0] * 3 if end - start <= INSIDE else m[0][:INSIDE // 2] + m[0][-INSIDE // 2:]
        # Letters around the token look alike: the network must do without the names that patterns know.
        before, after = (LETTER.sub("x", around) for around in (
            text[max(0, start - BEFORE):start], text[end:end + AFTER]))
        window = before.rjust(BEFORE, "\0") + inside[:INSIDE] + after
        out.append((start, end, window, any(a < end and start < b for a, b, _ in spans)))
    return out


def _found(text: Column) -> Column:
    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            spans = [_pattern_spans(t or "") for t in texts]
            yield pd.DataFrame({
                "spans": [[dict(zip(("start", "end", "kind"), s)) for s in row] for row in spans],
                "tokens": [[dict(zip(("start", "end", "window", "known"), t)) for t in _tokens(text or "", row)]
                           for text, row in zip(texts, spans)]})

    return found(text)


def find_secrets(docs: DataFrame, min_recall: float = MIN_RECALL) -> DataFrame:
    """The secrets in every document.

    Returns one row per row of ``docs``: ``doc_id``, ``spans`` (start, end, kind; positions in
    characters, end exclusive) of the patterns' findings, by start and then kind, and ``learned``, the
    further spans that the network adds. A null text has none. If the corpus holds no findings, or
    nothing but findings, there is nothing to learn from and the network adds none.
    """
    rows = staged(docs.select("doc_id", _found(F.col("text")).alias("found")).select("doc_id", "found.*"),
                  "secrets")
    tokens = rows.select(F.explode("tokens").alias("token")).select("token.window", "token.known").distinct()
    shared = docs.sparkSession.sparkContext.broadcast(fit_char_network(tokens, WIDTH, PARTS, min_recall))

    @F.pandas_udf(f"array<{SPAN}>")
    def learned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for lists in batches:
            new = [(at, t) for at, found in enumerate(lists) for t in found if not t["known"]]
            odds = shared.value.log_odds(encode_windows([t["window"] for _, t in new], WIDTH))
            out: list[list[dict]] = [[] for _ in lists]
            for (at, t), value in zip(new, odds):
                if value >= shared.value.cut:
                    out[at].append({"start": t["start"], "end": t["end"], "kind": LEARNED})
            yield pd.Series(out, dtype=object)

    return rows.select("doc_id", "spans", learned(F.col("tokens")).alias("learned"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
