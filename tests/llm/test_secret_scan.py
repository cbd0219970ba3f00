"""All secrets here are made up for the tests."""

import random
import re

from sheetfold.llm.char_network import encode_windows, fit_char_network
from sheetfold.llm.secret_scan import find_secrets
from tests.llm.frames import documents, odd_rows


def pattern_spans(text):
    found = []
    for rank, (kind, pattern, group, least) in enumerate([
            ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
            ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def made_up_texts(count=600, unnamed=12):
    """Texts with a named key, a long number or a page name, then some with a key no pattern names."""
    pick = random.Random(2)
    out = []
    for i in range(count + unnamed):
        words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(20)]
        key = "".join(pick.choices("0123456789abcdef", k=40))
        put = (f'credential = "{key[:28]}"' if i >= count else f'token = "{key}"' if i % 3 == 0 else
               "".join(pick.choices("0123456789", k=16)) if i % 3 == 1 else f"www-{i:06d}-page-title")
        out.append(" ".join(words[:10] + [put] + words[10:]))
    return out


def test_pattern_findings_match_a_plain_search(spark):
    texts = ["é PassWord: 'abc' api_key=ABCDEFGH token:\t12345678 apikey\" = \"x.y=z-12345\"", "AKIA" + "Z" * 12 + " AKIA123",
             "secret=" + "a" * 31 + " " + "b" * 32, "token=token=token=12345678", "ſecret=12345678", None, ""]
    found = {r.doc_id: r for r in find_secrets(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert {i: [(s.start, s.end, s.kind) for s in r.spans] for i, r in found.items()} == {
        i: pattern_spans(t or "") for i, t in enumerate(texts)}


def test_network_finds_what_no_pattern_names(spark):
    texts = made_up_texts()
    rows = find_secrets(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    added = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.learned] for r in rows}
    assert all(r.spans for r in rows if r.doc_id < 600 and r.doc_id % 3 == 0)
    assert sum(bool(added[i]) for i in range(600, 612)) >= 9
    assert sum(bool(added[i]) for i in range(600)) <= 6


def test_network_learns_from_every_example(spark):
    # Made-up tokens of one kind each; every shard is small, so that many of them share the training.
    pick = random.Random(3)
    rows = [("".join(pick.choices("abcdef" if known else "uvwxyz", k=12)), known) for known in (True, False) for _ in range(3000)]
    examples = spark.createDataFrame(rows, "window string, known boolean")
    network = fit_char_network(examples, 12, ((0, 9),), 0.95, rounds=2, shard_examples=500)
    found = network.log_odds(encode_windows([window for window, _ in rows], 12)) >= network.cut
    assert sum(found[:3000]) > 2900 and sum(found[3000:]) < 100


def test_odd_rows_and_empty_table(spark):
    assert find_secrets(documents(spark, odd_rows())).count() == len(odd_rows())
    assert find_secrets(documents(spark, [])).collect() == []
