import random

from pyspark.sql import functions as F

from sheetfold.llm import line_dedup
from sheetfold.llm.line_dedup import drop_repeated_lines, repeated_lines
from tests.llm.frames import documents, odd_rows


def shingles(line):
    line = line.strip(" ").lower()
    return {line[i:i + 8] for i in range(max(1, len(line) - 7))}


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b)


def made_up_documents(count=40):
    """Invented documents, some lines of which come back exactly or with a word changed."""
    pick = random.Random(8)

    def line():
        return " ".join("".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(25))

    known = [line() for _ in range(12)]
    rows = []
    for i in range(count):
        lines = [line(), "short line"]
        for text in pick.sample(known, 2):
            words = text.split(" ")
            if i % 3:
                words[pick.randrange(25)] = "changed"
            lines.append(" ".join(words))
        rows.append((i, "\n".join(lines), "a"))
    return rows


def expected_places(rows):
    """Repeated lines by comparing every pair."""
    places = [(i, n, line) for i, t, _ in rows for n, line in enumerate((t or "").split("\n")) if len(line.strip(" ")) >= 30]
    group = list(range(len(places)))

    def top(k):
        while group[k] != k:
            k = group[k]
        return k

    for k in range(len(places)):
        for j in range(k):
            if similarity(places[j][2], places[k][2]) >= 0.8:
                a, b = top(j), top(k)
                group[max(a, b)] = min(a, b)
    return {places[k][:2] for k in range(len(places)) if top(k) != k}


def test_repeated_lines_match_all_pairs(spark):
    rows = made_up_documents()
    found = {(r.doc_id, r.line_no) for r in repeated_lines(documents(spark, rows)).collect()}
    expected = expected_places(rows)
    assert found <= expected
    assert len(found) >= 0.95 * len(expected)


def test_near_copies_are_found_among_many_lines_with_a_common_phrase(spark):
    # Invented licence lines: most of each is the same, and each comes back once with its end changed.
    pick = random.Random(4)
    phrase = " ".join("".join(pick.choices("abcdefghijklmnop", k=7)) for _ in range(22))
    own = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=45)) for _ in range(150)]
    rows = [(i, f"{name} {phrase}", "a") for i, name in enumerate(own)]
    rows += [(1000 + i, f"{name} {phrase} v{i % 7}", "a") for i, name in enumerate(own)]
    found = {(r.doc_id, r.line_no) for r in repeated_lines(documents(spark, rows)).collect()}
    expected = expected_places(rows)
    assert len(expected) == 150
    assert found == expected


def test_near_copies_of_short_lines_are_found(spark):
    # Invented lines of 32 characters, each with a copy that has a similarity just above the least one.
    pick = random.Random(6)
    own = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=32)) for _ in range(2000)]
    rows = [(i, line, "a") for i, line in enumerate(own)]
    rows += [(10000 + i, line + "".join(pick.choices("0123456789", k=6)), "a") for i, line in enumerate(own)]
    assert all(0.8 <= similarity(line, rows[2000 + i][1]) < 0.83 for i, line in enumerate(own))
    found = {r.doc_id for r in repeated_lines(documents(spark, rows)).collect()}
    assert found <= {10000 + i for i in range(2000)}
    assert len(found) >= 0.97 * 2000


def test_recall_in_a_crowded_band(spark):
    # Invented lines that share most of their text, and copies of them with a similarity just above the least one.
    pick = random.Random(9)
    phrase = "".join(pick.choices("abcdefghijklmnop ", k=120))
    own = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(400)]
    rows = [(i, phrase + name, "a") for i, name in enumerate(own)]
    rows += [(1000 + i, phrase + name[:-6] + "".join(pick.choices("0123456789", k=18)), "a") for i, name in enumerate(own)]
    assert all(0.8 <= similarity(rows[i][1], rows[400 + i][1]) < 0.88 for i in range(400))
    assert similarity(rows[0][1], rows[1][1]) > 0.45
    found = {r.doc_id for r in repeated_lines(documents(spark, rows)).collect()}
    assert found <= {1000 + i for i in range(400)}
    assert len(found) >= 0.9 * 400


def test_pairs_are_found_among_lines_that_are_almost_similar(spark):
    # Invented lines that all come close to the least similarity, but reach it only in pairs. A pair may go
    # missing that shares no band, which happens to 1.4 % at this similarity.
    pick = random.Random(12)

    def text(length):
        return "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=length))

    phrase, own = text(400), [text(20) for _ in range(300)]
    rows = [(1000 * half + i, phrase + name + text(45), "a") for half in range(2) for i, name in enumerate(own)]
    assert all(similarity(rows[i][1], rows[300 + i][1]) >= 0.8 for i in range(300))
    assert 0.7 < similarity(rows[0][1], rows[1][1]) < 0.8
    found = {r.doc_id for r in repeated_lines(documents(spark, rows)).collect()}
    assert found <= {1000 + i for i in range(300)}
    assert len(found) >= 0.98 * 300


def test_no_pair_of_a_crowded_band_goes_missing(spark):
    # Invented lines in pairs just above the least similarity, all under one signature, so that each band has them all.
    pick = random.Random(3)
    own = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=32)) for _ in range(8000)]
    rows = [(i, line, "a") for i, line in enumerate(own)]
    rows += [(10000 + i, line + "".join(pick.choices("0123456789", k=6)), "a") for i, line in enumerate(own)]
    lines = line_dedup._lines(documents(spark, rows))
    signed = line_dedup._signed(lines)
    signed = signed.withColumn("least", F.transform("least", lambda _: F.lit(1).cast("short")))
    groups = line_dedup._groups(lines, signed)
    assert groups.agg(F.count("node"), F.count_distinct("component")).first() == (16000, 8000)


def test_short_lines_are_compared_unless_they_are_mere_headings(spark):
    lines = ["All rights reserved.", "Contents", "The end", "\u5168\u90e8\u6743\u5229\u4fdd\u7559\u4e0d\u5f97\u8f6c\u8f7d", "to be or not"]
    rows = [(i, "\n".join(lines), "a") for i in range(3)]
    cut = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert cut == {0: "\n".join(lines), 1: "Contents\nThe end", 2: "Contents\nThe end"}


def test_lines_are_cut_and_the_rest_stays(spark):
    long = "this sentence is long enough to be compared with others"
    rows = [(1, f"{long}\nown words", "a"), (2, f"title\n {long.upper()} \n\nend", "a"), (3, long, "b"), (4, None, None)]
    docs = documents(spark, rows)
    cut = drop_repeated_lines(docs)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {
        1: f"{long}\nown words", 2: "title\n\nend", 3: "", 4: None}


def test_odd_rows_and_empty_table(spark):
    assert drop_repeated_lines(documents(spark, odd_rows())).count() == len(odd_rows())
    assert drop_repeated_lines(documents(spark, [])).collect() == []
