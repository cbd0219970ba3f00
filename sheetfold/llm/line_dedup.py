"""Removing lines that other documents, or the same one, already have in nearly the same words.

Lines are compared by their character shingles. MinHash signatures are cut into bands, and lines that
agree in a band become candidates; the exact Jaccard similarity of their shingles decides. In a band with
many lines only neighbours are compared. Where that leaves several groups, all of the band's lines are joined on
their rarest shingles, which misses no similar pair. Of each group of linked lines the first one in the corpus stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetfold.llm.components import connected_components
from sheetfold.llm.work import staged


SHINGLE_CHARS = 8
SIMILARITY = 0.8
# Lines under so many characters are compared only if they have so many words, or a run of so many characters
# in a script that writes no blanks: headings of a word or two repeat by chance.
SHORT_CHARS, MIN_WORDS = 30, 3
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{8}"
# Signatures are cut into so many bands of so many values. Lines with a similarity of 0.8 share at least one
# band with a chance of 98.6 %.
BANDS, BAND_VALUES = 6, 3
VALUES = BANDS * BAND_VALUES
# Within a band, sorted by the rest of the signature, each line is compared to the first one and to
# so many before it. Bands with more than two lines above this number have pairs left after that.
NEIGHBOURS = 3
# Shingles are counted by hash in so many buckets, to tell rare ones from frequent ones.
COUNTED_BUCKETS = 1 << 20


def _shingle(line: Column, at: Column) -> Column:
    """Hash of the shingle that starts at byte ``at`` of a line given as UTF-16, two bytes to a character."""
    return F.xxhash64(F.substring(line, at, F.lit(2 * SHINGLE_CHARS)))


def _places(line: Column) -> Column:
    """The byte, from 1, at which each shingle of a line given as UTF-16 starts."""
    return F.sequence(F.lit(1), F.greatest(
        F.octet_length(line) - (2 * SHINGLE_CHARS - 1), F.lit(1)), F.lit(2))


def _shingles(line: Column) -> Column:
    """All shingles of a line, repeats included. The lambda variable keeps the encoded line."""
    return F.flatten(F.transform(F.array(F.encode(line, "UTF-16BE")), lambda encoded: F.transform(
        _places(encoded), lambda at: _shingle(encoded, at))))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that says enough to be compared, with its place and 128 bits that tell it from other lines."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line")).select(
        "doc_id", "line_no", F.trim("line").alias("line")).where(
        (F.length("line") >= SHORT_CHARS) | (F.size(F.split("line", r"\s+")) >= MIN_WORDS) | F.col("line").rlike(UNSPACED))
    return lines.withColumns({"key": F.xxhash64("line"), "key2": F.xxhash64(F.lit(1), "line")})


def _at_places(lines: DataFrame, *keys: str) -> DataFrame:
    """A row with ``shingle`` for each place ``at`` of a shingle in ``line``."""
    return lines.select(*keys, F.encode("line", "UTF-16BE").alias("line")).select(
        *keys, "line", F.explode(_places(F.col("line"))).alias("at")).select(
        *keys, "at", _shingle(F.col("line"), F.col("at")).alias("shingle"))


def _least() -> list[Column]:
    """The values of a MinHash signature, as aggregates over the shingles of a line."""
    # Flipping fixed bits of the hashes reorders them, which gives each minimum an order of its own. Of 32
    # bits the lower half is kept: the upper one is zero in every long line.
    least = []
    for i in range(VALUES):
        flip = ((i + 192) * 0x9E3779B97F4A7C15 + 0x7F4A7C15) % (1 << 64)
        value = F.min(F.shiftright(F.col("shingle").bitwiseXOR(F.lit(flip - (flip >> 63 << 64))), 32).cast("int"))
        least.append(F.shiftright(F.shiftleft(value, 16), 16).cast("short").alias(f"least_{i}"))
    return least


def _signed(lines: DataFrame) -> DataFrame:
    """Each distinct line with a number of its own, how often it occurs and its signature."""
    signed = _at_places(lines, "key", "key2").groupBy("key", "key2").agg(
        F.count_if(F.col("at") == 1).alias("places"), *_least())
    least = F.array(*[f"least_{i}" for i in range(VALUES)]).alias("least")
    return staged(signed.select("key", "key2", "places", least).withColumn(
        "number", F.monotonically_increasing_id()), "lines")


def _bands() -> Column:
    """The bands of a line, each with the values after it as one number, which sorts similar lines together."""
    def band(b: int) -> Column:
        order = [F.col("least")[(b * BAND_VALUES + i) % VALUES] for i in range(BAND_VALUES + 3)]
        after = [value.cast("long").bitwiseAND(F.lit(0xFFFF)) for value in order[BAND_VALUES:]]
        return F.struct(F.xxhash64(F.lit(b), *order[:BAND_VALUES]).alias("band"),
                        (F.shiftleft(after[0], 32) + F.shiftleft(after[1], 16) + after[2]).alias("rest"))

    return F.array(*[band(b) for b in range(BANDS)])


def _candidates(signed: DataFrame) -> DataFrame:
    """Pairs of lines that share a band: each line with the band's first and with the few before it.

    Pairs that agree in under half of their signatures are left out; at the wanted similarity that happens to
    fewer than one pair in ten thousand.
    """
    in_band = Window.partitionBy("band").orderBy("rest", "number")
    members = signed.select("number", F.inline(_bands()))
    others = F.array(F.first("number").over(in_band), *[
        F.lag("number", back).over(in_band) for back in range(1, NEIGHBOURS + 1)])
    pairs = members.select("number", others.alias("others")).where(
        F.col("others")[1].isNotNull()).select(F.explode("others").alias("other"), "number").where(
        F.col("other") != F.col("number")).select(
        F.least("other", "number").alias("a"), F.greatest("other", "number").alias("b"))
    both = pairs.distinct().join(
        signed.select(F.col("number").alias("a"), F.col("least").alias("a_least")), "a").join(
        signed.select(F.col("number").alias("b"), F.col("least").alias("b_least")), "b")
    same = F.size(F.filter(F.zip_with("a_least", "b_least", lambda x, y: x == y), lambda equal: equal))
    return staged(both.where(same * 2 >= VALUES).select("a", "b"), "candidates")


def _probably_in(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``lines`` without most of those whose ``key`` is not in ``wanted``.

    The wanted keys are marked in a million bytes of bits, whatever their number, which every task gets.
    Lines that are not wanted then need no shuffle, unless they share a bit with one that is.
    """
    place = F.pmod("key", F.lit(1 << 23))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    marks = wanted.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark"))
    marks = marks.groupBy("word").agg(F.bit_or("mark").alias("marks"))
    return lines.join(F.broadcast(marks), word == F.col("word")).where(
        F.getbit("marks", bit) == 1).drop("word", "marks")


def _texts(lines: DataFrame, signed: DataFrame, numbers: DataFrame) -> DataFrame:
    """The text of each line in ``numbers(number)``."""
    wanted = staged(signed.select("key", "key2", "number").join(numbers, "number"), "wanted")
    texts = _probably_in(lines.select("key", "key2", "line"), wanted).join(wanted, ["key", "key2"])
    return staged(texts.groupBy("number").agg(F.first("line").alias("line")), "texts")


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose shingle sets have at least the wanted Jaccard similarity."""
    # One side is joined as text: its shingles would take several times the room in the second shuffle.
    both = pairs.join(texts.select(F.col("number").alias("a"), F.col("line").alias("a_line")), "a").join(
        texts.select(F.col("number").alias("b"), _shingles(F.col("line")).alias("b_shingles")), "b")
    # The lambda variable keeps the shingles, so that they are computed once.
    alike = F.exists(F.array(_shingles(F.col("a_line"))), lambda shingles: F.size(
        F.array_intersect(shingles, "b_shingles")) >= SIMILARITY * F.size(F.array_union(shingles, "b_shingles")))
    return both.where(alike).select("a", "b")


def _apart(signed: DataFrame, groups: DataFrame) -> DataFrame:
    """Lines of the bands that have pairs left to compare, with their group: ``number, group``.

    A band whose lines are all in one group needs no further comparison.
    """
    members = staged(signed.select("number", "least").join(groups, F.col("number") == F.col("node"), "left").select(
        "number", F.coalesce("component", "number").alias("group"), F.inline(_bands())).drop("rest"), "members")
    bands = members.groupBy("band").agg(
        F.count(F.lit(1)).alias("lines"), F.min("group").alias("low"), F.max("group").alias("high")).where(
        (F.col("lines") > NEIGHBOURS + 2) & (F.col("low") < F.col("high"))).select("band")
    return staged(members.join(bands, "band", "left_semi").select("number", "group").distinct(), "apart")


def _rare_shingles(texts: DataFrame, apart: DataFrame) -> DataFrame:
    """The rarest shingles of each line, as many as it takes to share one with every similar line.

    Of two similar lines, the rarest shingle that both have is among the first fifth of the longer one
    and the first ninth of the shorter one (``short``), in any order that is the same for all lines.
    """
    # Dealt by line once, so that ranking a line's shingles needs no shuffle of them.
    shingles = texts.join(apart, "number").repartition("number").select(
        "number", "group", F.explode(F.array_distinct(_shingles(F.col("line")))).alias("shingle")).withColumn(
        "bucket", F.pmod("shingle", F.lit(COUNTED_BUCKETS)))
    counts = staged(shingles.groupBy("bucket").agg(F.count(F.lit(1)).alias("lines")), "shingle_counts")
    of_line = Window.partitionBy("number")
    ranked = shingles.join(F.broadcast(counts), "bucket").select(
        "number", "group", "shingle", "lines",
        F.row_number().over(of_line.orderBy("lines", "shingle")).alias("rank"),
        F.count(F.lit(1)).over(of_line).alias("size"))

    def within(share: float) -> Column:
        """Whether fewer than ``share`` of the line's shingles come from this one on."""
        return F.col("rank") <= F.col("size") - F.ceil(F.col("size") * share - 1e-6) + 1

    # A shingle that only one line has links nothing.
    return staged(ranked.where(within(SIMILARITY) & (F.col("lines") > 1)).select(
        "number", "group", "shingle", "rank", "size",
        within(2 * SIMILARITY / (1 + SIMILARITY)).alias("short")), "rare_shingles")


def _pairs_between_groups(rare: DataFrame) -> DataFrame:
    """All pairs of lines from different groups that can be similar by their rare shingles.

    Among the lines with a shingle, those of its largest group are not compared to each other.
    """
    main = rare.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("lines")).groupBy("shingle").agg(
        F.max_by("group", "lines").alias("main"), F.count(F.lit(1)).alias("groups")).where(
        F.col("groups") > 1).drop("groups")
    rare = staged(rare.join(main, "shingle").withColumn("in_main", F.col("group") == F.col("main")).drop("main"),
                  "shared_shingles")
    shorter = rare.where("short").select(
        "shingle", F.col("in_main").cast("int").alias("side"), F.struct("size", "number", "rank", "group").alias("x"))
    longer = rare.select("shingle", F.explode(F.when(F.col("in_main"), F.array(F.lit(0))).otherwise(
        F.array(F.lit(0), F.lit(1)))).alias("side"), F.struct("size", "number", "rank", "group").alias("y"))
    size = {side: F.col(f"{side}.size") for side in "xy"}
    # What both can still share from this shingle on.
    shared = 1 + F.least(*[size[side] - F.col(f"{side}.rank") for side in "xy"])
    return shorter.join(longer, ["shingle", "side"]).where(
        (F.col("x.group") != F.col("y.group")) & (F.struct("x.size", "x.number") < F.struct("y.size", "y.number"))
        & (size["x"] >= SIMILARITY * size["y"] - 1e-6)
        & (shared >= SIMILARITY / (1 + SIMILARITY) * (size["x"] + size["y"]) - 1e-6)).select(
        F.col("x.number").alias("a"), F.col("y.number").alias("b")).distinct()


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups(node, component)`` after further ``links(a, b)``."""
    return staged(connected_components(links.unionByName(
        groups.select(F.col("node").alias("a"), F.col("component").alias("b")))), "line_groups")


def _groups(lines: DataFrame, signed: DataFrame) -> DataFrame:
    """The group of each line that is linked to another: ``node, component``."""
    pairs = _candidates(signed)
    numbers = pairs.select(F.explode(F.array("a", "b")).alias("number")).distinct()
    groups = staged(connected_components(_alike(pairs, _texts(lines, signed, numbers))), "line_groups")
    apart = _apart(signed, groups)
    if apart.isEmpty():
        return groups
    texts = _texts(lines, signed, apart.select("number"))
    pairs = staged(_pairs_between_groups(_rare_shingles(texts, apart)), "candidates")
    return _merged(groups, _alike(pairs, texts))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The places of lines that repeat an earlier one: ``doc_id, line_no`` (from 0).

    Of a group of linked lines the first by ``doc_id`` and place stays; a null ``doc_id`` comes last.
    Case and outer blanks do not count.
    """
    lines = _lines(docs)
    signed = _signed(lines)
    groups = _groups(lines, signed)
    # A line without links that occurs once repeats nothing.
    grouped = staged(signed.join(groups, F.col("number") == F.col("node"), "left").where(
        F.col("component").isNotNull() | (F.col("places") > 1)).select(
        "key", F.col("key").alias("of"), F.col("key2").alias("of2"),
        F.coalesce("component", "number").alias("group")), "groups")
    # Joined with an extra hash, so that adaptive execution can split a line that very many documents have.
    places = staged(_probably_in(lines.select("doc_id", "line_no", "key", "key2"), grouped).join(
        grouped.drop("key").withColumn("of_hash", F.xxhash64("of", "of2")),
        (F.xxhash64("key", "key2") == F.col("of_hash")) & (F.col("key") == F.col("of"))
        & (F.col("key2") == F.col("of2"))).select("doc_id", "line_no", "group"), "places")
    first = places.groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "line_no")).alias("first"),
        F.count(F.lit(1)).alias("places")).where(F.col("places") > 1).select(
        F.col("group").alias("of_group"), F.xxhash64("group").alias("group_hash"), "first")
    again = places.join(first, (F.xxhash64("group") == F.col("group_hash")) & (F.col("group") == F.col("of_group")))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("line_no") == F.col("first.line_no"))
    return again.where(~stays).select("doc_id", "line_no")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated lines cut from ``text``; the columns are those of ``docs``.

    Every document stays, even if no line of it does. Lines of one or two short words and null texts are left
    alone. Rows that repeat a ``doc_id`` count as one document: they lose the same lines, and none to
    each other.
    """
    cut = repeated_lines(docs).groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.collect_set("line_no").alias("cut_lines"))
    rows = docs.select(F.struct("*").alias("doc")).join(cut, F.col("doc.doc_id").eqNullSafe(F.col("cut_id")), "left")
    left = F.array_join(F.filter(F.split("doc.text", "\n"), lambda _, at: ~F.array_contains("cut_lines", at)), "\n")
    text = F.when(F.col("cut_lines").isNull(), F.col("doc.text")).otherwise(left)
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
