"""Replacing personal data by surrogates of the same type and format.

Entities are found by patterns. Each distinct entity gets one surrogate, drawn with a secret key, so
that all its mentions stay recognisably the same person or device. A surrogate copies the form of what
it replaces: digits stay digits, letters keep their case and script, and separators stay where they
are; names keep their title and get a given name of its gender, and surnames grow as they run out. No two entities share a surrogate and
none gets the value of another real entity: candidates that collide are drawn again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetfold.llm.work import staged

TITLES = "Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Señor|Señora|Господин|Госпожа"
TITLE = rf"(?:{TITLES})\b\.? "
# Patterns by entity type, in the order in which they are tried at each position. Possessive
# quantifiers and the checks before and after a match keep the search linear on long runs.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,10}\p{L}{2,24}+",
    "ip": r"(?<![\p{L}\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
          r"(?![\p{L}\d]|\.\d)",
    "iban": r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])",
    "card": r"(?<![\p{L}\d-])\d{4}(?<gap>[ -]?)\d{4}\k<gap>\d{4}\k<gap>\d{1,7}(?![\p{L}\d]|-\d)"
            r"|(?<![\p{L}\d-])\d{4}(?<wide>[ -])\d{6}\k<wide>\d{5}(?![\p{L}\d]|-\d)",
    "ssn": r"(?<![\p{L}\d-])\d{3}-\d{2}-\d{4}(?![\p{L}\d]|-\d)",
    # International numbers in their usual groups, then in any; pairs of digits after a zero; other groups.
    "phone": r"(?<![\p{L}\d+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]"
             r"(?:\d{4}|\d{3}(?![ .-]\d))(?![\p{L}\d])"
             r"|(?<![\p{L}\d+])\+(?:\d{8,15}|\d(?:[ .()/-]{0,3}\d){7,14})(?![\p{L}\d])"
             r"|(?<![\p{L}\d+-])0\d(?<pair>[ .-])\d\d(?:\k<pair>\d\d){3}(?![\p{L}\d])"
             # Groups of three after a first digit other than zero are an amount, such as 12.500.000.
             r"|(?<![\p{L}\d+])(?<!\d[ .])(?![1-9]\d{0,2}(?:[ .]\d{3})++(?![ .-]?\d))(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\p{L}\d])",
    "name": rf"(?<![\p{{L}}\d]){TITLE}\p{{Lu}}\p{{L}}{{1,30}}+(?: \p{{Lu}}\p{{L}}{{1,30}}+)?",
}
# Most places in a text are ruled out by what every entity needs: a start outside a word, and there an address
# sign ahead, a digit, a bracket, a plus sign or a capital.
ANY_ENTITY = r"(?<![\p{L}\d])(?=[^\s@]{1,64}+@|[\d(+]|\p{Lu})(?:" + "|".join(PATTERNS.values()) + ")"
FEMALE_TITLES = ("Mrs", "Ms", "Frau", "Madame", "Señora", "Госпожа")
# Given names by gender and script, and syllables by script that surnames are made of.
GIVEN_NAMES = {
    ("male", "latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Leo", "Martin", "Paul"),
    ("female", "latin"): ("Anna", "Clara", "Elena", "Emma", "Julia", "Laura", "Marta", "Nina", "Rosa", "Vera"),
    ("male", "cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Иван", "Лев", "Максим", "Олег", "Павел", "Юрий"),
    ("female", "cyrillic"): ("Анна", "Вера", "Дарья", "Елена", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Юлия"),
}
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ha", "ke", "li", "mo", "nu", "pa", "re", "si", "to", "va", "we", "zo"),
    "cyrillic": ("ба", "ве", "ги", "до", "жа", "зе", "ки", "ло", "му", "на", "пе", "ри", "со", "та", "фе", "хо"),
}
# Alphabets from which a letter is replaced: the first one that contains it.
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïñòóôõöøùúûüýß",
             "абвгдежзийклмнопрстуфхцчшщъыьэюя", "αβγδεζηθικλμνξοπρστυφχψω", "0123456789")


def entity_type(mention: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(mention.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return F.coalesce(kind, F.lit("name"))


def _identity(kind: Column, mention: Column) -> Column:
    """What makes two mentions the same entity: numbers without separators, addresses without case."""
    numbers = F.regexp_replace(mention, r"[^\p{L}\p{N}]", "")
    return (F.when(kind.isin("iban", "card", "ssn", "phone"), numbers)
            .when(kind == "email", F.lower(mention)).otherwise(mention))


def _parts(kind: Column, mention: Column) -> Column:
    """The entities in a mention, each with the text before it: one, or the given name and the surname."""
    title = F.regexp_extract(mention, f"^{TITLE}", 0)
    words = F.split(F.regexp_replace(mention, f"^{TITLE}", ""), " ")

    def part(kind: Column | str, identity: Column, before: Column | str) -> Column:
        return F.struct(F.lit(kind).alias("kind") if isinstance(kind, str) else kind.alias("kind"),
                        identity.alias("identity"), F.lit(before).alias("before") if isinstance(before, str)
                        else before.alias("before"))

    return F.when(kind != "name", F.array(part(kind, _identity(kind, mention), ""))).when(
        F.size(words) == 1, F.array(part("name", words[0], title))).otherwise(
        F.array(part("given name", words[0], title), part("name", words[1], " ")))


def _pattern_with_names(found: Column) -> Column:
    """The pattern of all entities and of the names that ``found`` has with a title; null if there are none."""
    def named(pattern: str) -> Column:
        names = F.transform(found, lambda mention: F.regexp_extract(mention, f"^{TITLE}{pattern}$", 1))
        return F.array_join(F.array_distinct(F.filter(names, lambda name: name != "")), "|")

    surnames, given = named(r"(?:\p{L}+ )?(\p{L}+)"), named(r"(\p{L}+) \p{L}+")
    return F.when(surnames != "", F.concat(
        F.lit(ANY_ENTITY + r"|(?<![\p{L}\d])"), F.when(given != "", F.concat(F.lit("(?:(?:"), given, F.lit(") )?"))).otherwise(""),
        F.lit("(?:"), surnames, F.lit(r")(?![\p{L}\d])")))


def _number(stream: Column, at: Column | int, below: int) -> Column:
    """A number under ``below`` from the four hex digits at position ``at`` of an endless stream."""
    start = (F.lit(at) - 1) * 4 % 60 + 1
    return (F.conv(F.substring(stream, start, F.lit(4)), 16, 10).cast("int") % below)


def _pick(values: tuple[str, ...], number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), number + 1)


def _letters(text: Column, stream: Column) -> Column:
    """Each letter and digit replaced by another of its alphabet; the rest stays."""
    def other(char: Column, at: Column) -> Column:
        out = char
        for alphabet in reversed(ALPHABETS):
            new = F.substring(F.lit(alphabet), _number(stream, at + 1, len(alphabet)) + 1, F.lit(1))
            out = F.when(F.contains(F.lit(alphabet), char), new).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _draw(kind: Column, identity: Column, female: Column, key: str, attempt: Column) -> Column:
    """The surrogate of an entity: a whole text for addresses and names, else digits and letters."""
    seed = F.concat_ws("\x1f", F.lit(key), kind, identity, attempt.cast("string"))
    stream = F.sha2(seed, 256)
    octets = F.concat_ws(".", *[(_number(stream, i, 254) + 1).cast("string") for i in range(1, 5)])

    def name(script: str) -> tuple[Column, Column]:
        """A given name and a surname. Both get longer with each redraw, so that there are always enough."""
        def given(i: Column) -> Column:
            return F.when(female, _pick(GIVEN_NAMES["female", script], _number(stream, i, 10))).otherwise(
                _pick(GIVEN_NAMES["male", script], _number(stream, i, 10)))

        syllables = F.transform(F.sequence(F.lit(1), attempt + 4),
                                lambda i: _pick(SYLLABLES[script], _number(stream, i, 16)))
        return (F.array_join(F.transform(F.sequence(F.lit(1), attempt + 1), given), "-"),
                F.initcap(F.array_join(syllables, "")))

    cyrillic = identity.rlike(r"^\p{IsCyrillic}")
    given, surname = (F.when(cyrillic, a).otherwise(b) for a, b in zip(name("cyrillic"), name("latin")))
    ending = F.regexp_extract(identity, r"\.\p{L}+$", 0)
    email = F.concat(_letters(F.regexp_replace(identity, r"\.\p{L}+$", ""), stream), ending)
    return (F.when(kind == "ip", octets).when(kind == "name", surname)
            .when(kind == "given name", given).when(kind == "email", email)
            .otherwise(_letters(F.lower(identity), stream)))


def _in_form_of(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The surrogate with the separators and capitals of the mention."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(done: Column, char: Column) -> Column:
        new = F.substring(surrogate, done["next"], F.lit(1))
        new = F.when(char.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)
        skip = ~kind.eqNullSafe(F.lit("email")) & ~char.rlike(r"[\p{L}\p{N}]")
        return F.struct(F.concat(done["text"], F.when(skip, char).otherwise(new)).alias("text"),
                        (done["next"] + F.when(skip, 0).otherwise(1)).alias("next"))

    return F.when(kind.isin("ip", "name", "given name"), surrogate).otherwise(
        F.aggregate(F.split(mention, ""), start, put)["text"])


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each row of ``entities(kind, identity, female)``, all of them different.

    An entity whose candidate another one has, or which is itself a real entity, draws again; who drew
    first keeps it. The rounds end when no candidate collides.
    """
    drawn = entities.select("kind", "identity", "female", F.lit(0).alias("attempt"))
    real = entities.select("kind", F.lower("identity").alias("surrogate")).distinct().withColumn(
        "real", F.lit(True))
    while True:
        drawn = staged(drawn.select("kind", "identity", "female", "attempt", _draw(
            F.col("kind"), F.col("identity"), F.col("female"), key, F.col("attempt")).alias("surrogate")), "surrogates")
        owners = drawn.groupBy("kind", F.lower("surrogate").alias("surrogate")).agg(
            F.min(F.struct("attempt", "identity"))["identity"].alias("owner"), F.count(F.lit(1)).alias("n"))
        taken = staged(owners.join(real, ["kind", "surrogate"], "left").where(
            (F.col("n") > 1) | F.col("real")).select(
            F.col("kind").alias("of_kind"), F.col("surrogate").alias("of"),
            F.when(F.col("real").isNull(), F.col("owner")).alias("owner")), "collisions")
        if taken.isEmpty():
            return drawn.select("kind", "identity", "surrogate")
        again = F.col("of").isNotNull() & ~F.col("identity").eqNullSafe(F.col("owner"))
        drawn = drawn.join(taken, (F.col("kind") == F.col("of_kind"))
                           & (F.lower("surrogate") == F.col("of")), "left").select(
            "kind", "identity", "female", (F.col("attempt") + again.cast("int")).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every personal entity in ``text`` replaced, and an array ``entity_kinds``.

    Returns one row per row of ``docs`` with its columns in their order (a column that is itself called
    ``entity_kinds`` gives way). ``entity_kinds`` lists the types found, in the order of the text. A null
    text stays null, and texts without entities are unchanged. The same key gives the same surrogates as
    long as the same entities are there to collide with.
    """
    text = F.col("doc.text")
    titled = F.coalesce(F.regexp_extract_all(text, F.lit(ANY_ENTITY), F.lit(0)), F.array().cast("array<string>"))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("titled", titled).withColumn(
        "pattern", _pattern_with_names(F.col("titled"))).withColumn("found", F.when(
            F.col("pattern").isNull(), F.col("titled")).otherwise(F.regexp_extract_all(text, "pattern", F.lit(0))))
    # The key of a text; without entities a text needs none, so its rows are never brought together.
    rows = rows.withColumn("text_key", F.when(F.size("found") > 0, F.unhex(F.sha2(text, 256))))

    at_place = rows.where(F.col("text_key").isNotNull()).select(
        "text_key", F.posexplode("found").alias("place", "mention")).distinct()
    at_place = at_place.withColumn("type", entity_type(F.col("mention")))
    at_place = staged(at_place.select("text_key", "place", "mention", "type", F.posexplode(
        _parts(F.col("type"), F.col("mention"))).alias("part", "entity")).select(
        "text_key", "place", "part", "mention", "type", "entity.*"), "mentions")
    female = F.regexp_replace("before", r"\.? $", "").isin(*FEMALE_TITLES)
    drawn = draw_surrogates(at_place.groupBy("kind", "identity").agg(F.max(female).alias("female")), key).select(
        F.col("kind").alias("of_kind"), F.col("identity").alias("of"), "surrogate",
        F.xxhash64("kind", "identity").alias("of_hash"))
    # Hashes as extra join keys let adaptive execution split an entity or a text that very many share.
    replaced = at_place.join(drawn, (F.xxhash64("kind", "identity") == F.col("of_hash"))
                             & (F.col("kind") == F.col("of_kind")) & (F.col("identity") == F.col("of")))
    new = F.concat("before", _in_form_of(F.col("mention"), F.col("kind"), F.col("surrogate")))
    replaced = replaced.groupBy("text_key", "place", "type").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("part", new.alias("new"))))["new"], "").alias("new"))
    in_text = replaced.groupBy(F.col("text_key").alias("of_text")).agg(F.sort_array(F.collect_list(
        F.struct("place", F.col("type").alias("kind"), "new"))).alias("new")).withColumn("text_hash", F.xxhash64("of_text"))

    changed = rows.where(F.col("text_key").isNotNull()).join(
        in_text, (F.xxhash64("text_key") == F.col("text_hash")) & (F.col("text_key") == F.col("of_text")))
    between = F.when(F.col("pattern").isNull(), F.split(text, ANY_ENTITY, -1)).otherwise(
        F.split(text, F.col("pattern"), -1))
    new_text = F.array_join(F.zip_with(between, F.col("new.new"), lambda a, b: F.concat(
        a, F.coalesce(b, F.lit("")))), "")

    def result(rows: DataFrame, text: Column, kinds: Column) -> DataFrame:
        return rows.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c)
                             for c in docs.columns if c != "entity_kinds"], kinds.alias("entity_kinds"))

    untouched = rows.where(F.col("text_key").isNull())
    return result(changed, new_text, F.col("new.kind")).unionByName(
        result(untouched, text, F.array().cast("array<string>")))
