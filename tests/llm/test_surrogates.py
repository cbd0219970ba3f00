"""All personal data here is made up for the tests."""

import re

from pyspark.sql import functions as F

from sheetfold.llm.surrogates import draw_surrogates, replace_personal_data
from tests.llm.frames import documents, odd_rows

TEXTS = [
    "Write to Ann.Lee5@Mail.example.com. Or call +1 (017) 555-7713, then ann.lee5@mail.example.com!",
    "Server 10.20.30.40 and card 4912 3456 7890 1234 or 4912345678901234; version 1.2.3.4.5 stays.",
    "Mrs. Anna Smith met Mr Jones and Госпожа Иванова. Account DE89 3704 0044 0532 0130 00, 123-45-6789.",
    "Call +1 (017) 555-7713 again. Nothing else: 2014, 3.14, a@b.",
]


def replaced(spark, texts):
    docs = documents(spark, [(i, t, "a") for i, t in enumerate(texts)])
    rows = replace_personal_data(docs, "secret").orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    return rows


def test_surrogates_keep_type_format_and_identity(spark):
    rows = replaced(spark, TEXTS)
    mail, other = re.findall(r"[\w.]+@[\w.]+\w", rows[0].text)
    assert re.fullmatch(r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@[A-Z][a-z]{3}\.[a-z]{7}\.com", mail)
    assert mail.lower() == other and mail.lower() != "ann.lee5@mail.example.com"
    phone = re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}", rows[0].text)[0]
    assert phone in rows[3].text and phone != "+1 (017) 555-7713"
    assert rows[3].text == TEXTS[3].replace("+1 (017) 555-7713", phone)
    spaced, plain = re.search(r"card ([\d ]{19}) or (\d{16});", rows[1].text).groups()
    assert spaced.replace(" ", "") == plain != "4912345678901234"
    assert "10.20.30.40" not in rows[1].text and "version 1.2.3.4.5 stays." in rows[1].text
    assert re.fullmatch(r"Mrs\. (Anna|Clara|Elena|Emma|Julia|Laura|Marta|Nina|Rosa|Vera) [A-Z][a-z]+ met Mr [A-Z][a-z]+ "
                        r"and Госпожа [А-Я][а-я]+\. Account [A-Z]{2}\d\d( \d{4}){4} \d\d, \d{3}-\d\d-\d{4}\.", rows[2].text)
    assert rows[2].entity_kinds == ["name", "name", "name", "iban", "ssn"]


def test_surrogates_stay_distinct_when_the_format_is_small(spark):
    # Two digits leave room for a hundred surrogates, so sixty entities collide often.
    entities = spark.range(60).select(F.lit("phone").alias("kind"), F.lpad(F.col("id").cast("string"), 2, "0").alias("identity"),
                                 F.lit(False).alias("female"))
    few = spark.range(300).select(F.lit("phone").alias("kind"), F.lpad(F.col("id").cast("string"), 3, "0").alias("identity"),
                                 F.lit(False).alias("female"))
    for table, count in ((entities.limit(40), 40), (few, 300)):
        drawn = draw_surrogates(table, "secret").collect()
        real = {r.identity for r in drawn}
        assert len(drawn) == count == len({r.surrogate for r in drawn})
        assert not real & {r.surrogate for r in drawn}


def test_surnames_do_not_run_out(spark):
    # Four syllables make 65,536 surnames.
    letters = F.translate(F.lpad(F.col("id").cast("string"), 5, "0"), "0123456789", "qwrtypsdfg")
    names = spark.range(70000).select(F.lit("name").alias("kind"), F.concat(F.lit("X"), letters).alias("identity"),
                                    F.lit(False).alias("female"))
    drawn = draw_surrogates(names, "secret")
    assert drawn.agg(F.count_distinct("surrogate")).first()[0] == 70000
    assert drawn.where(~F.col("surrogate").rlike("^[A-Z][a-z]+$")).isEmpty()


def test_phone_and_card_numbers_in_other_groups(spark):
    numbers = ["+442071838750", "+33 1 23 45 67 89", "01 23 45 67 89", "+49 30 12345678", "+49 89 123 456 78",
               "+44 (0)20 7183 8750", "01.23.45.67.89", "3782 822463 10005", "3782-822463-10005"]
    rows = replaced(spark, [f"Use {n}, please, by 2014." for n in numbers])
    for number, row in zip(numbers, rows):
        assert row.entity_kinds == ["card" if number.startswith("3782") else "phone"]
        new = re.fullmatch(r"Use (.+), please, by 2014\.", row.text)[1]
        assert new != number and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", number)


def test_amounts_stay(spark):
    texts = ["Sold 12.500.000 and 10 000 000 m3, 1 234 567,89 in all; 123.456.789 or 5.000 more, 100 200 300."]
    row, = replaced(spark, texts)
    assert (row.text, row.entity_kinds) == (texts[0], [])


def test_people_keep_their_names_apart_and_together(spark):
    first, second = replaced(spark, [
        "Mr. Jones met Mrs Mary Jones. Mr Jones and Mr John Jones left; later Mary Jones and Jones wrote to Mr. John Smith.",
        "Jones and Mary stay here, as nothing says that they are people."])
    new = re.fullmatch(r"Mr\. (\w+) met Mrs (\S+) (\w+)\. Mr (\w+) and Mr (\S+) (\w+) left; later (\S+) (\w+) and (\w+) "
                       r"wrote to Mr\. (\S+) (\w+)\.", first.text).groups()
    jones, mary, john, smith = new[0], new[1], new[4], new[10]
    assert new == (jones, mary, jones, jones, john, jones, mary, jones, jones, john, smith)
    assert len({jones, mary, john, smith, "Jones", "Mary", "John", "Smith"}) == 8
    assert first.entity_kinds == ["name"] * 7
    assert second.text.startswith("Jones and Mary stay")


def test_key_decides_the_surrogates(spark):
    docs = documents(spark, [(1, TEXTS[0], "a")])
    one, same, two = (replace_personal_data(docs, k).first().text for k in ("k1", "k1", "k2"))
    assert one == same != two


def test_odd_rows_and_empty_table(spark):
    docs = documents(spark, odd_rows() + [(500, TEXTS[0] * 400, "a"), (501, "a@" * 20000 + "1." * 20000, None)])
    rows = replace_personal_data(docs, "secret")
    assert rows.columns == [*docs.columns, "entity_kinds"]
    assert rows.count() == docs.count()
    assert rows.where("text is null").count() == docs.where("text is null").count()
    assert replace_personal_data(documents(spark, []), "secret").collect() == []
