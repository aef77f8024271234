"""Column rules on small hand-built rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from tillroll.functions import labels as L
from tillroll.functions import repair as RP
from tillroll.functions import rules as R
from tillroll.functions.text import missing_or_text, strip_ws

U = "123e4567-e89b-12d3-a456-426614174000"


def values(spark, items, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_uuid(spark):
    good = [U, U.upper(), U.replace("-", ""), "{" + U + "}", "urn:uuid:" + U, "--" + U]
    bad = [" " + U, U + "#", U[:-1], None, "not-a-uuid", "NA", "0"]
    assert values(spark, good, R.is_uuid) == [True] * len(good)
    assert values(spark, bad, R.is_uuid) == [False] * len(bad)


def test_email(spark):
    assert values(spark, ["a@b.c", "a b@c d.e", "a@b.c@d"], R.is_email) == [True] * 3
    assert values(spark, ["a@@b.c", "a@b", "@b.c", "a@b.", None, "N/A"], R.is_email) == [False] * 6


def test_phone(spark):
    arabic = "".join(chr(0x660 + d) for d in range(10))
    assert values(spark, ["0123456789", "0123456789\n", arabic], R.is_phone) == [True] * 3
    assert values(spark, ["0123456789\r\n", "012-345-6789", "01234567890", None], R.is_phone) == [False] * 4


def test_number(spark):
    ok = ["12.5", " 7 ", "1e3", "+3", ".5", "5."]
    assert values(spark, ok, R.to_number) == [12.5, 7.0, 1000.0, 3.0, 0.5, 5.0]
    bad = ["1d", "1f", "0x1p3", "NaN", "1,200", "$5", "", "inf", "1e999", None]
    assert values(spark, bad, R.to_number) == [None] * len(bad)


def test_business_date(spark):
    import datetime as dt

    got = values(spark, ["x2024-02-29T10:00", "12024-01-059", "2023-02-29", "2024/01/05",
                         "2024-13-01 2024-01-01", "9999-01-01", "on 2024-03-01"], R.to_business_date)
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 1, 5), None, None, None, None, dt.date(2024, 3, 1)]


def test_not_blank_and_strip(spark):
    assert values(spark, [None, "NA", "  ", " \t", "x", " y "], missing_or_text) == [
        True, True, False, False, True, True]
    assert values(spark, ["　 ab \u0085", "\x1cz\x1f"], strip_ws) == ["ab", "z"]


def test_repair_text(spark):
    assert values(spark, ["  Fed#Ex ", "# UPS", "a@b.c", "café", None], RP.scrub) == ["FedEx", " UPS", "abc", "caf", None]
    carriers = ["FEDEX", " ups! ", "-fedex", "--DHL", "# ups", "Royal Mail"]
    assert values(spark, carriers, lambda c: RP.standardize_carrier(RP.scrub(c))) == [
        "FedEx", "UPS", "fedex", "DHL", " ups", "Royal Mail"]
    dates = ["2024-01-05", "2024-01-05123", "2024-01-05 10:30:45", "2024-01-05 10:30:45.123", "2024-01-05T10:30:45"]
    assert values(spark, dates, lambda c: RP.repair_date_text(RP.scrub(c))) == [
        "2024-01-05", "2024-01-05", "2024-01-05 10:30", "2024-01-05 10:30:45", "2024-01-0510:30"]


@pytest.mark.parametrize("text,amount", [
    ("12.34", 1234.0), ("$1,234.50", 123450.0), ("12.34x", 1234.0), ("-5.00", -500.0), ("12.5", 125.0),
    ("12", 12.0), ("12.34xy", None), ("31.40 USD", None),
])
def test_repair_amount(spark, text, amount):
    assert values(spark, [text], lambda c: RP.repair_amount(RP.scrub(c))) == [amount]


def test_labels(spark):
    df = spark.createDataFrame([(1234.0, 0.25, 1234.5)], "a double, b double, c double")
    row = df.select(L.thousands(F.col("a")), L.percent_one_decimal(F.col("b")), L.dollars(F.col("c"))).first()
    assert tuple(row) == ("1,234", "0.2%", "$1,234.50")


def test_scrub_keeps_clean_texts_and_repairs_all_others(spark):
    clean = ["2024-05-01 10:00", "a  b", "-fedex", "a/b:c"]
    assert values(spark, clean, RP.scrub) == clean
    dirty = [" a  b ", "\ta\tb\n", ". a", "a .", " é ", " ", "12.34", None, "NaN"]
    assert values(spark, dirty, RP.scrub) == ["a  b", "ab", " a", "a ", "", "", "1234", None, None]


def test_uuid_takes_hex_digits_only(spark):
    bad = ["é" * 32, "é" * 16, "0" * 31 + "g", "0" * 31 + "é", "0" * 33]
    assert values(spark, [*bad, "aF" * 16], R.is_uuid) == [False] * len(bad) + [True]
