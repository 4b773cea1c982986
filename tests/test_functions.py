"""Edge cases of the column expressions."""

from decimal import Decimal

from pyspark.sql import functions as F

from zonestats.functions.text import coordinate_key, parse_decimal, strip_quotes, utc_month, zip5


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_parse_decimal(spark):
    values = ["g", "", "NaN", " 1.5 ", "1e2", "-.5", "5.", "0x10", "1.5d", "Infinity", None, "1e999", "\t7\n"]
    assert _one(spark, parse_decimal("v"), values) == [
        None, None, None, 1.5, 100.0, -0.5, 5.0, None, None, None, None, None, 7.0
    ]


def test_coordinate_key(spark):
    values = [Decimal("33.4012"), Decimal("33.999"), Decimal("33.455"), Decimal("-117.1593"),
              Decimal("32.715"), Decimal("32.7012"), None]
    got = _one(spark, coordinate_key("v"), values, "v decimal(9,6)")
    assert got == ["33.4", "34.0", "33.46", "-117.16", "32.72", "32.7", None]


def test_strip_quotes_and_zip5(spark):
    assert _one(spark, strip_quotes("v"), ['  "93101" ', '" "', "x"]) == ["93101", " ", "x"]
    assert _one(spark, zip5("v"), [0, 501, 93101, None], "v int") == ["00000", "00501", "93101", None]


def test_utc_month_ignores_session_zone(spark):
    import datetime

    ts = datetime.datetime(2015, 3, 31, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(utc_month("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == datetime.date(2015, 3, 1)
    assert df.select(F.lit(1)).count() == 1


def _python_parse(text):
    import math
    import re

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def test_parse_decimal_matches_python_on_random_text(spark):
    import random

    rng = random.Random(17)
    alphabet = "0123456789.eE+- \tx"
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    values += ["1e400", "-1e400", "00.50", "+.5e-3", " 7 ", "1.5.2", "e5", "."]
    got = _one(spark, parse_decimal("v"), values)
    for text, g in zip(values, got):
        assert g == _python_parse(text), text


def test_coordinate_key_matches_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP

    rng = random.Random(23)
    values = [Decimal(rng.randint(-180_000_000, 180_000_000)).scaleb(-6) for _ in range(2000)]
    values += [Decimal("32.745000"), Decimal("-32.745000"), Decimal("0.005000"), Decimal("-0.004999")]
    got = _one(spark, coordinate_key("v"), values, "v decimal(9,6)")
    for v, g in zip(values, got):
        q = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        text = format(q, "f")
        if text.endswith("0"):
            text = text[:-1]
        if text in ("-0.0",):
            text = "0.0"
        assert g == text, (v, g, text)
