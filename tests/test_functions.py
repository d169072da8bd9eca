"""Column functions on small rows, including bad text, NULLs and rounding ties."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from silverline import functions as S


def test_strip_suffix_and_number_parsing(spark):
    df = spark.createDataFrame([("+0123,1",), ("-0032,A",), ("+9999,9",), ("bad,1",), ("nan,1",),
                                ("",), ("+12",), (None,), ("inf,1",)], "t string")
    out = df.select(S.to_number_or_null(S.strip_suffix("t", 2)).alias("v")).collect()
    assert [r.v for r in out] == [123.0, -32.0, 9999.0, None, None, None, None, None, None]


def test_short_text_strips_to_empty(spark):
    df = spark.createDataFrame([("a",), ("ab",), ("abc",)], "t string")
    assert [r.v for r in df.select(S.strip_suffix("t", 2).alias("v")).collect()] == ["", "", "a"]


def test_utc_parsing_ignores_session_zone(spark):
    df = spark.createDataFrame([("2023-08-27T11:20:00",), ("2023-02-30T11:20:00",), ("not-a-date",),
                                ("2023-08-27T11:20",)], "s string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = df.select(F.unix_seconds(S.parse_utc_timestamp("s", "yyyy-MM-dd'T'HH:mm:ss")).alias("u"),
                        S.utc_date(S.parse_utc_timestamp("s", "yyyy-MM-dd'T'HH:mm:ss")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = int(dt.datetime(2023, 8, 27, 11, 20, tzinfo=dt.timezone.utc).timestamp())
    assert out[0].u == expected and out[0].d == dt.date(2023, 8, 27)
    assert [r.u for r in out[1:]] == [None, None, None]


def test_text_date_rejects_impossible_dates(spark):
    df = spark.createDataFrame([("2020-02-29",), ("2019-02-29",), ("2019-13-45",), ("N/A",), ("",),
                                ("2019-3-4",), (None,)], "s string")
    out = [r.d for r in df.select(S.text_date("s").alias("d")).collect()]
    assert out == [dt.date(2020, 2, 29), None, None, None, None, None, None]


def test_date_and_hour_from_text(spark):
    df = spark.createDataFrame([("2025-03-01 08:15:00",), ("2025-03-01 24:00:00",), ("garbage",)], "s string")
    d, h = S.date_and_hour("s")
    out = df.select(d.alias("d"), h.alias("h")).collect()
    assert (out[0].d, out[0].h) == (dt.date(2025, 3, 1), 8)
    assert (out[1].d, out[1].h) == (None, None)
    assert (out[2].d, out[2].h) == (None, None)


def test_weekday_name_and_order(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    out = df.select(S.weekday_name("d").alias("n"), S.day_order("d").alias("o")).collect()
    assert [(r.n, r.o) for r in out] == [("Monday", 1), ("Sunday", 7)]


def test_days_between_is_inclusive_and_empty_when_reversed(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 1), dt.date(2022, 1, 3)),
                                (dt.date(2022, 1, 5), dt.date(2022, 1, 1))], "a date, b date")
    out = [r.n for r in df.select(F.size(S.days_between("a", "b")).alias("n")).collect()]
    assert out == [3, 0]


def test_is_non_empty(spark):
    df = spark.createDataFrame([(["a"],), ([],), (None,)], "c array<string>")
    assert [r.v for r in df.select(S.is_non_empty("c").alias("v")).collect()] == [True, False, False]


def test_round_ratio_half_up_is_exact(spark):
    # 1/8 = 0.125 is a tie at 2 places; 56.125 too; negative ties go away from zero.
    df = spark.createDataFrame([(1, 8), (449, 8), (-1, 8), (2, 3), (5, 0), (None, 3)], "n long, d long")
    out = [r.v for r in df.select(S.round_ratio_half_up("n", "d", 2).alias("v")).collect()]
    assert out == [0.13, 56.13, -0.13, 0.67, None, None]


def test_json_decode_keeps_partial_types_but_not_truncated_text(spark):
    # Made-up messages for the test: one good, one with a wrongly typed field, one truncated.
    df = spark.createDataFrame([('{"a": 1, "b": "x"}',), ('{"a": "one", "b": "x"}',),
                                ('{"a": 1, "b": "x',), ("[1, 2]",), (None,)], "v string")
    out = df.select(S.json_decode("v", "a INT, b STRING").alias("r")).select("r.a", "r.b").collect()
    assert [(r.a, r.b) for r in out] == [(1, "x"), (None, "x"), (None, None), (None, None), (None, None)]
    flags = [r.f for r in df.select(S.is_json_object("v").alias("f")).collect()]
    assert flags == [True, True, False, False, False]


def test_json_encode_writes_nulls(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert df.select(S.json_encode(["a", "b"]).alias("j")).first().j == '{"a":1,"b":null}'


def test_field_or_default(spark):
    df = spark.createDataFrame([({"s": "active"},), ({"s": None},), (None,)], "r struct<s: string>")
    out = [r.v for r in df.select(S.field_or_default("r", "s", "unknown").alias("v")).collect()]
    assert out == ["active", "unknown", "unknown"]


def test_round_ratio_matches_exact_decimal_rounding(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal
    from fractions import Fraction

    rnd = random.Random(11)
    pairs = [(rnd.randint(-10**12, 10**12), rnd.choice([1, 2, 3, 7, 8, 40, 400, 10**6 + 3, -8]))
             for _ in range(2000)]
    pairs += [(1, 8), (-1, 8), (5, 200), (-5, 200), (449, 8)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(S.round_ratio_half_up("n", "d", 2).alias("v")).collect()]

    def exact(n, d):
        q = Fraction(n, d)
        sign = -1 if q < 0 else 1
        mag = abs(q) * 100
        whole = int(mag)
        frac = mag - whole
        rounded = whole + (1 if frac >= Fraction(1, 2) else 0)
        return float(Decimal(sign * rounded).scaleb(-2).quantize(Decimal("0.01"), ROUND_HALF_UP))

    assert got == [exact(n, d) for n, d in pairs]
