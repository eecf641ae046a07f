"""Column functions on small rows built here, odd values included."""

from datetime import datetime

from pyspark.sql import functions as F

from skyboard.functions import derive, nested
from skyboard.functions.times import desk_relative, feed_time, live_relative, report_countdown

AS_OF = datetime(2026, 3, 15, 15, 0, 0)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_feed_time_accepts_only_the_exact_form(spark):
    texts = ["2026-03-15 15:00:00", "2026-03-15", "2026-03-15T15:00:00", "", "TBD", None, "2026-02-30 10:00:00",
             " 2026-03-15 15:00:00", "N/A"]
    got = _one(spark, [(t,) for t in texts], "t string", feed_time("t"))
    assert got[0] == datetime(2026, 3, 15, 15, 0, 0)
    assert got[1:] == [None] * 8


def test_live_relative_examples(spark):
    cases = {
        "2026-03-15 15:00:30": "in 0m",
        "2026-03-15 15:00:00": "0m ago",
        "2026-03-15 13:59:00": "1h 1m ago",
        "2026-03-16 16:00:00": "in 25h 0m",
        "2026-03-15 15:05:00": "in 5m",
        "2026-03-15 14:55:00": "5m ago",
        "bad": None,
    }
    rows = [(k,) for k in cases]
    got = _one(spark, rows, "t string", live_relative(feed_time("t"), F.lit(AS_OF).cast("timestamp_ntz")))
    assert got == list(cases.values())


def test_desk_relative_and_countdown(spark):
    rows = [("2026-03-15 16:05:00",), ("2026-03-15 15:00:00",), ("2026-03-15 13:54:00",)]
    clock = F.lit(AS_OF).cast("timestamp_ntz")
    desk = _one(spark, rows, "t string", desk_relative(feed_time("t"), clock))
    assert desk == ["03/15 16:05 In 1:05", "03/15 15:00 In 0:00", "03/15 13:54 1:06 ago"]
    report = _one(spark, rows, "t string", report_countdown(feed_time("t"), clock))
    assert report == ["In 01:05", "In 00:00", " 01:06 Ago"]


def test_codeshares_and_claims(spark):
    schema = "cs array<struct<IATA:string,flightnumber:string>>, a string, b string, c string"
    rows = [
        ([("LH", "9"), ("", "1"), ("OS", None), ("LH", "9")], "18", "2", "18"),
        (None, None, "", " "),
        ([], "3", None, None),
    ]
    got = spark.createDataFrame(rows, schema).select(
        nested.codeshares_complete("cs").alias("x"),
        nested.codeshares_all("cs", " ").alias("y"),
        nested.merged_claims("a", "b", "c").alias("z"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("LH9, LH9", "LH9 1 OS LH9", "18,2"),
        ("", "", " "),
        ("", "", "3"),
    ]


def test_aircraft_from_object_list_or_junk(spark):
    rows = [('{"aircraft_code": "A320", "tail_number": "N1"}',), ('[{"aircraft_code": "B738"}]',), ("[]",),
            (None,), ("{not json",)]
    got = _one(spark, rows, "a string", nested.aircraft("a")["aircraft_code"])
    assert got == ["A320", "B738", None, None, None]


def test_carousel_rules(spark):
    schema = "baggage string, claim string, claim1 string, claim2 string"
    rows = [(None, "", "3", None), ("", None, "", "7"), ("12", "5", "1", "2"), ("", "", "", "")]
    got = spark.createDataFrame(rows, schema).select(derive.desk_carousel().alias("c")).select(
        "c", derive.international_carousel(F.col("c")).alias("i")
    ).collect()
    assert [tuple(r) for r in got] == [("3", False), (",7", True), ("12", False), ("", False)]


def test_precleared_international_and_halls(spark):
    schema = "international bigint, dep_airport_code string, IATA string"
    rows = [(1, "YYZ", "UA"), (1, "FRA", "UA"), (1, "FRA", "ZZ"), (None, "FRA", "UA"), (None, "DUB", None)]
    intl = derive.precleared_international()
    iab = derive.iab_flag(intl)
    got = spark.createDataFrame(rows, schema).select(intl, iab, derive.fis_flag(iab)).collect()
    assert [tuple(r) for r in got] == [
        (0, False, False), (1, True, True), (1, True, False), (None, False, False), (0, False, False),
    ]
