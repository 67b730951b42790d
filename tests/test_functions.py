import datetime as dt

from pyspark.sql import functions as F

from marketfold.functions import clean_symbol, exchange_date, format_date, parse_date


def test_dates_round_trip_through_text(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2),), (dt.date(2024, 12, 31),), (None,)], "d date")
    out = df.select(format_date("d").alias("s")).select("s", parse_date("s").alias("back")).collect()
    assert [r["s"] for r in out] == ["2024-01-02", "2024-12-31", None]
    assert [r["back"] for r in out] == [dt.date(2024, 1, 2), dt.date(2024, 12, 31), None]
    bad = spark.createDataFrame([("31/12/2024",)], "s string").select(parse_date("s")).first()[0]
    assert bad is None


def test_exchange_date_uses_new_york_time(spark):
    # 03:30 UTC on 2 January is still 1 January in New York; 05:00 UTC is 2 January.
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 3, 30),), (dt.datetime(2024, 1, 2, 5, 0),), (dt.datetime(2024, 7, 2, 3, 59),)],
        "t timestamp",
    )
    got = [r[0] for r in df.select(exchange_date("t")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 7, 1)]


def test_symbols_are_trimmed_and_upper_cased(spark):
    df = spark.createDataFrame([(" abc",), ("XYZ ",), ("  ",), ("Mixed ",)], "s string")
    got = [r[0] for r in df.select(clean_symbol("s")).collect()]
    assert got == ["ABC", "XYZ", "", "MIXED"]
    assert df.select(F.count(F.lit(1))).first()[0] == 4
