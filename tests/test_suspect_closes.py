import datetime as dt

from marketfold.operators.bars import flag_suspect_closes


def reasons(spark, closes):
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(i), float(c)) for i, c in enumerate(closes)]
    flagged = flag_suspect_closes(spark.createDataFrame(rows, "tickr string, date date, close double"))
    return [r.reason for r in flagged.orderBy("date").collect()]


def test_spikes_and_jumps(spark):
    # Made-up closes.
    assert reasons(spark, [10, 1000, 11]) == [None, "spike", None]
    assert reasons(spark, [10, 11, 1000]) == [None, None, "spike"]
    assert reasons(spark, [1, 100, 101, 99]) == ["spike", None, None, None]
    assert reasons(spark, [10, 11, 110, 112]) == [None, None, None, None]  # a lasting jump of tenfold
    assert reasons(spark, [10, 0, 1000, -1, 10]) == [None, "not_positive", "spike", "not_positive", None]
    assert reasons(spark, [10, 1000]) == [None, None]
