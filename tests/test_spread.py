"""Joins that split frequent keys return the same rows as plain ones."""

from marketfold.operators.spread import spread_join


def test_equals_a_plain_join_and_splits_frequent_keys(spark):
    rows = spark.createDataFrame([(k, d) for k in ("hot", "warm", "cold", "alone") for d in range(5)], "tickr string, day int")
    requests = spark.createDataFrame([("hot", i) for i in range(900)] + [("warm", i) for i in range(100)] + [("cold", 1), ("unknown", 2)], "tickr string, portfolio_id int")
    got = spread_join(rows, requests, "tickr", most=100)
    assert got.columns == ["tickr", "day", "portfolio_id"]
    assert sorted(got.collect()) == sorted(rows.join(requests, "tickr").collect())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = spread_join(rows, requests, "tickr", most=100).rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(sizes) < 4000  # of 5005 rows, 4500 have the hot key
