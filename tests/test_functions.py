"""Column functions on small edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordersight.functions import display as D
from ordersight.functions import measures as M
from ordersight.functions import times as TM


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_parse_time_rejects_everything_but_the_exact_shape(spark):
    values = ["2022-02-28 12:00:00", "2022-02-30 12:00:00", "2021-02-29 00:00:00", "0000-00-00 00:00:00",
              "31/12/2022 10:00", "not-a-date", "N/A", "NULL", "", " 2022-01-01 10:00:00", "2022-01-01T10:00:00", None]
    got = _one(spark, TM.parse_time("s"), [(v,) for v in values], "s string")
    assert got[0] == dt.datetime(2022, 2, 28, 12)
    assert got[1:] == [None] * (len(values) - 1)


def test_whole_days_floor_and_ignore_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        rows = [("2017-10-14 01:00:00", "2017-10-15 00:30:00"), ("2018-01-31 23:00:00", "2018-02-10 08:00:00"),
                ("2018-02-01 12:00:00", "2018-02-01 06:00:00")]
        got = _one(spark, TM.whole_days(TM.parse_time("a"), TM.parse_time("b")), rows, "a string, b string")
        assert got == [0, 9, -1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_round_ratio_half_away(spark):
    rows = [(1005, 1000), (285, 1000), (-6, 4), (2, 3), (1, 0), (None, 3)]
    got = _one(spark, M.round_ratio_half_away("n", "d", 2), rows, "n long, d long")
    assert got == [1.01, 0.29, -1.5, 0.67, None, None]
    assert _one(spark, M.round_ratio_half_away("n", "d", 0), [(-6, 4)], "n long, d long") == [-2.0]


def test_flags(spark):
    rows = [(None, "delivered"), (None, "Delivered"), (None, None), (None, "canceled"), ("x", "canceled")]
    got = _one(spark, M.flag_pending(F.col("d"), F.col("s")), rows, "d string, s string")
    assert got == [0, 1, 1, 0, 0]


def test_display(spark):
    assert _one(spark, D.threshold_band("v", 10.0, 20.0), [(9.99,), (10.0,), (20.0,), (None,)], "v double") == [
        "green", "yellow", "red", None]
    money = _one(spark, D.money_text(F.col("v")), [("1234.125",), ("-5",), ("0.5",)], "v string")
    assert money == ["$1,234.13", "-$5.00", "$0.50"]
    dates = _one(spark, D.date_text("t"), [(dt.datetime(2018, 2, 3, 1),), (None,)], "t timestamp_ntz")
    assert dates == ["2/3/2018", "N/A"]
    assert _one(spark, D.abbreviate("s"), [("u1",)], "s string") == ["u1..."]
    assert _one(spark, D.default_label("s"), [("",), (None,), ("SP",)], "s string") == ["N/A", "N/A", "SP"]


def test_left_join_nonnull_and_null_safe(spark):
    from ordersight.operators.joins import left_join_nonnull

    left = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "id int, k string")
    right = spark.createDataFrame([("a", 10), (None, 99)], "k string, v int")
    plain = sorted(tuple(r) for r in left_join_nonnull(left, right, "k").select("id", "v").collect())
    assert plain == [(1, 10), (2, None), (3, None)]
    safe = sorted(tuple(r) for r in left_join_nonnull(left, right, "k", null_safe=True).select("id", "v").collect())
    assert safe == [(1, 10), (2, 99), (3, None)]


def test_fill_money_nulls_and_date_pattern(spark):
    from ordersight.plans.datasets import fill_money_nulls

    df = spark.createDataFrame([(None, 1)], "price decimal(18,2), n int")
    assert float(fill_money_nulls(df).first().price) == 0.0
    got = _one(spark, D.date_text("t", "dd.MM.yyyy"), [(dt.datetime(2018, 2, 3, 1),), (None,)], "t timestamp_ntz")
    assert got == ["03.02.2018", "N/A"]


def test_parse_time_rejects_a_trailing_line_break(spark):
    got = _one(spark, TM.parse_time("s"), [("2022-01-02 03:04:05\n",), ("2022-01-02 03:04:05",)], "s string")
    assert got == [None, dt.datetime(2022, 1, 2, 3, 4, 5)]


def test_percentages_multiply_first(spark):
    got = _one(spark, M.percent_or_zero("a", "b"), [(7, 25), (1, 0), (None, 3)], "a long, b long")
    assert got == [100 * 7 / 25, 0.0, None]
