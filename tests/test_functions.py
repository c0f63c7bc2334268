"""Column helpers against exact Python arithmetic and hand-worked calendar cases."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerly.functions import columns as C


def test_exact_ratio_matches_decimal_arithmetic(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.choice([1, 3, 7, 8, 200, 10**9 + 7, -6]))
             for _ in range(300)]
    pairs += [(1, 8), (-1, 8), (201, 200), (0, 5), (5, 0), (None, 2), (2, None), (1, 3), (2, 3)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = {(r.a, r.b): r.p for r in df.select("a", "b", C.exact_ratio("a", "b", 2, factor=100).alias("p")).collect()}
    for a, b in pairs:
        if a is None or b is None or b == 0:
            assert got[(a, b)] is None
            continue
        q = Decimal(100 * a) / Decimal(b)
        want = abs(q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(q)
        assert got[(a, b)] == want, (a, b)


def test_exact_ratio_with_decimal_inputs(spark):
    df = spark.createDataFrame([(Decimal("1.0050"), Decimal("1.0000"))], "a decimal(15,4), b decimal(15,4)")
    assert df.select(C.exact_ratio("a", "b", 2, input_scale=4)).first()[0] == Decimal("1.01")


def test_int_div_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7, 2), (-7, 2), (2, 3), (200, 3), (1, 0)], "a long, b long")
    assert [r[0] for r in df.select(C.int_div("a", "b")).collect()] == [3, -3, 0, 66, None]


def test_week_numbers_iso_and_from_january_first(spark):
    df = spark.createDataFrame([("15/6/20",), ("06/04/20",), ("1/1/21",)], "s string").select(
        C.day_first_date("s").alias("d"))
    rows = df.select("d", F.weekofyear("d").alias("iso"), C.week_from_jan1("d").alias("jan1"),
                     C.padded_weekday("d").alias("wd")).collect()
    assert [(r.d, r.iso, r.jan1) for r in rows] == [
        (dt.date(2020, 6, 15), 25, 24), (dt.date(2020, 4, 6), 15, 14), (dt.date(2021, 1, 1), 53, 1)]
    assert rows[0].wd == "monday   " and rows[2].wd == "friday   "


def test_runner_registration_weeks(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2021, 1, 7),), (dt.date(2021, 1, 8),)],
                               "d date")
    weeks = [r[0] for r in df.select(F.lpad(C.week_from_jan1("d").cast("string"), 2, "0")).collect()]
    assert weeks == ["01", "01", "02"]


def test_fiscal_calendar(spark):
    df = spark.createDataFrame([(dt.date(2020, 9, 1),), (dt.date(2020, 12, 1),), (dt.date(2021, 8, 1),)], "d date")
    rows = df.select(C.fiscal_year("d"), C.fiscal_quarter("d")).collect()
    assert [tuple(r) for r in rows] == [(2021, 1), (2021, 2), (2021, 4)]


def test_units_and_leading_digits(spark):
    df = spark.createDataFrame([("7km", "25mins"), ("7.5 km", "105 mins"), ("8", "25 minutes"), (None, None)],
                               "d string, m string")
    rows = df.select(C.number_before_unit("d", "km"), C.leading_int("m")).collect()
    assert [tuple(r) for r in rows] == [(7.0, 25), (7.5, 105), (8.0, 25), (None, None)]


@pytest.mark.parametrize("bad", ["fast", "m25"])
def test_leading_int_fails_on_text_without_digits(spark, bad):
    df = spark.createDataFrame([(bad,)], "m string")
    with pytest.raises(Exception, match="unparseable"):
        df.select(C.leading_int("m", "duration")).collect()


def test_id_lists_accept_odd_separators(spark):
    df = spark.createDataFrame([("1, 4",), ("1,4",), ("2 ,6",), ("",), ("null",), (None,)], "s string")
    assert [r[0] for r in df.select(C.id_list("s")).collect()] == [[1, 4], [1, 4], [2, 6], [], [], []]


def test_safe_corr_is_null_for_constant_input(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, 30.0)], "x int, y double")
    assert df.agg(C.safe_corr("x", "y")).first()[0] is None


def test_exact_ratio_for_large_integers_takes_the_decimal_path(spark):
    big = [(10**17 + 7, 3), (-(10**17) - 1, 7), (2**62, 2**61 + 3), (999999999999999999, 1000000000000000000)]
    df = spark.createDataFrame(big, "a long, b long")
    got = [r[0] for r in df.select(C.exact_ratio("a", "b", 2, factor=100, precision=38)).collect()]
    for (a, b), value in zip(big, got):
        q = Decimal(100 * a) / Decimal(b)
        assert value == abs(q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP).copy_sign(q)
