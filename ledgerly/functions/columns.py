"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from built-in functions, so it
stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "no value" found in raw text columns.
EMPTY_MARKERS = ("", "null")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- exact arithmetic -------------------------------------------------------

def _integral_units(c: Column, input_scale: int) -> Column:
    """``c * 10**input_scale`` as an exact decimal(38,0) integer."""
    scaled = c.cast(f"decimal(38,{input_scale})") * F.lit(Decimal(10) ** input_scale)
    return scaled.cast("decimal(38,0)")


def _exact_ratio_decimal(num: Column, den: Column, scale: int, factor: int, input_scale: int,
                         precision: int) -> Column:
    a = _integral_units(num, input_scale)
    b = _integral_units(den, input_scale)
    abs_b = F.abs(b)
    twice_b = abs_b * F.lit(Decimal(2))
    numer = F.abs(a) * F.lit(Decimal(2 * factor * 10 ** scale)) + abs_b
    # decimal division may round its last place up; correct the floor exactly
    approx = F.floor(F.try_divide(numer, twice_b)).cast("decimal(38,0)")
    units = F.when(approx * twice_b > numer, approx - F.lit(Decimal(1))).otherwise(approx)
    signed = F.when((a < 0) != (b < 0), -units).otherwise(units)
    return (signed / F.lit(Decimal(10) ** scale)).cast(f"decimal({precision},{scale})")


def _exact_ratio_long(a: Column, b: Column, scale: int, factor: int, precision: int) -> tuple[Column, Column]:
    """The same quotient on 64-bit integers, and a flag that says it is proven right.

    A floating-point quotient gives a candidate; exact integer products then
    confirm that it is the floor, so the flag never accepts a wrong value.
    Every step that could overflow gives NULL instead, which leaves the flag
    unset and the value to the decimal path.
    """
    zero = F.lit(0).cast("long")
    abs_a = F.when(a < 0, F.try_subtract(zero, a)).otherwise(a)
    abs_b = F.when(b < 0, F.try_subtract(zero, b)).otherwise(b)
    numer = F.try_add(F.try_multiply(abs_a, F.lit(2 * factor * 10 ** scale).cast("long")), abs_b)
    twice_b = F.try_multiply(abs_b, F.lit(2).cast("long"))
    q = F.floor(F.try_divide(numer.cast("double"), twice_b.cast("double"))).cast("long")
    proven = ((q >= 0) & (q < F.lit(10 ** 18)) & (F.try_multiply(q, twice_b) <= numer)
              & (F.try_multiply(q + 1, twice_b) > numer))
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    step = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(Decimal(1))
    return (signed.try_cast("decimal(18,0)") * step).cast(f"decimal({precision},{scale})"), proven


def exact_ratio(num: str | Column, den: str | Column, scale: int = 2, factor: int = 1,
                input_scale: int = 0, precision: int = 20) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    The quotient is computed on integers, so no binary floating point and no
    intermediate decimal rounding can move a value across a rounding boundary.
    ``input_scale`` is the number of decimal places the inputs carry (4 for
    prices; 0 for counts and integer sums).

    Whole inputs take a 64-bit path whose result is verified exactly
    (``|num * factor * 10**scale|`` below 2**61).  Everything else, larger
    numbers and inputs with fractions (up to 6 places), uses exact decimal
    arithmetic.
    The integer path is kept small so it compiles to fast code per row.  NULL
    when either input is NULL or ``den`` is 0.
    """
    num, den = col(num), col(den)
    if input_scale:
        exact = _exact_ratio_decimal(num, den, scale, factor, input_scale, precision)
        return F.when(_integral_units(den, input_scale) != 0, exact)
    a, b = num.cast("long"), den.cast("long")
    fast, proven = _exact_ratio_long(a, b, scale, factor, precision)
    whole = (a == num) & (b == den)
    return F.when(den != 0, F.when(whole & proven, fast).otherwise(
        _exact_ratio_decimal(num, den, scale, factor, 6, precision)))


def int_div(num: str | Column, den: str | Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``); NULL when ``den`` is 0.

    The dividend is first made an exact multiple of the divisor, so the
    decimal quotient is exact.
    """
    a, b = col(num).cast("long"), col(den).cast("long")
    safe_b = F.when(b != 0, b)
    return F.try_divide((a - F.try_mod(a, safe_b)).cast("decimal(20,0)"), safe_b.cast("decimal(20,0)")).cast("long")


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation as an aggregate; NULL for constant input or fewer than two pairs."""
    xc, yc = col(x).cast("double"), col(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xs, ys = F.when(both, xc), F.when(both, yc)
    sx, sy = F.stddev_pop(xs), F.stddev_pop(ys)
    return F.when((F.count(xs) >= 2) & (sx > 0) & (sy > 0),
                  F.try_divide(F.covar_pop(xs, ys), sx * sy))


# --- missing values and text ------------------------------------------------

def nullify(c: str | Column, markers: Iterable[str] = EMPTY_MARKERS) -> Column:
    """Turn sentinel texts (by default '' and 'null') into NULL; other values unchanged."""
    c = col(c)
    return F.when(c.isin(*list(markers)), F.lit(None).cast("string")).otherwise(c)


def is_empty_list(c: str | Column) -> Column:
    """True when a packed list holds nothing: NULL, '' or 'null'."""
    c = col(c)
    return c.isNull() | c.isin(*EMPTY_MARKERS)


def strict_cast(c: str | Column, valid: Column, target: str, what: str) -> Column:
    """Cast ``c`` to ``target`` and fail the job on a value where ``valid`` is false."""
    c = col(c)
    return F.when(c.isNull(), F.lit(None).cast(target)).when(valid, c.cast(target)).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), c, F.lit("'"))).cast(target))


def leading_int(c: str | Column, what: str = "number") -> Column:
    """The leading digits of a text as an int ('105 mins' is 105, '25minutes' 25).

    NULL stays NULL; a text that does not start with digits fails the job.
    """
    c = col(c)
    digits = F.regexp_extract(c, r"^\s*(\d+)", 1)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(digits != "", digits.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), c, F.lit("'"))).cast("int"))


def number_before_unit(c: str | Column, unit: str, what: str = "number") -> Column:
    """The number in front of an optional unit suffix ('12.3km', '12.3 km', '12.3') as double."""
    c = col(c)
    pattern = r"^\s*([0-9]+(?:\.[0-9]+)?)\s*(?:" + unit + r")?\s*$"
    num = F.regexp_extract(c, pattern, 1)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(num != "", num.cast("double")).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), c, F.lit("'"))).cast("double"))


def id_list(c: str | Column) -> Column:
    """A packed list of ids ('1, 4', '1,4', '1 ,4') as array<int>; empty markers give an empty array.

    An item that is not an integer fails the job.
    """
    c = col(c)
    items = F.filter(F.split(F.trim(c), r"\s*,\s*"), lambda s: s != "")
    ints = F.transform(items, lambda s: F.when(s.rlike(r"^[0-9]+$"), s.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("unparseable id in list: '"), s, F.lit("'"))).cast("int")))
    return F.when(is_empty_list(c), F.array().cast("array<int>")).otherwise(ints)


# --- calendar ---------------------------------------------------------------

def padded_weekday(d: str | Column) -> Column:
    """English weekday name in lower case, padded with blanks to nine characters ('friday   ')."""
    return F.rpad(F.lower(F.date_format(col(d), "EEEE")), 9, " ")


def week_from_jan1(d: str | Column) -> Column:
    """Week number counted in seven-day blocks from 1 January (1 Jan - 7 Jan is week 1)."""
    return (F.floor((F.dayofyear(col(d)) - 1) / 7) + 1).cast("int")


def fiscal_year(d: str | Column, start_month: int = 9) -> Column:
    """Fiscal year named for the calendar year it ends in (start 1 September by default)."""
    return F.year(F.add_months(col(d), 13 - start_month)).cast("int")


def fiscal_quarter(d: str | Column, start_month: int = 9) -> Column:
    """Quarter of the fiscal year: with a September start, Sep-Nov is 1 and Jun-Aug is 4."""
    return F.quarter(F.add_months(col(d), 13 - start_month)).cast("int")


def day_first_date(c: str | Column) -> Column:
    """Parse 'd/M/yy' text ('6/4/20' or '06/04/20') as a date in 20yy; NULL stays NULL.

    Text in any other form fails the job.
    """
    c = col(c)
    return F.to_date(c, "d/M/yy")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Fractional minutes from ``start`` to ``end`` (seconds / 60)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / 60e6
