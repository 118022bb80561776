"""Exact money sums.

Amounts are stored as doubles, each read as its shortest decimal text. No
decimal type holds all of them, so a sum is kept in bands of nine decimal
places: every amount adds a whole number of units to one band, and the bands of
a group are carried over into one number at the end. Totals are therefore
exact for all finite amounts, in any order, and are rounded half away from
zero. Nearly all amounts have up to nine decimals and share band -1.

The steps are SQL text over a column ``amount``, for DataFrames and saved
queries alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.jsonfields import is_finite

AMOUNT_DECIMAL = "decimal(28,10)"
_DECIMAL_LIMIT = 1e17


_PLAIN = "try_cast(amount AS DECIMAL(27,9))"
_IS_PLAIN = f"coalesce(abs(amount) < 1e15 AND CAST({_PLAIN} AS DOUBLE) = amount, false)"
# Java can print a digit more than a double needs; 16 digits are enough for most.
_TEXT = ("CASE WHEN CAST(format_string('%.15e', amount) AS DOUBLE) = amount THEN format_string('%.15e', amount) "
         "ELSE lower(CAST(amount AS STRING)) END")
_DIGITS = f"split_part({_TEXT}, 'e', 1)"
# Power of ten of the last digit.
_POWER = (f"(CAST(coalesce(nullif(split_part({_TEXT}, 'e', 2), ''), '0') AS INT) "
          f"- length(split_part({_DIGITS}, '.', 2)))")
#: The band of an amount: band b counts units of 10 to the power 9 b.
BAND = f"CASE WHEN {_IS_PLAIN} THEN -1 WHEN amount IS NOT NULL THEN CAST(floor({_POWER} / 9) AS INT) END"
#: The units that an amount adds to its band.
UNITS = f"""CASE WHEN {_IS_PLAIN} THEN CAST({_PLAIN} * 1000000000 AS DECIMAL(38,0))
  WHEN amount IS NOT NULL THEN CAST(CAST(replace({_DIGITS}, '.', '') AS DECIMAL(20,0))
            * CAST(rpad('1', 1 + pmod({_POWER}, 9), '0') AS DECIMAL(9,0)) AS DECIMAL(38,0)) END"""


def _band_sum(sign: int, rounding: int = 0) -> tuple[str, str]:
    """What is in band b with the carry from below, and the part of it that stays there."""
    sum_here = (f"(s.carry + {sign} * coalesce(try_element_at(map_from_entries(pieces), b), 0BD) "
                f"+ CASE WHEN b = -1 THEN {rounding}BD ELSE 0BD END)")
    return sum_here, f"pmod({sum_here}, 1000000000BD)"


def _carried(sign: int, rounding: int) -> str:
    """Carry all bands into (carry, digits): what lies above the last band, and the text below it down to cents."""
    sum_here, kept = _band_sum(sign, rounding)
    digits = f"lpad(CAST(CAST({kept} AS BIGINT) AS STRING), 9, '0')"
    return f"""aggregate(
      sequence(least(array_min(pieces.band), -1), greatest(array_max(pieces.band), -1)),
      named_struct('carry', CAST(0 AS DECIMAL(38,0)), 'digits', ''),
      (s, b) -> named_struct(
        'carry', CAST(({sum_here} - {kept}) / 1000000000BD AS DECIMAL(38,0)),
        'digits', CASE WHEN b >= 0 THEN concat({digits}, s.digits) WHEN b = -1 THEN concat('.', left({digits}, 2)) ELSE '' END))"""


def _as_double(sign: int) -> str:
    # Half a cent is 5,000,000 units of band -1.
    return f"transform(array({_carried(sign, 5_000_000)}), t -> CAST(concat(CAST(t.carry AS STRING), t.digits) AS DOUBLE))[0]"


#: The exact total of ``pieces``, an array of (band, units) with one entry a band, to cents; null when it is empty.
TOTAL = f"""CASE WHEN size(pieces) = 0 THEN NULL
  WHEN {_carried(1, 0)}.carry < 0 THEN 0.0D - {_as_double(-1)} ELSE {_as_double(1)} END"""


#: The lowest band of a mean: at least 27 decimals more than the amounts have.
_LOWEST = "(least(array_min(pieces.band), -1) - 3)"


def _mean_as_double(sign: int) -> str:
    """Long division of the total by n, from the top band down."""
    sum_here, kept = _band_sum(sign)
    bands = f"""aggregate(
      sequence({_LOWEST}, greatest(array_max(pieces.band), -1)),
      named_struct('carry', CAST(0 AS DECIMAL(38,0)), 'bands', CAST(array() AS ARRAY<BIGINT>)),
      (s, b) -> named_struct('carry', CAST(({sum_here} - {kept}) / 1000000000BD AS DECIMAL(38,0)),
                             'bands', concat(array(CAST({kept} AS BIGINT)), s.bands)))"""
    here = "(q.rest * 1000000000BD + band)"
    return f"""transform(array({bands}), t -> CAST(concat(
      CAST(CAST((t.carry - pmod(t.carry, n)) / n AS DECIMAL(38,0)) AS STRING),
      aggregate(t.bands, named_struct('rest', CAST(pmod(t.carry, n) AS DECIMAL(28,0)), 'digits', ''),
                (q, band) -> named_struct(
                  'rest', CAST(pmod({here}, n) AS DECIMAL(28,0)),
                  'digits', concat(q.digits, lpad(CAST(CAST(({here} - pmod({here}, n)) / n AS BIGINT) AS STRING), 9, '0')))).digits,
      'E', CAST(9 * {_LOWEST} AS STRING)) AS DOUBLE))[0]"""


#: The mean of the ``n`` amounts behind ``pieces``, not rounded; null without any.
MEAN = f"""CASE WHEN size(pieces) = 0 THEN NULL
  WHEN {_carried(1, 0)}.carry < 0 THEN 0.0D - {_mean_as_double(-1)} ELSE {_mean_as_double(1)} END"""


def exact_mean(rows: DataFrame, amount: Column, name: str) -> DataFrame:
    """One row with the mean of all finite amounts, as exact as a double can be; null without any."""
    banded = rows.select(finite_amount(amount).alias("amount")).where("amount IS NOT NULL").select(
        F.expr(BAND).alias("band"), F.expr(UNITS).alias("units"))
    parts = banded.groupBy("band").agg(F.sum("units").alias("units"), F.count("*").alias("n"))
    return parts.agg(F.collect_list(F.struct("band", "units")).alias("pieces"), F.sum("n").cast("decimal(18,0)").alias("n")).select(
        F.expr(MEAN).alias(name))


def exact_totals(rows: DataFrame, keys: Sequence[str], amount: Column, total: str, **sums: Column) -> DataFrame:
    """Per group, the exact total of the finite amounts to cents (null without any), and plain ``sums`` of whole numbers.

    Rows are summed per group and band first, so only a few rows a group are
    left to be put together.
    """
    banded = rows.select(*keys, finite_amount(amount).alias("amount"), *(c.alias(name) for name, c in sums.items())).select(
        *keys, F.expr(BAND).alias("band"), F.expr(UNITS).alias("units"), *sums)
    parts = banded.groupBy(*keys, "band").agg(F.sum("units").alias("units"), *(F.sum(c).alias(c) for c in sums))
    piece = F.when(F.col("band").isNotNull(), F.struct("band", "units"))
    grouped = parts.groupBy(*keys).agg(F.collect_list(piece).alias("pieces"), *(F.sum(c).alias(c) for c in sums))
    return grouped.select(*keys, F.expr(TOTAL).alias(total), *sums)


def finite_amount(amount: Column) -> Column:
    """The amount when finite, else null (so it drops out of sums and counts)."""
    return F.when(is_finite(amount), amount)


def rounded_total(amount: Column, scale: int = 2) -> Column:
    """Aggregate: sum of finite amounts rounded half away from zero, as double.

    It can stand beside other aggregates, which ``exact_totals`` cannot, but is
    exact only for amounts below 1e17 with up to ten decimals.
    """
    fin = finite_amount(amount)
    fits = F.abs(fin) < F.lit(_DECIMAL_LIMIT)
    dec_sum = F.round(F.sum(F.when(fits, fin.cast(AMOUNT_DECIMAL))), scale).cast("double")
    big = F.max(F.when(fin.isNotNull() & ~fits, F.lit(1))).isNotNull()
    return F.when(big, F.round(F.sum(fin), scale)).otherwise(dec_sum)
