"""Grade arithmetic: exact weighted averages, half-up rounding and honors bands.

Honors depend on the third decimal of an average, so averages are computed in
exact integer arithmetic: grades become integer ten-thousandths before they
are multiplied by units, and the quotient is rounded half up in integers.
Everything stays a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

PRESIDENTS = "President's lister"
DEANS = "Dean's lister"
NO_HONORS = "None"

# Honors bands on the average rounded to three places, inclusive bounds, in
# thousandths.  Lower grades are better.  The gap 1.251-1.259 earns nothing.
HONORS_BANDS = ((1000, 1250, PRESIDENTS), (1260, 1750, DEANS))
# Contiguous bands: everything above 1.250 up to 1.750 is Dean's list.
CONTIGUOUS_BANDS = ((1000, 1250, PRESIDENTS), (1251, 1750, DEANS))

_SCALE = 10000  # grades are carried as integer ten-thousandths


def scaled_grade(value: Column) -> Column:
    """A grade as exact integer ten-thousandths; NULL for NULL, NaN or infinity."""
    finite = value.between(-1.0e9, 1.0e9)  # false for NaN, +-inf and NULL
    return F.when(finite, (value.cast("decimal(20,4)") * _SCALE).cast("long"))


def weighted_sum(value: Column, units: Column) -> Column:
    """Aggregate: sum of units x grade (ten-thousandths) over rows with both known."""
    g = scaled_grade(value)
    return F.sum(F.when(units.isNotNull() & g.isNotNull(), units.cast("long") * g))


def units_sum(units: Column) -> Column:
    """Aggregate: sum of known units, ungraded rows included."""
    return F.sum(units.cast("long"))


def average_thousandths(weighted: Column, units: Column) -> Column:
    """weighted / units rounded half up to integer thousandths; NULL if units is 0 or NULL."""
    w = F.coalesce(weighted, F.lit(0).cast("long"))
    return F.when(units.isNotNull() & (units != 0),
                  F.floor((w * 2 + units * 10) / (units * 20)).cast("long"))


def thousandths_to_double(t: Column) -> Column:
    return (t.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(12,3)").cast("double")


def honors_label(thousandths: Column, bands=HONORS_BANDS) -> Column:
    """Honors text for an average held as integer thousandths (NULL gives 'None')."""
    expr = None
    for lo, hi, label in bands:
        cond = thousandths.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NO_HONORS)


def round2(avg: Column) -> Column:
    """Three-place average rounded half up to two places, as DECIMAL(9,2)."""
    return avg.cast("decimal(12,3)").cast("decimal(9,2)")


def grade_decimal2(value: Column) -> Column:
    """A grade rounded half up to two places, as DECIMAL(9,2); NULL for NaN."""
    finite = value.between(-1.0e9, 1.0e9)
    return F.when(finite, value.cast("decimal(20,4)").cast("decimal(9,2)"))
