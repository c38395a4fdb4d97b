"""Reading numeric text and testing numbers for finiteness.

The capture keeps two rate features as CSV text: decimals, ``NaN`` and
``Infinity`` for zero-duration flows, and assorted junk.  A plain cast is too
lenient (it accepts ``1.5d`` or ``0x1p3``), so text is first checked against a
strict decimal pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  No thousands separators, no spaces.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Special texts that name non-finite values.
NAN_TEXTS = ("NaN",)
POS_INF_TEXTS = ("Infinity",)
NEG_INF_TEXTS = ("-Infinity",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(text: Column | str) -> Column:
    """Strict decimal text -> double; anything else (spaces included) -> null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def rate_text_value(text: Column | str, dtype: str = "float") -> Column:
    """Rate text -> number after trimming spaces.

    Decimal text is rounded to the nearest ``dtype`` value; ``NaN`` and
    ``Infinity`` give the non-finite values; other text and null give null.
    """
    t = F.trim(_col(text))
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))
        .when(t.isin(*NAN_TEXTS), F.lit(float("nan")).cast(dtype))
        .when(t.isin(*POS_INF_TEXTS), F.lit(float("inf")).cast(dtype))
        .when(t.isin(*NEG_INF_TEXTS), F.lit(float("-inf")).cast(dtype))
    )


def is_finite(value: Column | str) -> Column:
    """True when a number is neither null, NaN nor infinite (never null)."""
    v = _col(value)
    return F.coalesce(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), F.lit(False))


def is_nan(value: Column | str) -> Column:
    return F.coalesce(F.isnan(_col(value)), F.lit(False))


def is_infinite(value: Column | str) -> Column:
    return F.coalesce(F.abs(_col(value)) == F.lit(float("inf")), F.lit(False))
