"""Column expressions for numeric text, flags and legend bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snowline.functions.text import _col, strip_ws

# A plain decimal number: optional sign, digits with an optional fraction. Words such
# as 'nan' or 'inf', which a bare cast would accept, are not numbers here.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_number(c: Column | str) -> Column:
    """Lenient numeric parse: the trimmed text as a double, or NULL if it is not a number."""
    text = strip_ws(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))


def strict_number(c: Column | str, where: Column | None = None) -> Column:
    """Strict numeric parse: NULL or blank text is NULL, a number is its value, and any
    other text fails the job with an error that names the cell."""
    raw = _col(c)
    text = strip_ws(raw)
    message = F.concat(F.lit("not a number: '"), raw, F.lit("'"))
    if where is not None:
        message = F.concat(message, F.lit(" at "), where)
    return (
        F.when(raw.isNull() | (text == ""), F.lit(None).cast("double"))
        .when(text.rlike(PLAIN_DECIMAL), text.cast("double"))
        .otherwise(F.raise_error(message).cast("double"))
    )


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that comparisons such as ``> 0`` treat it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def clip_nonnegative(c: Column | str) -> Column:
    """Negative values become 0; NULL stays NULL."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def flagged_to_zero(c: Column | str, flag: str = "unreliable") -> Column:
    """A cell holding ``flag`` in any letter case is replaced as a whole by '0'."""
    c = _col(c)
    return F.when(F.lower(c).contains(flag.lower()), F.lit("0")).otherwise(c)


def rate_band(rate: Column | str, width: int = 2, bands: int = 16) -> Column:
    """Legend band of a rate: '0-2', '2.1-4', ..., '28.1-30', then '>30'.

    Band k = ceil(rate / width) held to 1..bands; the last band is open-ended.
    """
    rate = _col(rate)
    k = F.least(F.greatest(F.ceil(rate / width), F.lit(1)), F.lit(bands))
    top = (bands - 1) * width
    label = (
        F.when(k == 1, F.lit(f"0-{width}"))
        .when(k == bands, F.lit(f">{top}"))
        .otherwise(
            F.concat(
                ((k - 1) * width).cast("string"), F.lit(".1-"), (k * width).cast("string")
            )
        )
    )
    return F.when(rate.isNotNull(), label)


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    return F.bround(_col(c), digits)
