"""Display text for the web report and dashboard bands.

These reproduce what the page and dashboard show: money as ``$1,234.13``, dates as
``M/d/yyyy``, shortened ids and traffic-light bands. All are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LABEL = "N/A"

# Band bounds used by the delivery scorecard: (yellow from, red from), inclusive.
LATE_BANDS = (10.0, 20.0)
PENDING_BANDS = (2.0, 5.0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_band(value, yellow_from: float, red_from: float) -> Column:
    """'red' from ``red_from``, 'yellow' from ``yellow_from``, else 'green'; NULL stays NULL."""
    v = _col(value)
    return (
        F.when(v >= F.lit(red_from), F.lit("red"))
        .when(v >= F.lit(yellow_from), F.lit("yellow"))
        .when(v.isNotNull(), F.lit("green"))
    )


def money_text(cents_value) -> Column:
    """An exact two-place decimal as ``$1,234.13``, or ``-$5.00`` below zero."""
    v = _col(cents_value).cast("decimal(38,2)")
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit("$"), F.format_number(F.abs(v), 2))


def date_text(ts, pattern: str | None = None) -> Column:
    """Month/day/year without leading zeros (``2/3/2018``); ``N/A`` when missing.

    ``pattern`` (a Spark datetime pattern such as ``dd.MM.yyyy``) formats the date instead.
    """
    d = F.to_date(_col(ts))
    if pattern is not None:
        return F.coalesce(F.date_format(d, pattern), F.lit(MISSING_LABEL))
    text = F.concat_ws(
        "/", F.month(d).cast("string"), F.dayofmonth(d).cast("string"), F.year(d).cast("string")
    )
    return F.coalesce(F.when(d.isNotNull(), text), F.lit(MISSING_LABEL))


def abbreviate(text, keep: int = 12) -> Column:
    """The first ``keep`` characters followed by ``...``, always appended."""
    return F.concat(F.substring(_col(text), 1, keep), F.lit("..."))


def default_label(text) -> Column:
    """NULL or empty text becomes ``N/A``."""
    t = _col(text)
    return F.coalesce(F.nullif(t, F.lit("")), F.lit(MISSING_LABEL))
