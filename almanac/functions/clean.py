"""Cleaning expressions: numeric text, sentinels, survey codes, bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal: digits with at most one point (78, -0.02, +29.92, .5).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(c: str | Column) -> Column:
    """The number a text spells after trimming, or NULL.

    ``try_cast`` alone would also accept ``1d``, ``NaN`` and ``Infinity``;
    the pattern keeps only plain decimals, so flags such as ``M``, ``*``,
    ``T``, ``78s`` and run-together values like ``0.010.02`` become NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_number(c: str | Column, strip: Sequence[str] = (",",), suffix: str | None = None) -> Column:
    """Read formatted numbers such as ``"1,234"`` or ``"12.50%"``.

    Thousands separators are removed and an optional trailing ``suffix``
    (such as ``%``) is dropped; percentages are not divided by 100.
    """
    t = F.trim(_col(c))
    for s in strip:
        t = F.replace(t, F.lit(s), F.lit(""))
    if suffix:
        t = F.regexp_replace(t, _escape(suffix) + "$", "")
    return decimal_text(t)


def _escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def recode(c: str | Column, codes: Sequence[float], to: float | None = 0.0) -> Column:
    """Replace survey codes (refused, unknown, none) by ``to``; NULL stays NULL."""
    col = _col(c)
    target = F.lit(to) if to is not None else F.lit(None)
    return F.when(col.isin(list(codes)), target.cast("double")).otherwise(col)


def null_if(c: str | Column, *sentinels) -> Column:
    """NULL where the value is one of the marker values, else the value."""
    col = _col(c)
    return F.when(~col.isin(list(sentinels)) | col.isNull(), col)


def safe_cast(c: str | Column, dtype: str = "double", default=None) -> Column:
    """Cast that yields ``default`` (or NULL) for unparseable input."""
    cast = _col(c).try_cast(dtype)
    return cast if default is None else F.coalesce(cast, F.lit(default).cast(dtype))


def band(c: str | Column, edges: Sequence[float], labels: Sequence, closed: Sequence[str]) -> Column:
    """Assign a label by comparing with ascending ``edges``.

    ``closed[i]`` says whether edge ``i`` belongs to the band below it
    (``"below"``) or above it (``"above"``); there are ``len(edges) + 1``
    labels and no value falls between bands.  NULL stays NULL.
    """
    col = _col(c)
    expr = None
    for edge, label, side in zip(edges, labels, closed):
        cond = col <= edge if side == "below" else col < edge
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(col.isNotNull(), F.lit(labels[-1]))


def latitude_band(lat: str | Column) -> Column:
    """Latitude bands: low below 35, mid from 35 to 42 inclusive, high above 42."""
    return band(lat, [35.0, 42.0], ["low", "mid", "high"], ["above", "below"])
