"""Column expressions shared by the operators: dates, text tokens, labels and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_name(date: Column | str) -> Column:
    """Full English month name, e.g. ``February``."""
    return F.date_format(date, "MMMM")


def truncate_date(date: Column | str, unit: str) -> Column:
    """The first day of the ``unit`` (``day``, ``month``, ``quarter`` or ``year``) holding ``date``."""
    return F.to_date(F.date_trunc(unit, F.col(date) if isinstance(date, str) else date))


def nth_token(text: Column | str, n: int, sep: str = ",") -> Column:
    """The ``n``-th (1-based) ``sep``-separated token, trimmed; null when absent."""
    col = F.col(text) if isinstance(text, str) else text
    token = F.get(F.split(col, sep), n - 1)
    return F.when(token.isNotNull(), F.trim(token))


def label(*parts: Column | str, sep: str = "_") -> Column:
    """Join parts into a label, skipping null parts."""
    return F.concat_ws(sep, *[F.col(p) if isinstance(p, str) else p for p in parts])


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Straight-line distance in raw degrees."""
    dlat, dlon = lat1 - lat2, lon1 - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)
