"""Column helpers for higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is then computed once for each row."""
    return F.transform(F.array(value), use)[0]
