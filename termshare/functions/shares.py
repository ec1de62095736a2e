"""The whole-number percentage share of one term among all counted terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def share_value(n, total) -> Column:
    """``100 * n / total`` rounded half up, in integer arithmetic.

    Written as ``floor((200 n + total) / (2 total))`` so that no floating
    point rounding can move a value across a half.
    """
    n = F.col(n) if isinstance(n, str) else n
    total = F.col(total) if isinstance(total, str) else total
    return F.when(
        total > 0, F.floor((F.lit(200) * n + total) / (F.lit(2) * total)).cast("long")
    )
