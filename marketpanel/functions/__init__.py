"""Column expressions shared by the operators. All stay JVM-side (no Python UDFs)."""

from marketpanel.functions.bars import (
    all_positive,
    dedup_order,
    first_failing,
    nan_to_null,
    round_volume,
)
from marketpanel.functions.returns import excess_return, hit_flag, ratio_return

__all__ = [
    "all_positive",
    "dedup_order",
    "excess_return",
    "first_failing",
    "hit_flag",
    "nan_to_null",
    "ratio_return",
    "round_volume",
]
