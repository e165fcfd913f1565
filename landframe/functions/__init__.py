"""Column-level helpers shared by the operators."""

from landframe.functions.columns import (
    bin_right_closed,
    finite_or_null,
    floor_div,
    is_non_finite,
    null_as,
    safe_div,
)
from landframe.functions.keyed import keyed_uniform, checkpoint_dir

__all__ = [
    "bin_right_closed",
    "checkpoint_dir",
    "finite_or_null",
    "floor_div",
    "is_non_finite",
    "keyed_uniform",
    "null_as",
    "safe_div",
]
