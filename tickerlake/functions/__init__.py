"""Column-level building blocks shared by the operators.

Everything here is a plain ``Column`` expression, so it stays inside Spark's
generated code and never enters a Python worker.
"""

from tickerlake.functions.columns import (
    ascii_number,
    blank_sentinels,
    date_prefix,
    market_of,
    nan_to_null,
    ustrip,
)
from tickerlake.functions.compare import TOL, approx_ge, approx_gt, approx_le, approx_lt, approx_sign

__all__ = [
    "TOL", "approx_ge", "approx_gt", "approx_le", "approx_lt", "approx_sign",
    "ascii_number", "blank_sentinels", "date_prefix", "market_of", "nan_to_null",
    "ustrip",
]
