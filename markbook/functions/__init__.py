"""Column expressions shared by the operators."""

from markbook.functions.numeric import pct_ratio, round_half_up
from markbook.functions.text import ci, contains_ci, id_text

__all__ = ["ci", "contains_ci", "id_text", "pct_ratio", "round_half_up"]
