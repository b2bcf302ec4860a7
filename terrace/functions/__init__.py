"""Column formulas (dates, rounding, banding, ratios, scenario arithmetic)."""

from terrace.functions import columns

__all__ = ["columns"]
