"""Column expressions (JVM-side, codegen friendly) used by the operators."""

from basketflow.functions.text import clean_text, trim_spaces
from basketflow.functions.fingerprints import (
    line_hash, line_text, price_text, raw_row_digest, hex_slice_value,
)
from basketflow.functions.timecalc import ts_literal, whole_days, days_before, days_after
from basketflow.functions.rounding import ratio_half_up

__all__ = [
    "clean_text", "trim_spaces", "line_hash", "line_text", "price_text", "raw_row_digest",
    "hex_slice_value", "ts_literal", "whole_days", "days_before", "days_after", "ratio_half_up",
]
