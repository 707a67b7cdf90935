"""Column expressions: pure, row-local building blocks that stay inside codegen."""

from stowage.functions.columns import (
    band,
    bool_text,
    count_where,
    family_name,
    is_missing,
    log_space_total,
    nan_to_null,
    part,
    round_even,
    row_total,
    row_total_strict,
)
from stowage.functions.keys import group_number, group_position, group_text

__all__ = [
    "band",
    "bool_text",
    "count_where",
    "family_name",
    "group_number",
    "group_position",
    "group_text",
    "is_missing",
    "nan_to_null",
    "part",
    "round_even",
    "row_total",
    "row_total_strict",
]
