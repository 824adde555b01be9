"""Column expressions and distributed helpers shared by the operators."""

from tagtally.functions.joins import fits_broadcast, join_small, maybe_broadcast
from tagtally.functions.numbering import global_row_number, number_within_groups
from tagtally.functions.text import (
    CELL_PADDING,
    clean_cell,
    label,
    match_key,
    normalized_pieces,
    normalized_text,
    space_count,
    strict_date,
)

__all__ = [
    "CELL_PADDING", "clean_cell", "fits_broadcast", "global_row_number", "join_small", "label",
    "match_key", "maybe_broadcast", "normalized_pieces", "normalized_text",
    "number_within_groups", "space_count", "strict_date",
]
