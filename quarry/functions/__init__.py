"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from quarry.functions.text import (
    alnum_tokens,
    alpha_tokens,
    base_name,
    is_blank,
    posting_list,
    strip_whitespace,
    tokenize_query,
    utf8_weight,
)
from quarry.functions.time import (
    hour_of,
    micros_to_timestamp,
    month_of,
    year_micros_filter,
    year_of,
)
from quarry.functions.formatting import hive_text_field

__all__ = [
    "alnum_tokens",
    "alpha_tokens",
    "base_name",
    "is_blank",
    "posting_list",
    "strip_whitespace",
    "tokenize_query",
    "utf8_weight",
    "hour_of",
    "micros_to_timestamp",
    "month_of",
    "year_micros_filter",
    "year_of",
    "hive_text_field",
]
