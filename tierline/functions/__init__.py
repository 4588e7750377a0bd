"""Column expressions built only from Spark built-in functions."""

from tierline.functions.text import (
    WHITESPACE,
    blank_to_null,
    digits_only,
    normalize_code,
    space_trim,
    strip_ws,
    title_case,
)
from tierline.functions.audit import ingestion_date_text, run_timestamp

__all__ = [
    "WHITESPACE",
    "blank_to_null",
    "digits_only",
    "normalize_code",
    "space_trim",
    "strip_ws",
    "title_case",
    "ingestion_date_text",
    "run_timestamp",
]
