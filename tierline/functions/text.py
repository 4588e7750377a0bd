"""Text cleansing expressions.

All helpers return Spark ``Column`` expressions made of built-in functions, so
they stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters treated as white space by the cleansing rules: space (U+0020),
# tab (U+0009) and no-break space (U+00A0).
WHITESPACE = " \t\u00a0"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def space_trim(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_c(col))


def strip_ws(col: Column | str, chars: str = WHITESPACE) -> Column:
    """Strip leading and trailing characters of ``chars`` (space, tab, no-break space)."""
    return F.btrim(_c(col), F.lit(chars))


def title_case(col: Column | str) -> Column:
    """Upper-case the first character and each character after a space; lower-case the rest."""
    return F.initcap(_c(col))


def digits_only(col: Column | str) -> Column:
    """Keep the ASCII digits 0-9; null stays null and text without digits becomes ''."""
    return F.regexp_replace(_c(col), "[^0-9]", "")


def normalize_code(col: Column | str, case: str = "lower", spaces_to: str | None = None) -> Column:
    """Normalize a code value: strip white space, fix the case, optionally replace inner spaces.

    ``normalize_code("Method", spaces_to="_")`` turns ``' Bank Transfer '`` into ``bank_transfer``.
    """
    out = strip_ws(col)
    out = F.lower(out) if case == "lower" else F.upper(out) if case == "upper" else out
    if spaces_to is not None:
        out = F.replace(out, F.lit(" "), F.lit(spaces_to))
    return out


def blank_to_null(col: Column | str) -> Column:
    """Turn empty text into null; other values unchanged."""
    c = _c(col)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)
