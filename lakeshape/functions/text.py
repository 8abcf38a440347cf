"""Text expressions used on rule cells and landing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that a rule table uses for "no attribute in this slot"; they are
# the missing-value markers a spreadsheet or pandas export leaves behind.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_case(c: str | Column) -> Column:
    """Lower-case a text column; null stays null."""
    return F.lower(_col(c))


def underscore_spaces(c: str | Column) -> Column:
    """Replace each space by '_', one for one; tabs and other white space stay."""
    return F.translate(_col(c), " ", "_")


def normalise_name(c: str | Column) -> Column:
    """Rule-cell normal form: lower case, then spaces to underscores, nothing trimmed.

    'Rx Paid' -> 'rx_paid', ' A  b ' -> '_a__b_'.
    """
    return underscore_spaces(lower_case(c))


def is_unused_cell(c: str | Column) -> Column:
    """True when a rule's attribute cell marks an unused slot: null, '' or a missing token."""
    v = _col(c)
    return v.isNull() | (v == "") | v.isin(MISSING_TOKENS)


def normalise_attribute(c: str | Column) -> Column:
    """Normalised attribute name of a rule cell, or null when the slot is unused."""
    return F.when(~is_unused_cell(c), normalise_name(c))


def is_blank(c: str | Column) -> Column:
    """True when text is null or only white space (Unicode white space included)."""
    v = _col(c)
    return v.isNull() | v.rlike(r"(?U)^\s*$")
