"""Column expressions for the text quirks of the source systems.

All of these are native Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_text(c, old: str, new: str) -> Column:
    """Substring replace of every occurrence, e.g. ',' -> ' /' in profession."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def recode_values(c, mapping: dict[str, str]) -> Column:
    """Whole-value replacement; values outside `mapping` pass unchanged."""
    c = _col(c)
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def clean_category(c) -> Column:
    """Strip leading and trailing white space (blanks, tabs, line breaks);
    a value left empty becomes null. Inner spaces, case and accents stay."""
    stripped = F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def parse_decimal_comma(c) -> Column:
    """'1234,56' -> 1234.56. A thousands mark is not understood: '1.234,56'
    is not a plain number once the comma is a dot, so it gives null."""
    text = F.trim(F.replace(_col(c), F.lit(","), F.lit(".")))
    plain = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")
    return F.when(plain, text.try_cast("double"))


def postal_prefix(c, width: int = 8, n: int = 4) -> Column:
    """First `n` digits of the zero-padded postal code, as text.

    Blanks and a trailing '.0' (a float re-read as text) are removed first;
    anything that is then not 1 to `width` digits gives null."""
    text = F.regexp_replace(F.trim(_col(c)), r"\.0$", "")
    ok = text.rlike(rf"^\d{{1,{width}}}$")
    return F.when(ok, F.substring(F.lpad(text, width, "0"), 1, n))


def normalise_tax_id(c, width: int = 11) -> Column:
    """Digits only, left-padded with zeros to `width`; empty gives null.
    Longer digit strings are kept whole rather than truncated."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    padded = F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
    return F.when(F.length(digits) > 0, padded)


def count_to_flag(c, yes: str = "SIM", no: str = "NAO") -> Column:
    """0 -> 'NAO', 1 or more -> 'SIM', anything else (null, negative) -> null."""
    c = _col(c)
    return F.when(c == 0, F.lit(no)).when(c >= 1, F.lit(yes))


def binary_to_flag(c, yes: str = "SIM", no: str = "NAO") -> Column:
    """0 -> 'NAO'; every other value, null included, -> 'SIM'."""
    c = _col(c)
    return F.when(c.isNotNull() & (c == 0), F.lit(no)).otherwise(F.lit(yes))


def ordinal_map(c, scale: dict[str, float]) -> Column:
    """Rank of a category on a hand-written scale; unmapped values give null."""
    pairs = []
    for level, rank in scale.items():
        pairs += [F.lit(level), F.lit(float(rank))]
    return F.try_element_at(F.create_map(*pairs), _col(c))
