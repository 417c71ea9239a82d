"""Column expressions shared by the operators: seeded hash draws, name clean-up, class names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical cell-type names by class code.
CELL_TYPE_NAMES = {0: "fibroblast", 1: "inflammatory", 2: "epithelial", 3: "others"}
# Display names of the cancer flag.
CANCER_NAMES = {0: "Not cancerous", 1: "Cancerous"}
# The class code whose cells are cancerous.
CANCEROUS_TYPE = 2

# Characters removed from both ends of delivered names (blanks, tabs and line breaks).
WHITESPACE = " \t\n\r\x0b\x0c"

TWO_POW_52 = float(2**52)


def md5_int(text: Column) -> Column:
    """First 13 hex digits of ``md5(text)`` read as a 52-bit integer."""
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def seeded_key(*parts) -> Column:
    """``'p1:p2:...'`` from literal or column parts, for hashing."""
    cols = [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.concat_ws(":", *[c.cast("string") for c in cols])


def uniform(*parts) -> Column:
    """A uniform draw in [0, 1) fixed by its parts, stable under retries and repartitioning."""
    return md5_int(seeded_key(*parts)) / F.lit(TWO_POW_52)


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks), keeping case."""
    return F.btrim(c, F.lit(WHITESPACE))


def normalise_name(c: Column) -> Column:
    """Trimmed and lower-cased name, for comparing delivered names with canonical ones.

    Lower-casing is the simple one, character by character: ``lower`` alone would make two
    characters of a dotted capital I and look at a sigma's neighbours."""
    return F.lower(F.translate(strip_ws(c), "\u0130\u03a3", "i\u03c3"))


def map_literal(mapping: dict) -> Column:
    """A map literal from a small fixed dictionary."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def cell_type_name(code: Column) -> Column:
    """Canonical cell-type name of a class code, null for unknown codes."""
    return F.try_element_at(map_literal(CELL_TYPE_NAMES), code)


def argmax_first(scores: Column) -> Column:
    """0-based index of the first largest value; null when any value is null or NaN."""
    bad = F.exists(scores, lambda x: x.isNull() | F.isnan(x))
    return F.when(bad | (F.size(scores) <= 0), F.lit(None)).otherwise(
        (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    )


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))
