"""Small value mappings: flags, thresholds, label lookups and code ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ICD-9 chapters as inclusive numeric ranges, numbered 1..17 in order,
# followed by the prefix codes 'V' (supplementary, 18) and 'E' (external
# causes, 19). A value between ranges, non-numeric text and null map to 0.
ICD9_CHAPTER_RANGES = [
    (1, 139), (140, 239), (240, 279), (280, 289), (290, 319), (320, 389),
    (390, 459), (460, 519), (520, 579), (580, 629), (630, 679), (680, 709),
    (710, 739), (740, 759), (760, 779), (780, 799), (800, 999),
]
ICD9_PREFIX_CHAPTERS = {"V": 18, "E": 19}
DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def map_code_ranges(code: Column, ranges=ICD9_CHAPTER_RANGES,
                    prefixes=ICD9_PREFIX_CHAPTERS, default: int = 0) -> Column:
    """Range lookup: the 1-based index of the inclusive range holding the
    numeric code; prefix letters map to their own number; else ``default``."""
    # Casts also take text such as '250D'; only plain decimals are codes.
    number = F.when(code.rlike(DECIMAL), code.try_cast("double"))
    expr = F.lit(default)
    for idx in range(len(ranges) - 1, -1, -1):
        lo, hi = ranges[idx]
        expr = F.when((number >= lo) & (number <= hi), F.lit(idx + 1)).otherwise(expr)
    for prefix, value in prefixes.items():
        expr = F.when(code.startswith(prefix), F.lit(value)).otherwise(expr)
    return F.when(code.isNull(), F.lit(default)).otherwise(expr).cast("int")


def encode_binary(value: Column, positive: str = "Yes", negative: str | None = "No") -> Column:
    """Two-valued text to 1/0.

    With ``negative`` given: ``positive`` -> 1, ``negative`` -> 0, else null.
    With ``negative=None``: exactly ``positive`` -> 1, everything else -> 0.
    """
    if negative is None:
        return F.when(value.eqNullSafe(F.lit(positive)), 1).otherwise(0)
    return F.when(value == positive, 1).when(value == negative, 0)


def not_exactly(value: Column, token: str) -> Column:
    """0 where the value is exactly ``token``, else 1 (null included)."""
    return F.when(value.eqNullSafe(F.lit(token)), 0).otherwise(1)


def threshold(score: Column, t: float = 0.5) -> Column:
    """1 where the score is strictly above ``t``, else 0."""
    return F.when(score > F.lit(t), 1).otherwise(0)


def lookup_labels(value: Column, mapping: dict) -> Column:
    """Map a value through a small literal dictionary; unmapped gives null."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), value)
