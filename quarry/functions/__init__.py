"""Column expressions: keys, dates, codes."""

from quarry.functions.codes import (
    ICD9_CHAPTER_RANGES,
    ICD9_PREFIX_CHAPTERS,
    encode_binary,
    lookup_labels,
    map_code_ranges,
    not_exactly,
    threshold,
)
from quarry.functions.dates import month_bucket, parse_date, parse_date_by
from quarry.functions.keys import dashed_md5, hash_split, hash_unit_interval, surrogate_key

__all__ = [
    "ICD9_CHAPTER_RANGES",
    "ICD9_PREFIX_CHAPTERS",
    "dashed_md5",
    "encode_binary",
    "hash_split",
    "hash_unit_interval",
    "lookup_labels",
    "map_code_ranges",
    "month_bucket",
    "not_exactly",
    "parse_date",
    "parse_date_by",
    "surrogate_key",
    "threshold",
]
