"""Key and hashing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dashed(hex32: Column) -> Column:
    """Format 32 hex digits as 8-4-4-4-12, the textual UUID layout."""
    return F.regexp_replace(hex32, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def dashed_md5(text: Column) -> Column:
    """Lower-case MD5 hex of the text, dashed 8-4-4-4-12."""
    return dashed(F.md5(text))


def surrogate_key(*cols: Column | str) -> Column:
    """Surrogate key: dashed MD5 of the non-null key values joined by '_'.

    Null parts are skipped and parts are not escaped, so ('a_b', 'c') and
    ('a', 'b_c') collide; a key constraint check catches that. When every part
    is null the key falls back to a random UUID. Key parts should be strings
    or integers (Spark prints doubles as 1.0E7).
    """
    joined = F.concat_ws("_", *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.when(joined == "", F.expr("uuid()")).otherwise(dashed_md5(joined))


def hash_unit_interval(seed: int, key: Column) -> Column:
    """Deterministic value in [0, 1) from a seeded hash of a key.

    The first 8 hex digits of MD5('<seed>_<key>') read as an unsigned integer,
    divided by 2^32. Stable under repartitioning and reproducible in SQL.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}_"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_split(seed: int, key: Column, test_fraction: float) -> Column:
    """'test' where the seeded key hash falls below ``test_fraction``, else 'train'."""
    return F.when(hash_unit_interval(seed, key) < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))
