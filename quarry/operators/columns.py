"""References to columns by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """Column reference that tolerates odd names (dots, brackets, spaces)."""
    return F.col("`" + name.replace("`", "``") + "`")
