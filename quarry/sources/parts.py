"""Read in tasks what Spark has written to the shared folder."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs


def part_batches(uri: str) -> Iterator[pa.RecordBatch]:
    """The rows of a folder of Parquet part files, in the order of the files' names."""
    # Spark writes local folders as file:/x; Arrow reads file:///x.
    files, path = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    parts = sorted(f.path for f in files.get_file_info(pyarrow.fs.FileSelector(path)) if f.path.endswith(".parquet"))
    for part in parts:
        yield from pyarrow.dataset.dataset(part, filesystem=files, format="parquet").to_batches()
