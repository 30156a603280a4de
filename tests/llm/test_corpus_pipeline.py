"""Stages of the corpus pipeline on documents with columns of their own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_other_columns_pass_through_unchanged(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(60)
    extra = {"n_words": "a", "n_bytes": "b", "size": "c", "copy": "d", "target": "e", "n_removed": "f"}
    docs = docs.withColumns({c: F.concat(F.lit(v), F.col("doc_id")) for c, v in extra.items()})
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf0001).cache()
        assert set(docs.columns) <= set(out.columns), name
        assert out.count() > 0 and out.filter(" or ".join(f"`{c}` != concat('{v}', doc_id)" for c, v in extra.items())).count() == 0, name
    assert "copy_" in out.columns
