"""From raw documents to a training mix, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the input tables. It returns documents, which are written and read again for
the next stage, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, mixing, near_duplicates, quality_rules, repeats
from quarry.llm.queries import tokenizer_file
from quarry.llm.texts import stored
from quarry.sources import read_table


#: What the stages read or bring up to date. Other columns only pass through.
OWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def passing_through(stage: Callable) -> Callable:
    """Rename other columns while a stage runs, so that none is taken for, or replaced by, one that it computes."""
    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = {c: f"_passing_{i}" for i, c in enumerate(docs.columns) if c not in OWN_COLUMNS}
        out = stage(spark, docs.withColumnsRenamed(names), sf_dir)
        # A new column gives way to one that was there before.
        taken = {c: f"{c}_" for c in out.columns if c in names}
        return out.withColumnsRenamed(taken).withColumnsRenamed({new: old for old, new in names.items()})

    return run


@passing_through
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that the quality rules reject."""
    return quality_rules.judge_quality(docs, tokenizer_file("piece_bpe_32k.model"), count_signs=True).filter("kept").select(docs.columns)


@passing_through
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its 5-word shingles."""
    return near_duplicates.keep_one(docs)


@passing_through
def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings that an earlier document has, and drop documents of which nothing is left."""
    cut = repeats.remove_repeats(docs).filter("n_removed = 0 or text != ''")
    return counted(cut, F.col("n_removed") > 0).select(docs.columns)


@passing_through
def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that consist mostly of them."""
    cut = decontaminate.remove_items(docs, read_table(spark, sf_dir, "benchmark"))
    return counted(cut, F.lit(True)).select(docs.columns)


@passing_through
def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources reach their target weights; ``copy`` numbers the repeats."""
    mixed = mixing.mix_sources(docs).filter("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))


def counted(docs: DataFrame, changed: Column) -> DataFrame:
    """Bring n_chars, where there is one, up to date with changed texts."""
    return docs.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", cut_benchmark_passages),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
