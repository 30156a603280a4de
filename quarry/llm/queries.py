"""The corpus operators bound to the tables of a folder, with production parameters.

Each function takes the session and the folder that holds ``<table>.parquet``.
Tokenizer vocabularies are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, language, lengths, mixing, near_duplicates, quality_rules, repeats, resampling, toxicity, urls
from quarry.llm.texts import stored
from quarry.sources import read_table

#: Sites that are let in or kept out whatever their urls say.
SITE_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A number below ``parts`` from a checksum of doc_id, to hold texts out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words stand in passages of benchmark items, and in which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark_items(docs, read_table(spark, data_dir, "benchmark"), keep_text=False)
    n_hit = decontaminate.count_hit(F.col("hit_words"))
    return marked.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return urls.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, sources weighing 1, 2, 3 in turn."""
    docs = stored(read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact histogram of encoded lengths, with totals for every context limit."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return lengths.length_histogram(lengths.add_token_counts(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of them is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    network = language.train_network(docs, fold(5) != 0)
    return language.identify_language(docs.drop("lang"), network, keep_text=False).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge_quality(docs, tokenizer_file("piece_bpe_32k.model"), keep_text=False)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the documents that resemble those labelled good and harmless, as many as are labelled so, and none with a toxic passage."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.avg(good.cast("double"))).first()[0] or 0.0
    return resampling.resample(docs, good, share, toxic=F.col("toxic") == 1, labels=labels).select("doc_id", "log_ratio", "draw", "selected")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic; a fifth of them is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").filter(fold(5) != 0)
    lexicon = toxicity.learn_lexicon(toxicity.label_texts(docs, labels))
    return toxicity.score_toxicity(docs, lexicon, keep_text=False).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long strings that earlier ones have."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), keep_text=False)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their 3-word shingles."""
    return near_duplicates.link_near_duplicates(read_table(spark, data_dir, "documents"), n=3, percent=90)
