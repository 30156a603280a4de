"""Token counts from one exact length histogram.

Documents are encoded once and counted by encoded length. Sums over all longer
lengths then answer, for every context limit: how many documents reach it, how
many tokens are kept when texts are cut there, and any quantile of the lengths.
"""

from __future__ import annotations

import base64
import functools
import re

import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.texts import add_columns, stored

#: How byte-level vocabularies of this kind part a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Runs of white space that are too long for the pattern's engine.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@functools.cache
def rank_encoding(ranks: bytes) -> tiktoken.Encoding:
    """An encoding from the content of a rank file (base64 token and rank a line)."""
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def count_tokens(encoding: tiktoken.Encoding, text: str | None) -> int:
    """The encoded length of a text.

    A run of white space is one piece, but for its last character if a word
    follows. Very long runs are cut out as such pieces before the pattern sees them.
    """
    total, at = 0, 0
    for run in LONG_SPACE.finditer(text or ""):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at:run.start()])) + len(encoding._encode_single_piece(text[run.start():end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:])) if text else 0


def add_token_counts(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Replace the text column by ``n_tokens``, the length of the whole encoded text; 0 for null.

    ``ranks_file`` is read on the driver; workers get its content.
    """
    with open(ranks_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(texts):
        encoding = rank_encoding(content.value)
        return [[count_tokens(encoding, t) for t in texts.to_pylist()]]

    return add_columns(docs, count, [T.StructField("n_tokens", T.LongType())], text, keep_text=False)


def length_histogram(counted: DataFrame) -> DataFrame:
    """One row for each length that occurs in ``n_tokens``; none for an empty table.

    Columns: n_tokens; n_docs of that length; docs_reaching, of that length or
    longer; docs_share, of that length or shorter, which makes the first row with
    docs_share >= q the q-quantile; total_tokens of all documents;
    truncated_tokens, what is kept of them when texts are cut at this length.
    """
    lengths = stored(counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs")))
    # Sums run within blocks of lengths and over the blocks, so no task needs all lengths.
    lengths = lengths.withColumns({"_block": F.floor(F.col("n_tokens") / 4096), "_tokens": F.col("n_tokens") * F.col("n_docs")})
    blocks = lengths.groupBy("_block").agg(F.sum("n_docs").alias("_d"), F.sum("_tokens").alias("_t"))
    later = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    blocks = blocks.select("_block", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in ("_d", "_t")],
                           F.sum("_d").over(whole).alias("_docs"), F.sum("_t").over(whole).alias("total_tokens"))
    here = Window.partitionBy("_block").orderBy(F.desc("n_tokens"))
    reaching = F.col("_d_later") + F.sum("n_docs").over(here)
    tokens_reaching = F.col("_t_later") + F.sum("_tokens").over(here)
    return lengths.join(blocks, "_block").select(
        "n_tokens", "n_docs", reaching.alias("docs_reaching"),
        ((F.col("_docs") - reaching + F.col("n_docs")) / F.col("_docs")).alias("docs_share"), "total_tokens",
        (F.col("total_tokens") - tokens_reaching + reaching * F.col("n_tokens")).alias("truncated_tokens"))


def truncated_total(histogram: DataFrame, limit: int) -> Column:
    """Aggregate over a histogram: tokens kept when every text is cut at any ``limit``."""
    return F.sum(F.least(F.col("n_tokens"), F.lit(limit)) * F.col("n_docs"))
