"""URL filter: explicit host and path rules, else a weighted vocabulary of terms.

One Aho-Corasick automaton finds all terms of the vocabulary in a url at once.
A hit counts only between boundaries: the characters beside it are not letters
or digits. One strict term rejects a url, and so do several distinct soft ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.texts import add_columns

#: Terms of sites that serve pornography, gambling, spam or drugs for sale.
STRICT = ("adult", "adult-x", "bdsm", "camgirl", "casino", "cheap-pills", "escort", "free-bets", "hentai", "malware",
          "milf", "online-casino", "payday-loan", "phishing", "porn", "porno", "pornstar", "slots", "spam", "spam-farm",
          "sportsbook", "viagra", "warez", "xvideos", "xxx")
#: Terms that are harmless alone and tell of such sites together.
SOFT = ("ads", "bet", "bets", "betting", "bonus", "cams", "cheap", "crack", "dating", "farm", "free", "hot", "jackpot",
        "keygen", "lottery", "nude", "pills", "poker", "sex", "sexy", "torrent", "track", "win", "xx")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both are empty for a null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of the (verdict, host, path) rules that fits, as a struct, or null.

    A rule fits its host and all subdomains, where the path starts with its path.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        here = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        fits = F.when(here, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def term_hits(urls: pa.Array, strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT) -> list[list[int]]:
    """For each url, its numbers of distinct strict and of distinct soft terms."""
    found = ahocorasick.Automaton()
    for weight, terms in ((0, soft), (1, strict)):
        for term in terms:
            found.add_word(term, (weight, term))
    if len(found):
        found.make_automaton()
    counts: list[list[int]] = [[], []]
    for url in urls.to_pylist():
        low, hits = (url or "").lower(), set()
        for end, (weight, term) in found.iter(low) if len(found) else ():
            start = end - len(term) + 1
            if not (low[start - 1:start].isalnum() or low[end + 1:end + 2].isalnum()):
                hits.add((weight, term))
        n_strict = sum(w for w, _ in hits)
        counts[0].append(n_strict)
        counts[1].append(len(hits) - n_strict)
    return counts


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = (), min_soft: int = 2,
               strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT) -> DataFrame:
    """Judge the column ``url`` of every row.

    Adds host, path, rule (null where none fits), n_strict, n_soft and verdict
    (``allow`` or ``block``); input columns of these names are replaced. A rule
    outweighs the vocabulary. A null or empty url has no terms and is allowed;
    repeated rows are judged alike.
    """
    counted = add_columns(pages, lambda urls: term_hits(urls, strict, soft),
                          [T.StructField("n_strict", T.LongType()), T.StructField("n_soft", T.LongType())], text="url")
    host, path = split_url(F.col("url"))
    by_terms = F.when((F.col("n_strict") > 0) | (F.col("n_soft") >= min_soft), "block").otherwise("allow")
    fitting = counted.withColumns({"host": host, "path": path}).withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    return fitting.withColumns({"verdict": F.coalesce(F.col("rule.verdict"), by_terms), "rule": F.col("rule.rule")})
