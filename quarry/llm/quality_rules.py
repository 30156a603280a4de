"""Quality rules on how well a public vocabulary fits a text.

A tokenizer trained on ordinary text needs few tokens for ordinary words. Runs
of symbols, shouting, broken encodings and random strings need many, or fall
back to single bytes, and repeated filler uses few different tokens. How well it
fits ordinary text depends on the script, so each script has its own bands for
these figures. They decide what is rejected, beside plain rules on length and
repetition.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.texts import NOT_SPACE, add_columns, flat, grams, hash_spans, mix, per_row, spans

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


class Band(NamedTuple):
    """What a kept text must reach or stay under."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    max_symbol_share: float
    min_entropy: float
    #: For scripts that don't part words by spaces: how many signs a word has.
    chars_per_word: float | None = None


#: Scripts of which a vocabulary has single signs, and those it mostly spells in bytes.
SIGNS, BYTES = Band(0.6, 12.0, 0.4, 0.2, 3.0), Band(0.2, 12.0, 1.0, 0.2, 2.5)
#: By the script that most of a text's signs belong to; None is for all others. Signs of no script count for the first.
BANDS: dict[str | None, Band] = {
    "LATIN": Band(1.0, 12.0, 0.3, 0.17, 3.0),
    "CYRILLIC": Band(1.0, 12.0, 0.3, 0.17, 3.0),
    **dict.fromkeys(("GREEK", "ARABIC", "HEBREW", "GEORGIAN", "ARMENIAN", "DEVANAGARI", "BENGALI", "TAMIL"), SIGNS),
    "THAI": SIGNS._replace(chars_per_word=4.0),
    "CJK": Band(0.4, 12.0, 0.6, 0.2, 3.0, chars_per_word=2.0),
    "HANGUL": Band(0.4, 12.0, 0.6, 0.2, 3.0),
    **dict.fromkeys(("LAO", "KHMER", "MYANMAR"), BYTES._replace(chars_per_word=5.0)),
    # Each syllable ends with a point.
    "TIBETAN": BYTES._replace(max_symbol_share=0.35, chars_per_word=5.0),
    None: BYTES,
}
#: Letters are named after their script, but for these.
NAMED = {"HIRAGANA": "CJK", "KATAKANA": "CJK", "BOPOMOFO": "CJK", "IDEOGRAPHIC": "CJK", "COMBINING": "", "MODIFIER": "", "VARIATION": ""}


@functools.cache
def script_table(scripts: tuple[str | None, ...]) -> np.ndarray:
    """For each code point, which of the scripts it belongs to; 0 also for signs of no script."""
    place = {name: k for k, name in enumerate(scripts)} | {"": 0}
    out = np.zeros(0x110000, np.uint8)
    for code in range(128, len(out)):
        if unicodedata.category(chr(code))[0] in "LM":
            # Wide, narrow and ornamental forms belong to the plain letter's script.
            name = re.split("[ -]", unicodedata.name(unicodedata.normalize("NFKC", chr(code)).strip()[:1] or " ", ""))[0]
            out[code] = place.get(NAMED.get(name, name), place.get(None, 0))
    return out


def main_script(data: np.ndarray, off: np.ndarray, scripts: tuple[str | None, ...]) -> np.ndarray:
    """Which of the scripts most signs of each text belong to, white space aside."""
    n = len(off) - 1
    at = np.flatnonzero(data >= 0xC0)
    lead, tail = data[at].astype(np.int64), [data[np.minimum(at + k, len(data) - 1)].astype(np.int64) & 0x3F for k in (1, 2, 3)]
    code = np.select([lead < 0xE0, lead < 0xF0], [(lead & 0x1F) << 6 | tail[0], (lead & 0x0F) << 12 | tail[0] << 6 | tail[1]],
                     (lead & 0x07) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2])
    row = np.searchsorted(off, at, "right") - 1
    count = np.bincount(row * len(scripts) + script_table(scripts)[code], minlength=n * len(scripts)).reshape(n, len(scripts))
    count[:, 0] += per_row(NOT_SPACE[data] & (data < 0x80), off)
    return count.argmax(1)


@functools.cache
def piece_model(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray, np.ndarray]:
    """The tokenizer and, for each of its ids, whether it is a single byte, and whether it has signs but no letter, vowel sign or digit."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    ids = range(model.get_piece_size())
    is_byte = np.array([model.is_byte(i) for i in ids])
    pieces = [model.id_to_piece(i).strip("\u2581") for i in ids]
    return model, is_byte, np.array([p != "" and not any(c.isalnum() or unicodedata.category(c)[0] == "M" for c in p) for p in pieces]) & ~is_byte


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order] = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(keys) else False
    return out


def text_measures(texts: pa.Array) -> tuple[list[np.ndarray], tuple]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text, and its words."""
    data, off = flat(texts)
    inside, n = NOT_SPACE[data], len(off) - 1
    start, end = spans(inside, off)
    words = hash_spans(data, start, end)
    bounds = np.searchsorted(start, off)
    n_words = np.diff(bounds)
    row = np.repeat(np.arange(n), n_words)

    line_start, line_end = spans(data != 10, off)
    has_word = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_row = np.searchsorted(off, line_start, "right") - 1
    lines = mix(hash_spans(data, line_start, line_end) + line_row.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]
    dup_lines = np.bincount(line_row, minlength=n) - np.bincount(line_row[first], minlength=n)

    windows, at = grams(words, row, 3)
    again = at[repeated(mix(windows + row[at].astype(np.uint64)))]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True
    return [n_words, per_row(inside & ((data & 0xC0) != 0x80), off), per_row(SYMBOLS[data], off), dup_lines,
            np.bincount(row[covered], minlength=n)], (data, start, end, words, row)


def token_measures(model: sentencepiece.SentencePieceProcessor, is_byte: np.ndarray, is_symbol: np.ndarray,
                   data: np.ndarray, start: np.ndarray, end: np.ndarray, words: np.ndarray, row: np.ndarray, n: int) -> list[np.ndarray]:
    """Tokens, byte tokens, symbol tokens and token entropy in bits of each of n texts.

    No token spans words, so each different word is encoded once.
    """
    _, first, which = np.unique(words, return_index=True, return_inverse=True)
    raw = data.tobytes()
    coded = model.encode([raw[a:z].decode() for a, z in zip(start[first].tolist(), end[first].tolist(), strict=True)], num_threads=1)
    size = np.fromiter(map(len, coded), np.int64, len(coded))
    tokens = np.fromiter((t for ids in coded for t in ids), np.int64, int(size.sum()))
    begin = np.concatenate([[0], np.cumsum(size)])[:-1]
    owner = np.repeat(np.arange(len(size)), size)
    kinds = [np.bincount(owner, kind[tokens], len(size)) for kind in (is_byte, is_symbol)]
    per_word = size[which]
    n_tokens = np.bincount(row, per_word, n)
    starts = np.cumsum(per_word) - per_word
    used = tokens[np.arange(int(per_word.sum())) + np.repeat(begin[which] - starts, per_word)]
    pairs = np.sort(np.repeat(row, per_word) * len(is_byte) + used)
    edge = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, np.int64)
    count = np.diff(np.concatenate([edge, [len(pairs)]]))
    total = np.maximum(n_tokens, 1)
    entropy = np.log2(total) - np.bincount(pairs[edge] // len(is_byte), count * np.log2(count), n) / total
    return [n_tokens, *[np.bincount(row, k[which], n) for k in kinds], np.where(n_tokens > 0, entropy, 0.0)]


def in_band(bands: dict[str | None, Band], script: Column) -> Column:
    """Whether a row's token measures lie in the band of its script, given by its place in ``bands``."""
    def test(b: Band) -> Column:
        chars, share = F.col("chars_per_token"), F.col("byte_share")
        return chars.between(b.min_chars_per_token, b.max_chars_per_token) & (share <= b.max_byte_share) & (F.col("symbol_share") <= b.max_symbol_share) & (F.col("token_entropy") >= b.min_entropy)

    fits = F.lit(False)
    for k, band in enumerate(bands.values()):
        fits = F.when(script == k, test(band)).otherwise(fits)
    return fits


def judge_quality(docs: DataFrame, model_file: str, bands: dict[str | None, Band] | None = None, min_words: int = 50,
                  max_repeat_percent: int = 50, keep_text: bool = True, count_signs: bool = False) -> DataFrame:
    """Measure and judge every text; ``model_file`` is a SentencePiece vocabulary with byte fallback.

    Adds n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that repeat an earlier line), n_repeat_words (words in 3-word
    windows that occur again), chars_per_token, byte_share, symbol_share, token_entropy,
    base_failed (under ``min_words`` words, or a larger share of repeated words
    than allowed) and kept. Input columns of these names are replaced. A null text
    is an empty one: it has no words and is not kept. With ``count_signs``, a text
    in a script without spaces between words has enough words if it is long enough.
    """
    bands = bands or BANDS
    scripts = tuple(bands)
    sign_counts = np.array([b.chars_per_word or np.inf for b in bands.values()])
    with open(model_file, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def measure(texts: pa.Array) -> list[np.ndarray]:
        plain, words = text_measures(texts)
        script = main_script(*flat(texts), scripts)
        words_or_signs = np.maximum(plain[0], plain[1] / sign_counts[script]) if count_signs else plain[0]
        enough = words_or_signs >= min_words
        return plain + token_measures(*piece_model(content.value), *words, len(texts)) + [script, enough]

    longs = [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    doubles = [T.StructField(c, T.DoubleType()) for c in ("_tokens", "_byte_tokens", "_symbol_tokens", "token_entropy")]
    judged = [T.StructField("_script", T.LongType()), T.StructField("_enough", T.BooleanType())]
    out = add_columns(docs, measure, longs + doubles + judged, keep_text=keep_text)
    tokens = F.greatest(F.col("_tokens"), F.lit(1.0))
    out = out.withColumns({"chars_per_token": F.col("word_chars") / tokens, "byte_share": F.col("_byte_tokens") / tokens, "symbol_share": F.col("_symbol_tokens") / tokens,
                           "base_failed": ~F.col("_enough") | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))})
    return out.withColumn("kept", ~F.col("base_failed") & in_band(bands, F.col("_script"))).drop("_tokens", "_byte_tokens", "_symbol_tokens", "_script", "_enough")
