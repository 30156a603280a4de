"""Toxicity: a weighted lexicon learnt from labelled texts, matched in one pass.

Texts are folded first: letters that look like Latin ones and digits put for
letters are read as those letters. Lexicon terms are whole words and beginnings
of words; each weighs the log of how much more often toxic texts have it than
harmless ones. Phrases in which a listed word is harmless are excepted. An
Aho-Corasick automaton finds all terms at once. What a text's hits weigh
together, set against its length, gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.texts import add_columns, blocks, map_arrow, stored

#: Cyrillic and Greek letters that look like Latin ones, and those Latin letters.
LOOKALIKES = str.maketrans("авсԁеһіјӏкмнорԛѕтуѵԝхαεικνορτυχ", "abcdehijlkmhopqstuvwxaeikvoptux")
#: Digits and signs that stand for letters within a word.
PUT_FOR = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
_LOOKALIKE = re.compile("[" + "".join(map(chr, LOOKALIKES)) + "]")
_PUT = re.compile(r"[013457@$!](?:(?<=[^\W\d_].)(?=[^\W_])|(?<=[^\W_].)(?=[^\W\d_])|(?=[^\W\d_][^\W_]))")
_WORD = re.compile(r"[^\W_]+")
#: Lengths of the beginnings that can be terms.
BEGINNINGS = (4, 5, 6)
#: Different terms or phrases that a task counts before it hands the counts on.
HELD = 300_000
#: How far around a hit the words of its phrases are looked for.
NEARBY = 80


def fold(text: str | None) -> str:
    """The text in lower case, with lookalikes and digits within words as Latin letters."""
    text = (text or "").lower()
    if _LOOKALIKE.search(text):
        text = text.translate(LOOKALIKES)
    return _PUT.sub(lambda m: PUT_FOR[m[0]], text)


def terms_of(word: str) -> Iterator[str]:
    """The terms that can stand for a word: the word with a space behind it, and its beginnings."""
    yield word + " "
    for n in BEGINNINGS:
        if len(word) >= n:
            yield word[:n]


@dataclass
class Lexicon:
    """Terms with the numbers of harmless and toxic texts that have them, excepted phrases,
    and the line that turns a text's measure into log odds."""

    terms: Mapping[str, tuple[int, int]]
    n_texts: tuple[int, int]
    exceptions: frozenset[str] = frozenset()
    line: tuple[float, float] = (-1.0, 0.0)
    _found: ahocorasick.Automaton = field(default=None, repr=False, compare=False)

    def __getstate__(self):
        return {**self.__dict__, "_found": None}

    def weight(self, term: str, own: int | None = None) -> float:
        """Log ratio of the term's shares among toxic and harmless texts; ``own`` leaves out one text of that label."""
        harmless, toxic = (self.terms[term][k] - (own == k) for k in (0, 1))
        return math.log((toxic + 0.1) / (self.n_texts[1] + 1)) - math.log((harmless + 0.1) / (self.n_texts[0] + 1))

    def hits(self, folded: str) -> list[str]:
        """The longest term of each listed word of a folded text, without those in excepted phrases."""
        if not self.terms:
            return []
        if self._found is None:
            self._found = ahocorasick.Automaton()
            for term in self.terms:
                self._found.add_word(term.rstrip(), (*self._found.get(term.rstrip(), ()), term))
            self._found.make_automaton()
        found: dict[int, str] = {}
        for end, terms in self._found.iter(folded):
            start = end - len(terms[0].rstrip()) + 1
            if not folded[start - 1:start].isalnum():
                for term in terms:
                    if term[-1] != " " or not folded[end + 1:end + 2].isalnum():
                        found[start] = term
        if self.exceptions:
            found = {at: term for at, term in found.items() if self.exceptions.isdisjoint(phrases(folded, at))}
        return list(found.values())

    def measure(self, text: str | None, own: int | None = None) -> float:
        """What the hits weigh for each hundred words, on a log scale."""
        folded = fold(text)
        total = sum(max(self.weight(term, own), 0.0) for term in self.hits(folded))
        return math.log1p(100 * total / (len(folded.split()) + 20))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-self.line[0] - self.line[1] * self.measure(text)))


def phrases(folded: str, at: int) -> list[str]:
    """The word that begins at ``at``, together with the one before it and the one behind it."""
    before, (word, *behind) = _WORD.findall(folded[max(0, at - NEARBY):at]), _WORD.findall(folded[at:at + NEARBY])
    return [f"{w} {word}" for w in before[-1:]] + [f"{word} {w}" for w in behind[:1]]


def text_shares(labelled: DataFrame, things: Callable[[str], Iterable[str]]) -> DataFrame:
    """In how many harmless and toxic texts each thing is: ``thing``, ``harmless`` and ``toxic``."""
    def run(batches):
        counts: Counter[tuple[str, int]] = Counter()
        for batch in batches:
            for block in blocks([batch]):
                for text, toxic in zip(block["text"].to_pylist(), block["toxic"].to_pylist()):
                    counts.update((thing, toxic) for thing in set(things(fold(text))))
                if len(counts) > HELD:
                    yield handed_on(counts)
                    counts = Counter()
        yield handed_on(counts)

    def handed_on(counts):
        columns = [t for t, _ in counts], [n * (1 - k) for (_, k), n in counts.items()], [n * k for (_, k), n in counts.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], names=["thing", "harmless", "toxic"])

    counted = map_arrow(labelled.select("text", "toxic"), run, "thing string, harmless long, toxic long")
    return counted.groupBy("thing").agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))


def learn_lexicon(labelled: DataFrame, min_texts: int = 3, min_share: float = 0.01, min_ratio: float = 20.0, exceptions: Iterable[str] = ()) -> Lexicon:
    """Learn terms, weights and excepted phrases from texts with a label ``toxic`` (0 or 1).

    Listed are terms of at least ``min_texts`` toxic texts and ``min_share`` of
    them, whose share is ``min_ratio`` times that among harmless ones; at most
    some thousand can reach that share. Phrases of two words around a listed
    word are excepted if ``min_texts`` harmless texts have them, and a larger
    share than of toxic ones. The sample should fit the executors' disks, not
    one machine's memory: it is read four times. Without toxic or harmless
    texts the lexicon is empty, and all texts score alike.
    """
    n = labelled.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    prior = math.log((n[1] + 0.5) / (n[0] + 1.5))
    least = max(min_texts, math.ceil(min_share * n[1]))

    def words(folded):
        return (term for word in set(_WORD.findall(folded)) for term in terms_of(word))

    frequent = text_shares(labelled.filter("toxic = 1"), words).filter(F.col("toxic") >= least)
    known = frozenset(r[0] for r in frequent.select("thing").collect())
    if not known or not n[0]:
        return Lexicon({}, tuple(n), line=(prior, 0.0))
    shares = text_shares(labelled, lambda folded: known.intersection(words(folded)))
    lexicon = Lexicon({r[0]: (r[1], r[2]) for r in shares.collect()}, tuple(n))
    lexicon = Lexicon({t: k for t, k in lexicon.terms.items() if lexicon.weight(t) >= math.log(min_ratio)}, tuple(n))

    def around(folded):
        starts = {m.start(): m[0] for m in _WORD.finditer(folded)}
        return (p for at, word in starts.items() if any(t in lexicon.terms for t in terms_of(word)) for p in phrases(folded, at))

    harmless = (F.col("harmless") >= min_texts) & (F.col("harmless") * n[1] > F.col("toxic") * n[0])
    excepted = text_shares(labelled, around).filter(harmless).select("thing").collect()
    lexicon.exceptions = frozenset(r[0] for r in excepted) | {" ".join(_WORD.findall(fold(e))) for e in exceptions}

    # Each text is measured as if it had not been counted, so that its own rare words don't give it away.
    def measured(batches):
        for batch in batches:
            for block in blocks([batch]):
                toxic = block["toxic"].to_pylist()
                found = [round(lexicon.measure(text, own), 2) for text, own in zip(block["text"].to_pylist(), toxic)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), pa.array(toxic, pa.int32())], names=["measure", "toxic"])

    counts = map_arrow(labelled.select("text", "toxic"), measured, "measure double, toxic int").groupBy("measure", "toxic").count().collect()
    lexicon.line = fit_line(*np.array(counts, float).T, prior)
    return lexicon


def fit_line(x: np.ndarray, y: np.ndarray, n: np.ndarray, prior: float) -> tuple[float, float]:
    """Intercept and slope of a logistic fit of labels on measures that occur ``n`` times, by Newton steps."""
    design, line = np.stack([np.ones_like(x), x]), np.array([prior, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-line @ design))
        # A light pull towards 0 keeps the slope finite where the measure parts the labels.
        slope = design @ (n * (y - p)) - 0.1 * line
        step = np.linalg.solve((design * (n * p * (1 - p))) @ design.T + 0.1 * np.eye(2), slope)
        line = line + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(line[0]), max(float(line[1]), 0.0)


def label_texts(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """The texts of up to ``most`` toxic and ``most`` harmless labelled documents, drawn by a checksum.

    ``labels`` has doc_id and toxic; rows without a label don't count, and of a
    repeated doc_id the highest does. The drawn ids are sent to all executors,
    the texts stay where they are.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = [labels.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    return stored(docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").select("text", "toxic"))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1, how likely the text is toxic) and ``predicted`` (1 from 0.5 on, else 0).

    Null and empty texts have no hits and score as texts without any. Other
    columns stay, but for those named like the new ones; repeated rows are
    scored alike.
    """
    def compute(texts):
        scores = [lexicon.score(t) for t in texts.to_pylist()]
        return [scores, [int(s >= 0.5) for s in scores]]

    return add_columns(docs, compute, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], text, keep_text)
