"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Equal sets are collapsed first. The rest are partitioned into clusters of similar
sets by banded min-hashes, and clusters into groups of bounded size. The
token-group matrix keeps each group's union of tokens: a set can only be similar to
a member if the union has enough of its tokens, so all other groups stay closed.

Links within a group are found there. Sets that did not join their cluster's main
component then query all other groups of the cluster. Any link has either both ends
in the main component or one end that asks, so none within a cluster is lost; two
sets just at the threshold fall into different clusters with a probability of about
one in 50,000, and more similar ones more seldom.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import NOT_SPACE, blocks, flat, grams, hash_spans, map_arrow, mix, spans, stored

BANDS = 16
#: Sets in a group, and how many of a cluster's first sets stand in each of its groups.
GROUP, LANDMARKS = 256, 4
_ODD = np.random.default_rng(99).integers(1, 2**63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def token_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, one after the other, and their offsets.

    A text with fewer than n words has all of them as its only token; one without words has none.
    """
    data, off = flat(texts)
    start, end = spans(NOT_SPACE[data], off)
    words = hash_spans(data, start, end, fold=True)
    n_words = np.diff(np.searchsorted(start, off))
    row = np.repeat(np.arange(len(texts)), n_words)
    h, at = grams(words, row, n)
    owner = row[at]
    for k in range(1, n):
        few, at = grams(words, row, k)
        keep = n_words[row[at]] == k
        h, owner = np.concatenate([h, few[keep]]), np.concatenate([owner, row[at][keep]])
    order = np.argsort(owner, kind="stable")
    h, edges = h[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))
    sets = [np.unique(h[a:z]) for a, z in zip(edges[:-1], edges[1:], strict=True)]
    return np.concatenate(sets or [h]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def sketch(docs: DataFrame, n: int, rows: int) -> DataFrame:
    """For each text: n_shingles, a 128-bit digest of its set (a, b), and band keys from ``rows`` min-hashes each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            tokens, off = token_sets(block["text"], n)
            size, some = np.diff(off), np.flatnonzero(np.diff(off))
            out = np.zeros((BANDS + 2, len(size)), np.uint64)
            if len(some):
                for k, salt in enumerate(_ODD[:2]):
                    out[k, some] = np.add.reduceat(mix(tokens ^ salt), off[some])
                for band in range(BANDS):
                    key = np.full(len(some), band, np.uint64)
                    for r in range(rows):
                        key = mix(key * _ODD[0] + np.minimum.reduceat(tokens * _ODD[2 + band * rows + r], off[some]))
                    out[band + 2, some] = key
            bands = pa.ListArray.from_arrays(np.arange(0, BANDS * len(size) + 1, BANDS, dtype=np.int32), pa.array(np.ascontiguousarray(out[2:].T).view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(size), *[pa.array(x.view(np.int64)) for x in out[:2]], bands], names=["doc_id", "n_shingles", "a", "b", "bands"])

    return stored(map_arrow(docs, run, "doc_id long, n_shingles long, a long, b long, bands array<long>"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id (columns a, b) can reach: (id, component).

    Each round passes the smallest neighbour's component on and then follows it one step
    further, so chains shorten quickly. Only distinct pairs of ids move.
    """
    edges = stored(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct())
    state = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = edges.join(state.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        best = state.join(near, "id").select("id", F.least("component", "near").alias("best"), "component")
        jump = state.select(F.col("id").alias("best"), F.col("component").alias("further"))
        new = stored(best.join(jump, "best", "left").select("id", F.least("best", "further").alias("component"), (F.least("best", "further") != F.col("component")).alias("_moved")))
        if not new.filter("_moved").limit(1).count():
            return new.drop("_moved")
        state = new.drop("_moved")


def similar(common: np.ndarray, size: np.ndarray, other: int, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size + other - common)


def group_links(sets: list[np.ndarray], asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect a group's sets as all their links do.

    ``asks`` tells which sets look for partners; with all, a set that is reached asks only those
    not reached yet.
    """
    size = np.array([len(s) for s in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    # The group's column of the token-group matrix: how many members have each token.
    union, column, members = np.unique(tokens, return_inverse=True, return_counts=True)
    links, everyone = [], bool(asks.all())
    waiting, queue = np.ones(len(sets), bool), []
    for first in np.flatnonzero(asks).tolist():
        queue.append(first)
        while queue:
            one = queue.pop()
            if everyone:
                if waiting[one]:
                    waiting[one] = False
                    members -= np.bincount(column[owner == one], minlength=len(union))
                if not waiting.any():
                    return links
            own = column[slice(*np.searchsorted(owner, [one, one + 1]))]
            # Who still waits must share this much of the set: the bound by the union of tokens.
            if 100 * np.count_nonzero(members[own] > (not everyone)) < percent * size[one]:
                continue
            here = np.zeros(len(union), bool)
            here[own] = True
            common = np.bincount(owner, here[column], len(sets)).astype(np.int64)
            found = similar(common, size, int(size[one]), percent) & (waiting if everyone else np.arange(len(sets)) != one)
            for other in np.flatnonzero(found).tolist():
                links.append((one, other))
                if everyone:
                    waiting[other] = False
                    queue.append(other)
            if everyone and found.any():
                members -= np.bincount(column[found[owner]], minlength=len(union))
    return links


def links_in_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within each (cluster, part) of rows with id, tokens and asks."""
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (r for b in batches for r in zip(*[b[c].to_pylist() for c in ("cluster", "part", "id", "tokens", "asks")], strict=True))
        for _, group in groupby(each, key=lambda r: r[:2]):
            _, _, ids, tokens, asks = zip(*group, strict=True)
            links = group_links([np.frombuffer(t, np.uint64) for t in tokens], np.array(asks), percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([ids[x[k]] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    dealt = rows.repartition(parts, "cluster", "part").sortWithinPartitions("cluster", "part", "id")
    return map_arrow(dealt, run, "a long, b long")


def link_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose sets of n-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are parted by white space, A-Z reads as a-z. Returns doc_id, n_shingles and
    component_id, the smallest doc_id that links reach, itself included. Texts without words
    are linked with nothing, nor are rows without doc_id, whose component is null. Repeated
    rows are linked like any equal texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = max(1, round(math.log(0.5) / math.log(percent / 100))) if percent < 100 else 6
    seen = sketch(docs, n, min(rows, 30))
    key = ["n_shingles", "a", "b"]
    classes = stored(seen.filter("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")).filter("id is not null"))
    bands = classes.select("id", F.explode("bands").alias("band"))
    near = bands.join(bands.groupBy("band").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("_n")).filter("_n > 1"), "band").select(F.col("id").alias("a"), "b")
    # A set in many bands is tied to one partner only, and its partners to each other.
    star = near.groupBy("a").agg(F.min("b").alias("one"), F.collect_set("b").alias("all"))
    clusters = components(star.select("a", F.col("one").alias("b")).union(star.select(F.explode("all"), "one").distinct()))

    # Groups of a cluster: numbered by a hash, as many as its size needs, with its first sets in each.
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("_parts"))
    placed = clusters.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("_parts")))
    first = Window.partitionBy("component").orderBy("id")
    landmarks = placed.filter("_parts > 1").withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= LANDMARKS)
    everywhere = landmarks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    placed = placed.unionByName(everywhere.drop("_n")).select("id", F.col("component").alias("cluster"), "part", "_parts").distinct()

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, off = token_sets(block["text"], n)
            yield pa.RecordBatch.from_arrays([block["id"], pa.array([found[a:z].tobytes() for a, z in zip(off[:-1], off[1:], strict=True)], pa.binary())], names=["id", "tokens"])

    members = clusters.select("id")
    texts = docs.join(members, docs["doc_id"] == members["id"]).select("id", "text")
    # A doc_id that stands for a class has one set; rows that repeat the id with other texts have others.
    sets = stored(map_arrow(texts, tokens, "id long, tokens binary").dropDuplicates(["id"]))
    links = stored(links_in_groups(placed.join(sets, "id").withColumn("asks", F.lit(True)), percent))

    # Sets outside their cluster's main component ask all its groups.
    large = placed.filter("_parts > 1")
    joined = components(links).withColumnRenamed("component", "_own")
    grown = large.select("id", "cluster", "_parts").distinct().join(joined, "id", "left").withColumn("_own", F.coalesce("_own", "id"))
    main = grown.groupBy("cluster", "_own").count().groupBy("cluster").agg(F.max_by("_own", F.struct("count", "_own")).alias("_main"))
    rest = stored(grown.join(main, "cluster").filter("_own != _main").select("id", "cluster", "_parts"))
    if rest.limit(1).count():
        asking = rest.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).withColumn("asks", F.lit(True))
        asked = large.join(rest.select("cluster").distinct(), "cluster", "left_semi").withColumn("asks", F.lit(False))
        both = asking.unionByName(asked).groupBy("id", "cluster", "part").agg(F.max("asks").alias("asks"))
        links = links.union(links_in_groups(both.join(sets, "id"), percent))

    linked = components(links)
    known = classes.select(*key, "id").join(linked, "id", "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    return seen.join(known, key, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Keep of each set of connected near-duplicates the document with the smallest doc_id.

    Returns the columns of ``docs``. Rows that repeat a kept doc_id are kept, and so are rows without one.
    """
    gone = link_near_duplicates(docs, n, percent).filter("component_id != doc_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
