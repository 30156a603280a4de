"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the expected number of its copies in the mix. The
rates are those nearest to 1 in relative entropy, measured over tokens, that
give each source its target of tokens. They have the form exp(multiplier), and
Newton steps on the convex dual find the multipliers: each step is a Spark job
over the token totals, solving all sources at once.

Rates become whole copies by systematic rounding: along a source's documents,
ordered by size, the running sum of the rates steps over a whole number once
for each copy. Neighbours have like sizes, so a source misses its target by
about one document at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import stored

#: Parts that the documents of one source and size are dealt to, so that no task orders them all.
PARTS = 256


def capped_targets(sources: DataFrame, cap: float = 3.0) -> DataFrame:
    """Share the tokens of all sources by weight, no source above ``cap`` times its own.

    ``sources`` has source, source_size and weight. What a capped source can't
    take is reshared among the rest by weight, until none is above its cap.
    Adds ``target``. A source without tokens gets 0.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    limit, share = cap * F.col("source_size"), 0.0
    while True:
        full = limit <= share * F.col("weight")
        taken, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return sources.withColumn("target", limit.cast("double"))
        more = (total - (taken or 0.0)) / weight
        if more <= share * (1 + 1e-12):
            return sources.withColumn("target", F.when(full, limit).otherwise(F.lit(share) * F.col("weight")).cast("double"))
        share = more


def balanced_rates(sources: DataFrame, tolerance: float = 1e-12, max_steps: int = 100) -> DataFrame:
    """Add ``rate`` to sources with source_size and target, by Newton steps on the dual.

    The dual of a source is size * exp(m) - target * m. Raises an error if the
    steps have not settled after ``max_steps``. Rates are 0 where a target is 0.
    """
    tilted = F.col("source_size") * F.exp("multiplier")
    off = F.when(F.col("target") > 0, (tilted - F.col("target")) / F.col("target")).otherwise(0.0)
    state = stored(sources.withColumn("multiplier", F.lit(0.0)))
    for _ in range(max_steps):
        if (state.agg(F.max(F.abs(off))).first()[0] or 0.0) <= tolerance:
            rate = F.when(F.col("target") > 0, F.round(F.exp("multiplier"), 9)).otherwise(0.0)
            return state.withColumn("rate", rate).drop("multiplier")
        # Far below the optimum a full step would leave the range of exp; 2 at most keeps convergence.
        step = F.when(F.col("target") > 0, F.greatest(F.lit(-2.0), F.least(F.lit(2.0), F.col("target") / tilted - 1))).otherwise(0.0)
        state = stored(state.withColumn("multiplier", F.col("multiplier") + step))
    raise RuntimeError(f"the rates have not settled after {max_steps} Newton steps")


def round_to_copies(docs: DataFrame, key: Column) -> DataFrame:
    """Turn ``rate`` into whole ``copies``, its floor or its ceiling, for rows with source and size.

    ``key`` orders the rows of one source and size; the result depends on it
    and the rows alone, so reruns agree.
    """
    group = ["source", "size"]
    docs = docs.withColumns({"_key": F.xxhash64(key), "_part": F.pmod(F.xxhash64(key, F.lit(1)), F.lit(PARTS))})

    def before(*keys: str, order: str) -> Column:
        return F.coalesce(F.sum("_n").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    counts = docs.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(*group).agg(F.sum("_n").alias("_n")).select(*group, before("source", order="size").alias("_smaller"))
    parts = counts.select(*group, "_part", before(*group, order="_part").alias("_earlier"))
    starts = null_safe_join(parts, sizes, group).withColumn("_start", F.col("_smaller") + F.col("_earlier"))
    placed = null_safe_join(docs, starts.drop("_smaller", "_earlier"), [*group, "_part"])
    place = F.col("_start") + F.row_number().over(Window.partitionBy(*group, "_part").orderBy("_key"))
    steps = F.floor(F.col("rate") * place + 0.5) - F.floor(F.col("rate") * (place - 1) + 0.5)
    return placed.withColumn("copies", steps.cast("long")).drop("_key", "_part", "_start")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys where null equals null."""
    right = right.withColumnsRenamed({k: f"_r_{k}" for k in keys})
    met = [left[k].eqNullSafe(right[f"_r_{k}"]) for k in keys]
    on = met[0]
    for m in met[1:]:
        on = on & m
    return left.join(right, on).drop(*[f"_r_{k}" for k in keys])


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), cap: float = 3.0) -> DataFrame:
    """Mix documents (doc_id, source, text or a given ``size``) by source.

    Sources in the order of their names, null last, get the weights in turn.
    Adds size, source_size, target (the source's), rate, copies and taken (words
    in the mix, repeats counted); input columns of these names are replaced,
    but for ``size``. No document has more than ``cap`` copies. Empty texts count
    as one copy at their source's rate and take nothing. Repeated rows are
    documents of their own.
    """
    docs = docs.drop("source_size", "target", "rate", "copies", "taken")
    if "size" not in docs.columns:
        docs = docs.withColumn("size", word_count(F.col("text")))
    sources = stored(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    # One row for each source: numbering them in one task is no burden.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (turn % len(weights) + 1).cast("int"))
    rates = balanced_rates(capped_targets(stored(sources.withColumn("weight", weight)), cap)).drop("weight")
    mixed = round_to_copies(null_safe_join(docs, rates, ["source"]), F.col("doc_id"))
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))
