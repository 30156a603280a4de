"""Prescriber targeting: roll prescriptions up per doctor, label high
prescribers, fit propensity models, segment doctors into tiers and publish a
ranked call list.

``prescriptions`` is the large table (one row per doctor x drug event, with a
group practice holding a large share of all rows). Every per-doctor step is a
hash aggregation whose partial (map-side) stage collapses the hot doctor's
rows before the shuffle, so no task receives that doctor's raw rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.codes import encode_binary, lookup_labels, threshold
from quarry.functions.keys import hash_split, hash_unit_interval
from quarry.operators import metrics, profile
from quarry.operators.clean import one_row_per_key
from quarry.operators.columns import qcol
from quarry.operators.features import (ScalerFit, anova_f_scores, fit_categories, fit_pca, fit_standard_scaler, indicator_name,
                                       load_fit, one_hot_exprs, save_fit, scaler_from_state, scaler_state, to_long)
from quarry.operators.models import (fit_gbt, fit_weighted_logistic, gbt_probability, kmeans_fit,
                                     logistic_probability)
from quarry.operators.ranges import exact_median, range_parts
from quarry.operators.silhouettes import silhouette, silhouettes
from quarry.operators.warehouse import ts_literal
from quarry.session import new_run_dir
from quarry.sources.tables import read_table

ATTRIBUTES = ["age", "gender", "specialty_x", "years_experience", "location", "hospital_affiliation",
              "num_patients_per_day", "prescription_volume", "attended_drug_seminar", "received_sample",
              "drug_price_sensitivity", "trust_in_pharma"]
DRUG_MEASURES = ["average_cost_eur", "efficacy_rating", "side_effect_score"]
NUMERIC_FEATURES = ["age", "years_experience", "num_patients_per_day", "prescription_volume",
                    "drug_price_sensitivity", "trust_in_pharma", "average_cost_eur", "efficacy_rating",
                    "side_effect_score", "sample_received_ratio", "seminar_attended_ratio"]
CATEGORICAL_FEATURES = ["gender", "specialty_x", "location", "hospital_affiliation", "attended_drug_seminar",
                        "received_sample", "marketing_push"]
SPLIT_SEED = 42
TEST_FRACTION = 0.3
SWEEP_SEED = 43
SWEEP_HOLDOUT = 0.2
SWEEP_TREES = list(range(20, 31))
SELECTED_K = 15
TIERS = 4
TIER_KS = [2, 3, 4, 5]
BACKTEST_CUTOFF = dt.datetime(2026, 1, 1)
BACKTEST_SCHEMA = "tenth int, doctors bigint, mean_probability double, active_doctors bigint, later_rate double, lift double"
# Default call-list descriptions; tiers are numbered by ascending mean
# prescription volume, so the numbers carry meaning.
TIER_DESCRIPTIONS = {
    0: "Low-volume prescribers: lowest priority for calls",
    1: "Moderate-volume prescribers: tertiary target",
    2: "High-volume prescribers: secondary target",
    3: "Highest-volume prescribers: primary target",
}


def prescriptions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Prescription events, one row per rx_id (resent rows are identical copies),
    with some columns or all. Only the columns named are read."""
    events = read_table(spark, data_dir, "prescriptions")
    return (events.select("rx_id", *columns) if columns else events).distinct()


def profile_load(doctors: DataFrame) -> DataFrame:
    """One row per doctor: exact copies collapse; if a doctor carried two
    different rows the one with the latest updated_at wins (ties broken by
    the full row, so the choice is deterministic)."""
    return one_row_per_key(doctors, ["doctor_id"], prefer=["updated_at"])


def most_frequent(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per key, the most frequent non-null value, ties to the smallest.

    Counted per (key, value) first, so the per-key step sees one row per
    distinct value."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(key).agg(
        F.min_by(F.col(value), F.struct(-F.col("n"), F.col(value))).alias(out))


def doctor_rollup_of(rx: DataFrame) -> DataFrame:
    """One feature row per doctor from deduplicated prescription events.

    Two aggregation levels over one scan: first per (doctor, marketing push),
    then per doctor. Every aggregate combines map-side (counts, sums, and
    "first non-null in (recorded_at, rx_id) order" as the minimum of an
    (order, value) struct), so a doctor with a large share of all events
    reaches the per-doctor step as a handful of partial rows.
    """
    order = [F.col("recorded_at"), F.col("rx_id")]

    def first_known(c):
        return F.min(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))).alias(c)

    yes_no = encode_binary(F.col("prescribed"))
    per_push = rx.groupBy("doctor_id", "marketing_push").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(yes_no).alias("rate_sum"), F.count(yes_no).alias("rate_n"),
        *[first_known(c) for c in ATTRIBUTES],
        *[F.sum(c).alias(f"{c}__sum") for c in DRUG_MEASURES],
        *[F.count(c).alias(f"{c}__n") for c in DRUG_MEASURES],
        F.sum(encode_binary(F.col("received_sample"), "Yes", None)).alias("sample_yes"),
        F.sum(encode_binary(F.col("attended_drug_seminar"), "Yes", None)).alias("seminar_yes"))
    usual_push = F.min(F.when(F.col("marketing_push").isNotNull(),
                              F.struct((-F.col("n")).alias("neg_n"), F.col("marketing_push").alias("v"))))
    doc = per_push.groupBy("doctor_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        (F.sum("rate_sum") / F.sum("rate_n")).alias("prescribed_rate"),
        *[F.min(c)["v"].alias(c) for c in ATTRIBUTES],
        *[(F.sum(f"{c}__sum") / F.sum(f"{c}__n")).alias(c) for c in DRUG_MEASURES],
        usual_push["v"].alias("marketing_push"),
        (F.sum("sample_yes") / F.sum("n")).alias("sample_received_ratio"),
        (F.sum("seminar_yes") / F.sum("n")).alias("seminar_attended_ratio"))
    return doc.select("doctor_id", "n_rows", "prescribed_rate", *ATTRIBUTES, *DRUG_MEASURES, "marketing_push",
                      "sample_received_ratio", "seminar_attended_ratio")


def label_doctors(rollup: DataFrame) -> DataFrame:
    """prescribed_binary = 1 when the rate is strictly above the median rate."""
    m = F.lit(exact_median(rollup, "prescribed_rate")).cast("double")
    return rollup.select("doctor_id", "prescribed_rate", m.alias("median_rate"),
                         F.when(F.col("prescribed_rate") > m, 1).otherwise(0).alias("prescribed_binary"))


@dataclass(frozen=True)
class PropensityFit:
    """All that scoring a doctor needs: scaling, categories, and the coefficients of the selected features."""

    scaler: ScalerFit
    categories: dict[str, list]
    coefficients: dict[str, float]
    intercept: float

    def features(self, doctors: DataFrame) -> DataFrame:
        """doctor_id and the selected features. An unknown number counts as the mean; a
        category that the fit has not seen matches no indicator."""
        encoded = doctors.select("doctor_id", *self.scaler.exprs(null_as_zero=True), *one_hot_exprs(self.categories))
        missing = [c for c in self.coefficients if c not in encoded.columns]
        return encoded.select("doctor_id", *[F.lit(0.0).alias(c) if c in missing else qcol(c) for c in self.coefficients])

    def score(self, doctors: DataFrame) -> DataFrame:
        """doctor_id, the probability of label 1, and whether it exceeds a half."""
        probability = logistic_probability(self.coefficients, self.intercept)
        return self.features(doctors).select("doctor_id", probability.alias("probability")).withColumn("predicted", threshold(F.col("probability"), 0.5))

    def save(self, spark: SparkSession, path: str) -> None:
        save_fit(spark, {"scaler": scaler_state(self.scaler), "categories": self.categories,
                         "coefficients": self.coefficients, "intercept": self.intercept}, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PropensityFit":
        state = load_fit(spark, path)
        return cls(scaler_from_state(state["scaler"]), state["categories"], state["coefficients"], state["intercept"])


class TargetingRun:
    """One targeting run over ``prescriptions`` in ``data_dir``, or over the
    ``events`` given; intermediate tables are written under a fresh folder of the
    shared root."""

    def __init__(self, spark: SparkSession, data_dir: str, events: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.events = events
        self.root = new_run_dir(spark, "targeting")

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def rollup(self) -> DataFrame:
        events = prescriptions(self.spark, self.data_dir) if self.events is None else self.events
        return self._store(doctor_rollup_of(events), "rollup")

    @cached_property
    def labels(self) -> DataFrame:
        return label_doctors(self.rollup)

    @cached_property
    def categories(self) -> dict[str, list]:
        return fit_categories(self.rollup, CATEGORICAL_FEATURES)

    @property
    def feature_names(self) -> list[str]:
        return NUMERIC_FEATURES + [indicator_name(c, v) for c, vals in self.categories.items() for v in vals]

    def wide_features(self) -> DataFrame:
        """doctor_id plus every feature, standardized over all doctors; null numeric values give 0."""
        scaler = fit_standard_scaler(self.rollup, NUMERIC_FEATURES)
        return self.rollup.select("doctor_id", *scaler.exprs(null_as_zero=True), *one_hot_exprs(self.categories))

    @cached_property
    def features(self) -> DataFrame:
        return self._store(self.wide_features(), "features")

    @cached_property
    def split(self) -> DataFrame:
        return split_doctors(self.rollup)

    @cached_property
    def scores(self) -> DataFrame:
        long = to_long(self.features, ["doctor_id"], self.feature_names)
        f = anova_f_scores(long, "doctor_id", "feature", "value", self.labels, "prescribed_binary")
        w = Window.orderBy(F.desc_nulls_last("f_score"), "feature")
        top = f.orderBy(F.desc_nulls_last("f_score"), "feature").limit(SELECTED_K)
        return top.withColumn("rank", F.row_number().over(w))

    @cached_property
    def selected(self) -> list[str]:
        return [r["feature"] for r in self.scores.orderBy("rank").collect()]

    @cached_property
    def modelling(self) -> DataFrame:
        """doctor_id, split, label and the all-doctor feature values."""
        return self._store(self.features.join(self.split, "doctor_id").join(
            self.labels.select("doctor_id", "prescribed_binary"), "doctor_id"), "modelling")

    @cached_property
    def train_rollup(self) -> DataFrame:
        return self.rollup.join(self.split.filter(F.col("split") == "train").select("doctor_id"), "doctor_id")

    @cached_property
    def propensity(self) -> "PropensityFit":
        """The logistic model; scaler and encoder are fitted on training doctors only, like the model."""
        scaler = fit_standard_scaler(self.train_rollup, NUMERIC_FEATURES)
        categories = fit_categories(self.train_rollup, CATEGORICAL_FEATURES)
        unfitted = PropensityFit(scaler, categories, dict.fromkeys(self.selected, 0.0), 0.0)
        data = unfitted.features(self.train_rollup).join(self.labels.select("doctor_id", "prescribed_binary"), "doctor_id")
        coefficients, intercept = fit_weighted_logistic(self._store(data, "propensity_rows"), self.selected, "prescribed_binary")
        return replace(unfitted, coefficients=coefficients, intercept=intercept)

    @cached_property
    def logistic(self) -> DataFrame:
        scored = self.propensity.score(self.rollup)
        return (scored.join(self.split, "doctor_id").join(self.labels.select("doctor_id", "prescribed_binary"), "doctor_id")
                .select("doctor_id", "split", "probability", "prescribed_binary", "predicted"))

    @cached_property
    def gbt_model(self):
        return fit_gbt(self.modelling.filter(F.col("split") == "train"), self.selected, "prescribed_binary")

    @cached_property
    def gbt(self) -> DataFrame:
        scored = gbt_probability(self.gbt_model, self.modelling, self.selected,
                                 ["doctor_id", "split", "prescribed_binary"])
        return scored.withColumn("predicted", threshold(F.col("probability"), 0.5))

    def kmeans(self, k: int):
        return kmeans_fit(self.features, self.feature_names, k)

    @cached_property
    def tiers(self) -> DataFrame:
        assigned, _ = self.kmeans(TIERS)
        assigned = self._store(assigned.select("doctor_id", F.col("__cluster").alias("cluster"),
                                               F.col("__dist").alias("distance")), "clusters")
        vol = assigned.join(self.rollup.select("doctor_id", "prescription_volume"), "doctor_id")
        order = vol.groupBy("cluster").agg(F.avg("prescription_volume").alias("v"), F.count(F.lit(1)).alias("n"))
        rank = order.select("cluster", (F.row_number().over(
            Window.orderBy(F.asc_nulls_first("v"), "n", "cluster")) - 1).alias("tier"))
        return assigned.join(rank, "cluster").select("doctor_id", F.col("tier").cast("int"), "distance")

    @cached_property
    def targeting(self) -> DataFrame:
        return self.gbt.select("doctor_id", F.col("probability").alias("prescription_probability")).join(
            self.tiers, "doctor_id").select("doctor_id", "prescription_probability", "tier",
                                            lookup_labels(F.col("tier"), TIER_DESCRIPTIONS).alias("tier_description"))


# ---------------------------------------------------------------------------
# Queries


def doctor_profile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_load(read_table(spark, data_dir, "doctors"))


def doctor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return doctor_rollup_of(prescriptions(spark, data_dir))


def prescriber_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return TargetingRun(spark, data_dir).labels


def doctor_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    run = TargetingRun(spark, data_dir)
    return to_long(run.features, ["doctor_id"], run.feature_names)


def doctor_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return TargetingRun(spark, data_dir).scores


def split_doctors(doctors: DataFrame) -> DataFrame:
    return doctors.select("doctor_id", hash_split(SPLIT_SEED, F.col("doctor_id"), TEST_FRACTION).alias("split"))


def doctor_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the ids are read: the split needs nothing else."""
    return split_doctors(read_table(spark, data_dir, "prescriptions").select("doctor_id").distinct())


def doctor_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    run = TargetingRun(spark, data_dir)
    pca = fit_pca(run.features, run.feature_names, 2)
    return run.features.select("doctor_id", *pca.exprs(), F.lit(pca.explained[0]).alias("explained_1"),
                               F.lit(pca.explained[1]).alias("explained_2"))


def prescribing_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    rx = prescriptions(spark, data_dir, "marketing_push", "specialty_x", "prescribed").withColumn(
        "__y", encode_binary(F.col("prescribed")))
    return profile.rate_by_group(rx, ["marketing_push", "specialty_x"], "__y")


def prescriber_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    run = TargetingRun(spark, data_dir)
    labelled = run.rollup.join(run.labels.select("doctor_id", "prescribed_binary"), "doctor_id")
    out = profile.crosstab_counts(labelled, CATEGORICAL_FEATURES, "prescribed_binary")
    return out.select(F.col("column_name").alias("attribute"), "value",
                      F.col("label").alias("prescribed_binary"), F.col("rows").alias("doctors"))


def prescriber_propensity_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return TargetingRun(spark, data_dir).logistic.select("doctor_id", "split", "probability", "predicted")


def prescriber_propensity_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    return TargetingRun(spark, data_dir).gbt.select("doctor_id", "split", "probability", "predicted")


def profiles_as_rollups(profiles: DataFrame) -> DataFrame:
    """Profiled doctors in the form of the roll-up, each profile as the doctor's only record.
    What only prescriptions tell is unknown."""
    unknown = [F.lit(None).cast("double").alias(c) for c in DRUG_MEASURES] + [F.lit(None).cast("string").alias("marketing_push")]
    return profiles.withColumnRenamed("specialty", "specialty_x").select(
        "doctor_id", *ATTRIBUTES, *unknown,
        F.coalesce((F.col("received_sample") == "Yes").cast("double"), F.lit(0.0)).alias("sample_received_ratio"),
        F.coalesce((F.col("attended_drug_seminar") == "Yes").cast("double"), F.lit(0.0)).alias("seminar_attended_ratio"))


def doctor_profile_scoring(spark: SparkSession, data_dir: str, fit_path: str | None = None) -> DataFrame:
    """Prescribing propensity of every profiled doctor, also of those without prescriptions.

    Scores with the model stored at ``fit_path``. Without one, a model is first
    fitted on the prescriptions and stored, as the job that trains it would do.
    """
    if fit_path is None:
        fit_path = f"{new_run_dir(spark, 'propensity')}/fit"
        TargetingRun(spark, data_dir).propensity.save(spark, fit_path)
    scores = PropensityFit.load(spark, fit_path).score(profiles_as_rollups(doctor_profile_load(spark, data_dir)))
    writers = read_table(spark, data_dir, "prescriptions").select("doctor_id").distinct().withColumn("has_prescriptions", F.lit(True))
    return scores.join(writers, "doctor_id", "left").select("doctor_id", "probability", "predicted", F.coalesce("has_prescriptions", F.lit(False)).alias("has_prescriptions"))


def gbt_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = TargetingRun(spark, data_dir)
    imp = run.gbt_model.featureImportances.toArray().tolist()
    ranked = sorted(zip(run.selected, imp), key=lambda t: (-t[1], t[0]))[:5]
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)],
                                 "feature string, importance double, rank int")


def gbt_tree_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy per ensemble size, from one fit of the largest ensemble.

    Boosting is sequential and, without subsampling, deterministic, so the
    first n trees of the largest model are the n-tree model; each prefix's
    margin is a running sum of weighted tree outputs in one projection.
    """
    run = TargetingRun(spark, data_dir)
    data = run.modelling.filter(F.col("split") == "train").withColumn(
        "__h", hash_unit_interval(SWEEP_SEED, F.col("doctor_id")))
    fit_rows = data.filter(F.col("__h") >= SWEEP_HOLDOUT)
    holdout = data.filter(F.col("__h") < SWEEP_HOLDOUT)
    model = fit_gbt(fit_rows, run.selected, "prescribed_binary", n_trees=max(SWEEP_TREES))
    from quarry.operators.models import assemble

    scored = assemble(holdout.select("doctor_id", "prescribed_binary", *run.selected), run.selected)
    for i, tree in enumerate(model.trees):
        scored = tree.setPredictionCol(f"__t{i}").setFeaturesCol("features").transform(scored)
    weights = list(model.treeWeights)
    margin = F.lit(0.0)
    aggs = []
    for i, w in enumerate(weights):
        margin = margin + F.lit(float(w)) * F.col(f"__t{i}")
        n = i + 1
        if n in SWEEP_TREES:
            prob = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))
            aggs.append(F.avg((threshold(prob, 0.5) == F.col("prescribed_binary")).cast("double")).alias(f"a{n}"))
    row = scored.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    accs = [(n, row[f"a{n}"]) for n in SWEEP_TREES]
    best = max(accs, key=lambda t: (t[1] if t[1] is not None else -1, -t[0]))[0]
    return spark.createDataFrame([(n, a, int(row["n"]), n == best) for n, a in accs],
                                 "n_trees int, accuracy double, holdout_rows bigint, best boolean")


def doctor_kmeans_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return TargetingRun(spark, data_dir).tiers


def tier_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    run = TargetingRun(spark, data_dir)
    points = run.features.select("doctor_id", *run.feature_names)
    for k in TIER_KS:
        assigned, _ = kmeans_fit(points, run.feature_names, k)
        points = assigned.select(*points.columns, F.col("__cluster").alias(f"__tiers{k}"))
    # One pass over all pairs of doctors serves every number of tiers.
    s = silhouettes(points, "doctor_id", run.feature_names, [f"__tiers{k}" for k in TIER_KS])
    results = list(zip(TIER_KS, s.agg(*[F.avg(f"s{i}") for i in range(len(TIER_KS))]).first()))
    best = max(results, key=lambda t: (t[1], -t[0]))[0]
    return spark.createDataFrame([(k, v, k == best) for k, v in results], "k int, silhouette double, best boolean")


def location_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    run = TargetingRun(spark, data_dir)
    pts = run.features.select("doctor_id", *NUMERIC_FEATURES).join(
        run.rollup.select("doctor_id", "location"), "doctor_id").filter(F.col("location").isNotNull())
    s = silhouette(pts, "doctor_id", NUMERIC_FEATURES, "location")
    # The total over all locations is the row without one.
    return s.rollup(F.col("cluster").alias("location")).agg(F.count(F.lit(1)).cast("bigint").alias("doctors"), F.avg("s").alias("silhouette")).select(
        "location", "doctors", "silhouette")


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    run = TargetingRun(spark, data_dir)
    d = run.tiers.join(run.rollup, "doctor_id")

    def share(col, value):
        return F.avg(encode_binary(F.col(col), value, None).cast("double"))

    main = d.groupBy("tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("size"), F.avg("years_experience").alias("avg_experience"),
        F.avg("prescription_volume").alias("avg_volume"),
        F.avg("drug_price_sensitivity").alias("avg_price_sensitivity"), F.avg("trust_in_pharma").alias("avg_trust"),
        share("location", "Urban").alias("urban_ratio"), share("hospital_affiliation", "Yes").alias("affiliated_ratio"),
        share("received_sample", "Yes").alias("sample_ratio"),
        share("attended_drug_seminar", "Yes").alias("seminar_ratio"))
    top = most_frequent(d, "tier", "specialty_x", "top_specialty")
    return main.join(top, "tier", "left")


def doctor_targeting_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked call list, also written as CSV with a header in list order."""
    run = TargetingRun(spark, data_dir)
    order = [F.desc("tier"), F.desc("prescription_probability"), F.asc("doctor_id")]
    listing = run._store(run.targeting, "targeting_list")
    listing.orderBy(*order).write.option("header", True).csv(f"{run.root}/targeting_csv")
    return listing.orderBy(*order)


def targeting_list_backtest(spark: SparkSession, data_dir: str, cutoff: dt.datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Whether the doctors ranked highest at ``cutoff`` prescribed most afterwards, by tenths of the ranking.

    The ranking knows only events taken in before the cutoff, for its features,
    labels and fits alike. A tenth's later rate is the mean over its doctors who
    decided on a prescription since, and its lift compares that with all of
    them. Figures without such doctors are null. The ranked list is written too.
    """
    known = prescriptions(spark, data_dir).filter(F.col("ingested_at") < ts_literal(cutoff))
    run = TargetingRun(spark, data_dir, known)
    if run.rollup.isEmpty():
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    ranked = run._store(ranked_tenths(run.gbt.select("doctor_id", "probability")), "ranked_list")
    decided = encode_binary(F.col("prescribed"))
    later = (prescriptions(spark, data_dir, "doctor_id", "prescribed", "recorded_at")
             .filter((F.col("recorded_at") >= ts_literal(cutoff)) & decided.isNotNull()).groupBy("doctor_id").agg(F.avg(decided).alias("rate")))
    tenths = ranked.join(later, "doctor_id", "left").groupBy("tenth").agg(
        F.count(F.lit(1)).alias("doctors"), F.avg("probability").alias("mean_probability"), F.count("rate").alias("active_doctors"),
        F.avg("rate").alias("later_rate"), F.sum("rate").alias("rates"))
    # At most ten rows are left to compare with each other.
    every = Window.partitionBy()
    overall = F.try_divide(F.sum("rates").over(every), F.sum("active_doctors").over(every))
    return tenths.withColumn("lift", F.try_divide("later_rate", overall)).drop("rates")


def ranked_tenths(scored: DataFrame) -> DataFrame:
    """Add ``rank``, by probability from the highest, then doctor_id, and the ``tenth`` it falls in.

    Ranks are counted range by range, so no task orders all doctors.
    """
    parts = range_parts(scored.withColumn("below", -F.col("probability")), ["below", "doctor_id"])
    sizes = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    inside = F.row_number().over(Window.partitionBy("part").orderBy("below", "doctor_id"))
    ranked = parts.withColumn("rank", inside + lookup_labels(F.col("part"), before).cast("bigint"))
    return ranked.select("doctor_id", "probability", "rank", F.ceil(F.col("rank") * 10 / total).cast("int").alias("tenth"))


def top_doctors_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    run = TargetingRun(spark, data_dir)
    w = Window.partitionBy("tier").orderBy(F.desc("prescription_probability"), "doctor_id")
    ranked = run.targeting.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 10)
    return ranked.select("tier", F.col("rank").cast("int"), "doctor_id", "prescription_probability",
                         "tier_description")


def prescriber_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    run = TargetingRun(spark, data_dir)
    test = {name: df.filter(F.col("split") == "test") for name, df in
            [("logistic", run.logistic), ("gbt", run.gbt)]}
    return metrics.compare_models(test, "prescribed_binary", "predicted", "probability")


def prescriber_drug_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per doctor and drug type: events, prescribing rate (Yes / No events,
    others left out) and mean cost, for territory planning.

    One aggregation keyed by (doctor, drug type) over the deduplicated
    events; it combines map-side, so the hot prescriber costs one partial row
    per task and drug type.
    """
    rx = prescriptions(spark, data_dir)
    return rx.groupBy("doctor_id", "drug_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.avg(encode_binary(F.col("prescribed"))).alias("prescribed_rate"),
        F.avg("average_cost_eur").alias("mean_cost_eur"))
