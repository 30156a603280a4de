"""Readmission study: clean encounters, encode features, fit and evaluate a
binomial GLM with backward elimination.

Flow: dedup by encounter -> 0/1 label -> drop unknown diagnoses -> trim
upper outliers column by column -> cap visit counts -> dummy / chapter /
min-max features -> hashed 80/20 split -> GLM with p-values -> backward
elimination -> VIF, scoring and evaluation on both splits.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codes import map_code_ranges, threshold
from quarry.functions.keys import hash_split
from quarry.operators import metrics
from quarry.operators.clean import drop_sentinel_rows, filter_caps, trim_outliers_iqr
from quarry.operators.effects import fit_effects
from quarry.operators.features import (fit_categories, fit_minmax_scaler, gram_matrix, indicator_name,
                                       one_hot_exprs, to_long, vif_from_gram)
from quarry.operators.models import assemble, backward_eliminate, fit_logistic_glm, logistic_probability
from quarry.plans.encounters import DIAG_COLUMNS, encounters, one_per_encounter, readmission_label
from quarry.session import cut_lineage, new_run_dir

MEDICATIONS = ["insulin", "metformin", "repaglinide", "nateglinide", "chlorpropamide", "glimepiride",
               "acetohexamide", "glipizide", "glyburide", "tolbutamide", "pioglitazone", "rosiglitazone",
               "acarbose", "miglitol", "troglitazone", "tolazamide", "examide", "citoglipton",
               "glyburide_metformin", "glipizide_metformin", "glimepiride_pioglitazone",
               "metformin_pioglitazone"]
TRIM_COLUMNS = ["time_in_hospital", "num_lab_procedures", "num_procedures", "num_medications",
                "number_diagnoses"]
VISIT_CAPS = {"number_emergency": 2, "number_outpatient": 4, "number_inpatient": 4}
SCALED_COLUMNS = ["time_in_hospital", "num_lab_procedures", "num_medications", "number_inpatient",
                  "number_diagnoses"]
CATEGORICAL = (["race", "age", "discharge_disposition_id", "admission_source_id"] + MEDICATIONS
               + ["change", "diabetesMed"])
STUDY_COLUMNS = (["encounter_id", "race", "age", "discharge_disposition_id", "admission_source_id",
                  "insulin"] + DIAG_COLUMNS + ["time_in_hospital", "num_lab_procedures", "num_medications",
                                               "number_inpatient", "number_diagnoses"]
                 + MEDICATIONS[1:] + ["change", "diabetesMed", "readmitted"])
LABEL = "readmitted"
SPLIT_SEED = 42
TEST_FRACTION = 0.2
P_THRESHOLD = 0.05
# What the effect of a measured HbA1c is controlled for, beside the chapter of the first diagnosis.
EFFECT_CATEGORIES = ["race", "gender", "age"]
EFFECT_NUMBERS = ["time_in_hospital", "number_diagnoses"]
TREND_GRID = list(range(0, 21))


def clean_encounters(enc: DataFrame, report: list | None = None, columns: list[str] = STUDY_COLUMNS) -> DataFrame:
    """Cleaning for the study, with the columns to keep; appends per-step surviving row counts to ``report``."""
    base = cut_lineage(one_per_encounter(enc).withColumn(LABEL, readmission_label()))
    known = drop_sentinel_rows(base, ["diag_2", "diag_3"], "?")
    if report is not None:
        unknown = F.col("diag_2").eqNullSafe(F.lit("?")) | F.col("diag_3").eqNullSafe(F.lit("?"))
        counts = base.agg(F.count(F.lit(1)).alias("n"), F.count_if(~unknown).alias("k")).first()
        report.append({"step": "one_per_encounter", "rows": counts["n"]})
        report.append({"step": "known_diagnoses", "rows": counts["k"]})
    trims: list = []
    trimmed = trim_outliers_iqr(known, TRIM_COLUMNS, 1.5, trims if report is not None else None)
    capped = filter_caps(trimmed, VISIT_CAPS)
    out = capped.select(*columns)
    if report is not None:
        for t in trims:
            report.append({"step": f"trim_{t['column_name']}", "rows": t["remaining"]})
    return out


class ReadmissionStudy:
    """One run of the study over ``encounters`` in ``data_dir``, with its
    intermediate tables written under a fresh folder of the shared root."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = new_run_dir(spark, "readmission")
        self.steps: list = []

    @cached_property
    def cleaned(self) -> DataFrame:
        path = f"{self.root}/cleaned"
        clean_encounters(encounters(self.spark, self.data_dir), self.steps).write.parquet(path)
        self.steps.append({"step": "capped_visits", "rows": self.spark.read.parquet(path).count()})
        self.spark.createDataFrame(self.steps, "step string, rows long").coalesce(1).write.mode(
            "overwrite").json(f"{self.root}/cleaning_report")
        return self.spark.read.parquet(path)

    @cached_property
    def categories(self) -> dict[str, list]:
        return fit_categories(self.cleaned, CATEGORICAL)

    @cached_property
    def scaler(self):
        return fit_minmax_scaler(self.cleaned, SCALED_COLUMNS)

    @property
    def feature_names(self) -> list[str]:
        dummies = [indicator_name(c, v) for c, vals in self.categories.items() for v in vals[1:]]
        return dummies + DIAG_COLUMNS + SCALED_COLUMNS

    @cached_property
    def wide(self) -> DataFrame:
        """encounter_id, split, label and every feature as a double column."""
        c = self.cleaned
        split = hash_split(SPLIT_SEED, F.col("encounter_id"), TEST_FRACTION)
        chapters = [map_code_ranges(F.col(d)).cast("double").alias(d) for d in DIAG_COLUMNS]
        scaled = self.scaler.exprs()
        df = c.select("encounter_id", split.alias("split"), F.col(LABEL).alias("label"),
                      *one_hot_exprs(self.categories, drop_first=True), *chapters, *scaled)
        path = f"{self.root}/features"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def train(self) -> DataFrame:
        return self.wide.filter(F.col("split") == "train").persist()

    @cached_property
    def glm(self):
        return fit_logistic_glm(self.train, self.feature_names, "label")

    @cached_property
    def elimination(self):
        fit, dropped, rounds = backward_eliminate(self.train, self.glm.terms, "label", P_THRESHOLD,
                                                  first_fit=self.glm)
        return fit, dropped, rounds

    @cached_property
    def scored(self) -> DataFrame:
        final = self.elimination[0]
        prob = final.probability()
        return self.wide.select("encounter_id", "split", F.col("label").cast("int").alias("label"),
                                prob.alias("probability")).withColumn(
            "predicted", threshold(F.col("probability"), 0.5))


def readmission_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned study table (also written, with a per-step row report)."""
    return ReadmissionStudy(spark, data_dir).cleaned


def readmission_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features in long form, one row per encounter and feature, plus the label."""
    s = ReadmissionStudy(spark, data_dir)
    names = s.feature_names + ["readmitted"]
    wide = s.wide.withColumn("readmitted", F.col("label").cast("double"))
    return to_long(wide, ["encounter_id"], names)


def readmission_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = ReadmissionStudy(spark, data_dir).cleaned
    return cleaned.select("encounter_id", hash_split(SPLIT_SEED, F.col("encounter_id"), TEST_FRACTION)
                          .alias("split"))


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


GLM_SCHEMA = ("term string, coefficient double, std_error double, z double, p_value double, "
              "ci_low double, ci_high double, status string")


def readmission_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the full GLM (degenerate features listed as dropped)."""
    return _table(spark, ReadmissionStudy(spark, data_dir).glm.table(), GLM_SCHEMA)


def readmission_backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ReadmissionStudy(spark, data_dir)
    fit, dropped, rounds = s.elimination
    coef = dict(zip(fit.terms, fit.coefficients))
    pv = fit.p_values()
    rows = []
    for term in s.glm.terms:
        kept = term in coef
        rows.append({"term": term, "round_dropped": None if kept else dropped.get(term),
                     "coefficient": coef.get(term), "p_value": pv.get(term) if kept else None,
                     "rounds": rounds})
    rows.append({"term": "intercept", "round_dropped": None, "coefficient": fit.intercept,
                 "p_value": pv.get("intercept"), "rounds": rounds})
    return _table(spark, rows, "term string, round_dropped int, coefficient double, p_value double, rounds int")


def readmission_vif(spark: SparkSession, data_dir: str) -> DataFrame:
    s = ReadmissionStudy(spark, data_dir)
    terms = s.elimination[0].terms
    if not terms:
        return _table(spark, [], "feature string, vif double")
    g, _ = gram_matrix(s.train, terms)
    vifs = vif_from_gram(g)
    rows = sorted(zip(terms, vifs), key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    return _table(spark, [{"feature": t, "vif": v} for t, v in rows], "feature string, vif double")


def readmission_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReadmissionStudy(spark, data_dir).scored


def readmission_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = ReadmissionStudy(spark, data_dir).scored
    counts = metrics.confusion_counts(scored, "label", "predicted", ["split"])
    m = metrics.metric_columns()
    auc = metrics.roc_auc(scored, "label", "probability", ["split"]).select("split", "auc")
    return counts.select("split", "tp", "fp", "tn", "fn", *[v.alias(k) for k, v in m.items()]).join(
        auc, "split", "left")


def readmission_inpatient_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-variable logistic fit of the label on prior inpatient visits.

    The fit runs on (visits, label) counts used as frequency weights, which
    gives the same likelihood as the raw rows with far fewer of them.
    """
    from pyspark.ml.regression import GeneralizedLinearRegression

    enc = one_per_encounter(encounters(spark, data_dir), "number_inpatient", "readmitted").filter(F.col("number_inpatient").isNotNull())
    counts = enc.groupBy(F.col("number_inpatient").cast("double").alias("x"),
                         readmission_label().cast("double").alias("y")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))
    data = assemble(counts, ["x"])
    model = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="y", weightCol="w",
                                        featuresCol="features", regParam=0.0, maxIter=100, tol=1e-12).fit(data)
    b0, b1 = float(model.intercept), float(model.coefficients[0])
    grid = spark.createDataFrame([(x,) for x in TREND_GRID], "x int")
    return grid.select("x", logistic_probability({"x": b1}, b0).alias("probability"),
                       F.lit(b0).alias("intercept"), F.lit(b1).alias("slope"))


def encounter_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column upper-outlier trimming, one report row per step."""
    report: list = []
    base = cut_lineage(one_per_encounter(encounters(spark, data_dir)))
    trim_outliers_iqr(base, TRIM_COLUMNS, 1.5, report)
    return spark.createDataFrame(
        [(r["step"], r["column_name"], r["q1"], r["q3"], r["upper_fence"], r["removed"], r["remaining"])
         for r in report],
        "step int, column_name string, q1 double, q3 double, upper_fence double, removed bigint, remaining bigint")


CALIBRATION_BANDS = 10


def readmission_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against predicted readmission on the test split, per band of
    predicted probability ([0, 0.1), [0.1, 0.2), ... [0.9, 1.0]).

    A well calibrated model has observed_rate close to mean_probability in
    every band. Bands are fixed-width, so no global ordering of the rows is
    needed: one aggregation keyed by band.
    """
    scored = ReadmissionStudy(spark, data_dir).scored.filter(F.col("split") == "test")
    band = F.least(F.floor(F.col("probability") * CALIBRATION_BANDS), F.lit(CALIBRATION_BANDS - 1)).cast("int")
    return scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("encounters"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("observed_rate")).select(
        "band", (F.col("band") / F.lit(float(CALIBRATION_BANDS))).alias("band_low"),
        ((F.col("band") + 1) / F.lit(float(CALIBRATION_BANDS))).alias("band_high"),
        "encounters", "mean_probability", "observed_rate").orderBy("band")


def hba1c_readmission_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether measuring HbA1c in hospital goes with fewer readmissions: one row.

    Gives the readmitted among patients with and without the test, their odds
    ratio, and the ratio controlled for demographics, length of stay, number of
    diagnoses and first diagnosis, with its 95 % interval. A ratio is null where
    the data leave it open. Equal encounters are counted first, so the fit reads
    one row for each combination of the controls.
    """
    kept = ["A1Cresult", *EFFECT_CATEGORIES, *EFFECT_NUMBERS, "diag_1", LABEL]
    needed = {*kept, *DIAG_COLUMNS, *TRIM_COLUMNS, *VISIT_CAPS}
    cleaned = clean_encounters(encounters(spark, data_dir).select("encounter_id", *sorted(needed)), columns=kept)
    controls = [*EFFECT_CATEGORIES, *EFFECT_NUMBERS, map_code_ranges(F.col("diag_1")).cast("string").alias("chapter")]
    measured = F.when(F.col("A1Cresult").eqNullSafe(F.lit("None")), "no").otherwise("yes").alias("measured")
    counted = cut_lineage(cleaned.groupBy(measured, F.col(LABEL).alias("label"), *controls).agg(F.count(F.lit(1)).alias("n")))

    yes, again = F.col("measured") == "yes", F.col("label") == 1
    row = counted.agg(*[F.coalesce(F.sum(F.when(group, F.col("n"))), F.lit(0)) for group in (yes & again, yes & ~again, ~yes & again, ~yes & ~again)]).first()
    a, b, c, d = row
    crude = a * d / (b * c) if a and b and c and d else None
    fit = fit_effects(counted, F.col("label"), EFFECT_NUMBERS, ["measured", *EFFECT_CATEGORIES, "chapter"], weight=F.col("n"))
    figures = (None,) * 4
    if ("measured", "yes") in fit.design.terms:
        at = 1 + fit.design.terms.index(("measured", "yes"))
        if fit.estimable[at]:
            effect, error = float(fit.beta[at]), float(fit.standard_errors()[at])
            figures = (math.exp(effect), math.exp(effect - 1.96 * error), math.exp(effect + 1.96 * error), math.erfc(abs(effect / error) / math.sqrt(2)))
    return spark.createDataFrame([(a + b, a, c + d, c, crude, *figures)], (
        "measured bigint, measured_readmitted bigint, unmeasured bigint, unmeasured_readmitted bigint, crude_odds_ratio double, "
        "adjusted_odds_ratio double, ci_low double, ci_high double, p_value double"))
