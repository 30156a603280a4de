"""Hospital encounter profiling: the raw export described before cleaning.

All queries read ``encounters`` as exported (47 columns; the text '?' marks a
missing value and is *not* null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.codes import map_code_ranges, not_exactly, threshold
from quarry.operators import metrics, profile
from quarry.operators.clean import columns_of_kind, filter_regex, null_column_names, rows_with_nulls
from quarry.sources.tables import read_table

MEASURES = ["time_in_hospital", "num_lab_procedures", "num_procedures", "num_medications",
            "number_outpatient", "number_emergency", "number_inpatient", "number_diagnoses"]
DIAG_COLUMNS = ["diag_1", "diag_2", "diag_3"]
LABEL_SOURCE = "readmitted"
# Any character that is not an ASCII letter or digit, or Unicode white space.
SPECIAL_CHARACTER_PATTERN = r"(?U)[^a-zA-Z0-9\s]"
DENSITY_COLUMNS = ["num_medications", "time_in_hospital"]
DENSITY_POINTS = 101


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "encounters")


def readmission_label(col: str = LABEL_SOURCE) -> F.Column:
    """0 when readmitted is exactly 'No', else 1 (other text and null too)."""
    return not_exactly(F.col(col), "No")


def one_per_encounter(df: DataFrame, *columns: str) -> DataFrame:
    """Rows with the same encounter_id are copies: keep one, with some columns or all.

    Only the columns named are read."""
    return df.select("encounter_id", *columns).distinct() if columns else df.distinct()


def encounter_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(encounters(spark, data_dir))


def encounter_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_counts(encounters(spark, data_dir))


def encounter_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_rows(encounters(spark, data_dir))


def encounter_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    df = encounters(spark, data_dir)
    return rows_with_nulls(df).select("encounter_id", "patient_nbr", null_column_names(df).alias("null_columns"))


def encounter_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_numeric(encounters(spark, data_dir), MEASURES)


def encounter_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_quartiles(encounters(spark, data_dir), MEASURES)


def encounter_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    df = encounters(spark, data_dir)
    return profile.value_counts(df, columns_of_kind(df, "string"))


def encounter_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    df = encounters(spark, data_dir)
    cols = [c for c in columns_of_kind(df, "string") if c not in [LABEL_SOURCE] + DIAG_COLUMNS]
    return profile.crosstab_counts(df.withColumn("__label", readmission_label()), cols, "__label")


def readmission_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    df = encounters(spark, data_dir).select(readmission_label().alias("y"))
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                  F.coalesce(F.sum("y"), F.lit(0)).cast("bigint").alias("readmitted")).select(
        "rows", "readmitted", F.try_divide(F.col("readmitted") * 100.0, F.col("rows")).alias("readmitted_pct"))


def special_character_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = encounters(spark, data_dir)
    return profile.columns_matching(df, columns_of_kind(df, "string"), SPECIAL_CHARACTER_PATTERN)


def encounter_iqr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.iqr_report(encounters(spark, data_dir), MEASURES)


def encounter_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    df = encounters(spark, data_dir).withColumn("__label", readmission_label())
    return profile.box_stats(df, MEASURES, "__label")


def encounter_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.corr_matrix(encounters(spark, data_dir), MEASURES)


def encounter_density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    df = encounters(spark, data_dir).withColumn("__label", readmission_label())
    return profile.density_by_group(df, DENSITY_COLUMNS, "__label", DENSITY_POINTS)


def diagnosis_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every diagnosis code (null once) with its ICD-9 chapter and occurrences."""
    df = encounters(spark, data_dir)
    codes = df.select(F.explode(F.array(*[F.col(c) for c in DIAG_COLUMNS])).alias("code"))
    counted = codes.groupBy("code").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return counted.select("code", map_code_ranges(F.col("code")).alias("chapter"), "rows")


# ---------------------------------------------------------------------------
# A fixed stand-in predictor, for checking the metric operators on real rows


def standin_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """label, score = v / (1 + v) with v = inpatient + emergency visits (null
    as 0), and predicted = score > 0.5; one row per encounter."""
    df = one_per_encounter(encounters(spark, data_dir), "number_inpatient", "number_emergency", LABEL_SOURCE)
    v = F.coalesce(F.col("number_inpatient"), F.lit(0)) + F.coalesce(F.col("number_emergency"), F.lit(0))
    score = v.cast("double") / (F.lit(1.0) + v.cast("double"))
    return df.select("encounter_id", readmission_label().alias("label"), score.alias("score")).withColumn(
        "predicted", threshold(F.col("score"), 0.5))


def standin_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(standin_scored(spark, data_dir), "label", "predicted")


def standin_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(standin_scored(spark, data_dir), "label", "predicted")


def standin_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(standin_scored(spark, data_dir), "label", "predicted")


def standin_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(standin_scored(spark, data_dir), "label", "score")


def standin_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(standin_scored(spark, data_dir), "label", "score")


def standin_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(standin_scored(spark, data_dir), "label", "score")


def diagnosis_special_character_rows(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                                     pattern: str = SPECIAL_CHARACTER_PATTERN) -> DataFrame:
    """Encounters whose diagnosis codes match a pattern, one row for each column that does."""
    columns = columns or DIAG_COLUMNS
    codes = one_per_encounter(encounters(spark, data_dir), *columns).unpivot("encounter_id", columns, "column_name", "code")
    return filter_regex(codes, "code", pattern)
