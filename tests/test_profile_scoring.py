"""Scores of profiled doctors from a stored model."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import targeting
from quarry.sources import read_table


def test_stored_model_scores_doctors_it_has_not_seen(spark, sf001, tmp_path):
    run = targeting.TargetingRun(spark, sf001)
    run.propensity.save(spark, str(tmp_path / "fit"))
    assert targeting.PropensityFit.load(spark, str(tmp_path / "fit")) == run.propensity
    scores = targeting.doctor_profile_scoring(spark, sf001, str(tmp_path / "fit")).cache()
    doctors = read_table(spark, sf001, "doctors")
    assert scores.count() == doctors.select("doctor_id").distinct().count()
    assert scores.filter("has_prescriptions").count() < scores.count()
    assert scores.filter("probability is null or probability not between 0 and 1 or predicted != int(probability > 0.5)").count() == 0
    labelled = scores.join(run.labels, "doctor_id")
    pairs = labelled.filter("prescribed_binary = 1").select(F.col("probability").alias("high")).join(
        labelled.filter("prescribed_binary = 0").select(F.col("probability").alias("low")), F.lit(True))
    assert pairs.agg(F.avg(F.when(F.col("high") > F.col("low"), 1.0).when(F.col("high") == F.col("low"), 0.5).otherwise(0.0))).first()[0] > 0.6
    # A profile's score depends on nothing but the profile.
    one = doctors.filter(F.col("doctor_id") == scores.first()["doctor_id"]).limit(1)
    alone = run.propensity.score(targeting.profiles_as_rollups(one)).first()
    assert alone["probability"] == scores.filter(F.col("doctor_id") == alone["doctor_id"]).first()["probability"]
