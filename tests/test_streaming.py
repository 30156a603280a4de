"""Streaming jobs: exactly-once ingest across restarts and late rows."""

from __future__ import annotations

import datetime as dt


from quarry.streaming import jobs

SCHEMA = ("rx_id bigint, doctor_id string, drug_name string, prescribed string, "
          "recorded_at timestamp_ntz, ingested_at timestamp_ntz")


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _events(n0, n1, day, late_days=0):
    t = dt.datetime(2024, 3, day, 12)
    return [(i, "DR1" if i % 3 else "DR2", "d", "Yes" if i % 2 else "No", t - dt.timedelta(days=late_days), t)
            for i in range(n0, n1)]


def test_ingest_and_daily_counts_survive_restarts(spark, tmp_path):
    land, out = tmp_path / "landing", tmp_path / "out"
    land.mkdir()
    # Made-up prescription events; resends repeat rx_ids across files.
    _land(spark, land, "f1", _events(0, 10, 1))
    _land(spark, land, "f2", _events(5, 15, 2))

    # The landing files sit in sub-folders; stream the folder tree.
    jobs.ingest_prescriptions(spark, str(land / "*"), "part-*.parquet", str(out / "t"), str(out / "ck"), max_files=1)
    jobs.count_prescriptions_daily(spark, str(land / "*"), "part-*.parquet", str(out / "c"), str(out / "cc"), max_files=1)
    # Stop; more files land (one 40 days late, resends included); restart.
    _land(spark, land, "f3", _events(12, 20, 3) + _events(30, 32, 3, late_days=40))
    jobs.ingest_prescriptions(spark, str(land / "*"), "part-*.parquet", str(out / "t"), str(out / "ck"), max_files=1)
    jobs.count_prescriptions_daily(spark, str(land / "*"), "part-*.parquet", str(out / "c"), str(out / "cc"), max_files=1)
    table = spark.read.parquet(str(out / "t"))
    ids = [r["rx_id"] for r in table.collect()]
    assert sorted(ids) == list(range(0, 20)) + [30, 31]
    counts = {(r["doctor_id"], r["day"]): (r["events"], r["prescribed_yes"], r["prescribed_no"])
              for r in jobs.read_daily_counts(spark, str(out / "c")).collect()}
    expected = {}
    for r in table.collect():
        k = (r["doctor_id"], r["recorded_at"].date())
        e, y, n = expected.get(k, (0, 0, 0))
        expected[k] = (e + 1, y + (r["prescribed"] == "Yes"), n + (r["prescribed"] == "No"))
    assert counts == expected
