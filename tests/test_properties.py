"""Properties: type 2 laws on generated snapshot series, and results that do
not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators import warehouse as wh
from quarry.plans import targeting

SCHEMA = "k string, v1 string, v2 int"
HIST = ("sk string, k string, v1 string, v2 int, update_timestamp timestamp_ntz, "
        "effective_from timestamp_ntz, effective_to timestamp_ntz")
row = st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["x", "y", None]),
                st.sampled_from([1, 2, None]))
# A run is a snapshot: at most one row per key.
run = st.lists(row, max_size=4, unique_by=lambda r: r[0])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(runs=st.lists(run, min_size=1, max_size=3))
def test_type2_laws_hold_for_any_snapshot_series(spark, runs):
    hist = spark.createDataFrame([], HIST)
    instants = [dt.datetime(2025, 1, 1) + dt.timedelta(days=30 * i) for i in range(len(runs))]
    for rows, at in zip(runs, instants):
        hist = wh.scd2_merge(hist, spark.createDataFrame(rows, SCHEMA), ["k"], ["v1", "v2"], at, "sk")
    hist = hist.cache()
    assert wh.history_laws(hist, ["k"]).count() == 0
    keys_seen = {r[0] for rows in runs for r in rows}
    assert wh.scd2_current(hist).count() == len(keys_seen)
    # Re-applying the last snapshot changes nothing.
    again = wh.scd2_merge(hist, spark.createDataFrame(runs[-1], SCHEMA), ["k"], ["v1", "v2"], instants[-1], "sk")
    def key(r):
        return tuple(repr(v) for v in r)

    assert sorted(again.collect(), key=key) == sorted(hist.collect(), key=key)
    snaps = spark.createDataFrame([(i, at) + r for i, (rows, at) in enumerate(zip(runs, instants)) for r in rows],
                                  "run int, as_of timestamp_ntz, " + SCHEMA)
    back = wh.scd2_backfill(snaps, ["k"], ["v1", "v2"], "run", "as_of", "sk").select(*hist.columns)
    assert sorted(back.collect(), key=key) == sorted(hist.collect(), key=key)
    hist.unpersist()


def test_rollup_does_not_depend_on_partitioning(spark, odd_dir):
    rx = targeting.prescriptions(spark, odd_dir)

    def rows(df):
        return sorted((tuple(r), ) for r in targeting.doctor_rollup_of(df).collect())

    def same(a, b):
        # Sums of doubles may differ in the last bits with the summation order.
        for (x,), (y,) in zip(a, b):
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-12)
                else:
                    assert u == v
        assert len(a) == len(b)

    base = rows(rx.repartition(1))
    same(base, rows(rx.repartition(7, "doctor_id")))
    same(base, rows(rx.repartition(5)))
