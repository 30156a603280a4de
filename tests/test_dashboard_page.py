"""Figures read from the stored summary, and reports on titles, against plain counts."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quarry.operators import warehouse as wh
from quarry.plans import catalog, encounters
from quarry.sources import read_table
from quarry.sources.batches import built_once


def test_results_are_built_again_only_for_other_rows(spark):
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    one = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "x int, y string")
    for source in (one, one.orderBy(F.desc("x")), one.distinct(), one):
        assert built_once(spark, "test_results", source, build).count() == 3
    assert len(calls) == 2


def test_page_holds_the_figures_of_one_selection(spark, sf001):
    cells = catalog.stored_summary(spark, sf001).collect()
    assert sorted(map(repr, cells)) == sorted(map(repr, catalog.catalog_kpi_summary(spark, sf001).collect()))
    for platforms, years in ((None, (None, None)), (["aurora_tv", "duskreel"], (2010, 2015)), ([], (None, None)), (None, (3000, None))):
        rows = catalog.dashboard_page(spark, sf001, platforms, years).collect()
        got = {tuple(r)[:3]: r["value"] for r in rows}
        assert len(got) == len(rows)
        mine = [c for c in cells if c["release_year"] is not None and (platforms is None or c["ott_platform"] in platforms)
                and (years[0] or 0) <= c["release_year"] <= (years[1] or 9999)]
        want = {(k, None, None): sum(c[k] for c in mine) for k in ("total_titles", "total_movies", "total_tv_shows")}
        want["sum_cell_unique_countries", None, None] = sum(c["unique_countries"] for c in mine)
        months, titles = Counter(), Counter()
        for c in mine:
            titles[c["ott_platform"]] += c["total_titles"]
            months[c["content_added_month"]] += c["total_titles"]
        want |= {("titles", p, None): n for p, n in titles.items()} | {("titles_added", None, m): n for m, n in months.items() if m}
        assert {k: got.get(k) for k in want} == want
        assert len(got) == 4 + 6 * len(titles) + len(months) - (None in months)


def test_markets_and_departed_titles(spark, sf001):
    current = wh.scd2_current(catalog.materialized_history(spark, sf001)).collect()
    markets = defaultdict(list)
    for t in current:
        parts = [sorted({x.strip(" ") for x in (t[c] or "").split(",")} - {""}) or [None] for c in ("country", "categories")]
        for country in parts[0]:
            for category in parts[1]:
                markets[country, category].append(t)
    got = {(r["country"], r["category"]): r for r in catalog.catalog_market_matrix(spark, sf001).collect()}
    assert set(got) == set(markets)
    for key, titles in markets.items():
        by_platform = Counter(t["ott_platform"] for t in titles)
        leader = min(by_platform, key=lambda p: (-by_platform[p], p))
        assert tuple(got[key])[2:] == (len(titles), sum(t["type"] == "Movie" for t in titles), sum(t["type"] == "TV Show" for t in titles),
                                       len(by_platform), leader, by_platform[leader] / len(titles))
    stage = {(r["stage_sk"], r["platform"]) for r in catalog.catalog_stage_load(spark, sf001).collect()}
    gone = {(r["stage_layer_sk"], r["ott_platform"]) for r in catalog.catalog_departed_titles(spark, sf001).filter("missed_loads > 0").collect()}
    assert gone == {(t["stage_layer_sk"], t["ott_platform"]) for t in current} - stage and gone


def test_an_extract_without_keys_empties_its_stage(spark, sf0001, tmp_path):
    feed = read_table(spark, sf0001, "title_feed").filter("platform = 'duskreel' and extract_no = 1 and show_id is not null").limit(5)
    # Two texts that are no dates make no difference between rows.
    twice = feed.limit(1).withColumns({"date_added": F.lit("N/A")}).unionByName(feed.limit(1).withColumns({"date_added": F.lit("unknown")}))
    blank = feed.withColumns({"extract_no": F.lit(2), "show_id": F.lit(None).cast("string")})
    warehouse = catalog.CatalogWarehouse(spark, str(tmp_path))
    warehouse.load_stages(twice)
    assert warehouse.read_stage().count() == 1
    warehouse.load_stages(twice.unionByName(blank))
    assert warehouse.read_stage().count() == 0


def test_codes_with_special_characters(spark, sf001):
    rows = {(r["encounter_id"], c, r[c]) for r in read_table(spark, sf001, "encounters").select("encounter_id", "diag_1", "diag_2", "diag_3").collect() for c in ("diag_1", "diag_2", "diag_3")
            if r[c] is not None and any(not (x.isascii() and x.isalnum() or x.isspace()) for x in r[c])}
    got = encounters.diagnosis_special_character_rows(spark, sf001).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == rows
