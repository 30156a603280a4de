"""Video-catalogue warehouse: stage loads, type 2 fact, KPI summary.

The feed (``title_feed``) holds monthly full extracts from several platforms.
Each (platform, extract_no) is one batch. A batch is typed, deduplicated,
split into loadable and rejected rows, and loaded only if no business key
holds two different rows; a failed batch leaves the platform's stage table at
its previous extract. After each extract the stage tables are unioned into
the cross-platform fact and applied as type 2 history.

Storage layout under a warehouse root (a shared folder):

* ``stage/platform=<p>/``           - one stage table per platform, replaced whole
* ``rejects/platform=<p>/extract_no=<e>/`` - quarantined rows as CSV with a header
* ``fact/``                          - the type 2 fact as committed snapshots
* ``summary/``                       - the KPI summary, recomputed in full
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import month_bucket, parse_date_by
from quarry.functions.keys import dashed_md5
from quarry.operators import warehouse as wh
from quarry.session import new_run_dir
from quarry.sources.batches import built_once
from quarry.sources.tables import read_table

# Declared date layout of each platform's date_added text.
PLATFORM_DATE_FORMATS = {
    "aurora_tv": "yyyy-M-d",
    "bramblecast": "d/M/yy",
    "cinderbox": "yyyy-M-d",
    "duskreel": "yyyy-M-d",
}
DEFAULT_DATE_FORMAT = "yyyy-M-d"

BATCH_COLS = ["platform", "extract_no"]
FEED_KEY = "show_id"
FEED_COLUMNS = ["platform", "extract_no", "extracted_at", "show_id", "type", "title", "director",
                "cast", "country", "date_added", "release_year", "duration_min", "duration_season",
                "rating", "categories", "description"]
CONTENT_COLUMNS = ["type", "title", "director", "cast", "country", "date_added", "release_year",
                   "duration_min", "duration_season", "rating", "categories", "description"]
STAGE_COLUMNS = ["platform", "show_id", "stage_sk"] + CONTENT_COLUMNS + ["extract_no", "load_timestamp"]
FACT_KEYS = ["stage_layer_sk", "ott_platform"]
FACT_COMPARE = ["type", "title", "director", "cast", "country", "date_added", "release_year",
                "duration_min", "num_seasons", "rating", "categories", "description"]
FACT_SK = "fact_ott_sk"
FACT_COLUMNS = [FACT_SK] + FACT_KEYS + FACT_COMPARE + ["update_timestamp", "effective_from", "effective_to"]

FACT_SCHEMA = T.StructType(
    [T.StructField(FACT_SK, T.StringType()), T.StructField("stage_layer_sk", T.StringType()),
     T.StructField("ott_platform", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ["type", "title", "director", "cast", "country"]]
    + [T.StructField("date_added", T.TimestampNTZType()), T.StructField("release_year", T.IntegerType()),
       T.StructField("duration_min", T.IntegerType()), T.StructField("num_seasons", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ["rating", "categories", "description"]]
    + [T.StructField(c, T.TimestampNTZType()) for c in ["update_timestamp", "effective_from", "effective_to"]]
)


def date_format_of(platform_col) -> F.Column:
    """The declared date layout name for each row's platform."""
    pairs = []
    for k, v in PLATFORM_DATE_FORMATS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), platform_col), F.lit(DEFAULT_DATE_FORMAT))


def typed_date_added(df: DataFrame) -> F.Column:
    return parse_date_by(F.col("date_added"), date_format_of(F.col("platform")))


# ---------------------------------------------------------------------------
# Batch classification and stage rows


def typed_feed(feed: DataFrame) -> DataFrame:
    return feed.withColumn("date_added", typed_date_added(feed)).select(*FEED_COLUMNS)


def classify_feed(feed: DataFrame) -> DataFrame:
    """Distinct feed rows per batch, as read, with reject reason and batch status."""
    return wh.classify_batch_rows(feed.select(*FEED_COLUMNS), BATCH_COLS, FEED_KEY)


def classify_typed(feed: DataFrame) -> DataFrame:
    """As :func:`classify_feed`, but typed first: rows that differ only in how a date
    is written, or in text that isn't one, are the same row."""
    return classify_feed(typed_feed(feed))


def stage_rows(classified: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Keyed stage rows of the typed batches that pass.

    A batch that passes without a loadable row gives one row without a key, so
    that it, too, replaces its platform's table; readers leave that row out.
    """
    ok = classified.filter(F.col("reason").isNull() & ~F.col("batch_failed"))
    rows = ok.select("platform", "show_id", *[F.col(f"`{c}`") for c in CONTENT_COLUMNS], "extract_no")
    empty = classified.groupBy(*BATCH_COLS).agg(F.max("batch_failed").alias("failed"), F.count_if(F.col("reason").isNull()).alias("n")).filter("not failed and n = 0")
    rows = rows.unionByName(empty.select(*BATCH_COLS), allowMissingColumns=True)
    return rows.select("platform", "show_id", dashed_md5(F.col("show_id")).alias("stage_sk"), *[F.col(f"`{c}`") for c in CONTENT_COLUMNS],
                       "extract_no", wh.ts_literal(load_ts).alias("load_timestamp"))


def reject_rows(classified: DataFrame) -> DataFrame:
    """Quarantined rows (null key, or a key with conflicting rows), as read."""
    return classified.filter(F.col("reason").isNotNull()).select(*[F.col(f"`{c}`") for c in FEED_COLUMNS], "reason")


def fact_incoming(stage: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The stage tables in fact form. Stage rows are unique per platform and
    key after validation, so the union needs no distinct step."""
    return stage.select(
        *(keep or []), F.col("stage_sk").alias("stage_layer_sk"), F.col("platform").alias("ott_platform"),
        *[F.col("duration_season").alias("num_seasons") if c == "duration_season" else F.col(f"`{c}`")
          for c in CONTENT_COLUMNS])


# ---------------------------------------------------------------------------
# The load job


class CatalogWarehouse:
    """Paths and steps of one catalogue warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stage_path = f"{self.root}/stage"
        self.rejects_path = f"{self.root}/rejects"
        self.summary_path = f"{self.root}/summary"
        self.fact = wh.SnapshotTable(spark, f"{self.root}/fact")

    # -- stage --------------------------------------------------------------
    def load_stage_extract(self, feed: DataFrame, extract_no: int, load_ts: dt.datetime) -> None:
        """Load every platform's batch of one extract.

        Rejected rows are written per platform and extract; loadable batches
        replace their platform's stage partition (dynamic partition
        overwrite), so a failed batch's platform keeps its previous extract.
        """
        self.load_batches(classify_typed(feed.filter(F.col("extract_no") == extract_no)), load_ts)

    def load_newest(self, feed: DataFrame, load_ts: dt.datetime) -> None:
        """Bring each platform of the feed to its newest valid extract in one step.

        Older extracts only leave their rejects, so readers never see a table fall back.
        """
        self.load_batches(classify_typed(feed), load_ts, newest=True)

    def load_batches(self, classified: DataFrame, load_ts: dt.datetime, newest: bool = False) -> None:
        classified = classified.persist()
        staged = classified
        if newest:
            last = classified.filter(~F.col("batch_failed")).groupBy("platform").agg(F.max("extract_no").alias("extract_no"))
            staged = classified.join(F.broadcast(last), BATCH_COLS, "left_semi")
        try:
            (reject_rows(classified).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").option("header", True).option("escape", '"')
             .partitionBy("platform", "extract_no").csv(self.rejects_path))
            (stage_rows(staged, load_ts).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("platform")
             .parquet(self.stage_path))
        finally:
            classified.unpersist()

    def read_stage(self) -> DataFrame:
        df = self.spark.read.option("basePath", self.stage_path).parquet(self.stage_path)
        return df.filter(F.col(FEED_KEY).isNotNull()).select(*[F.col(f"`{c}`") for c in STAGE_COLUMNS])

    # -- fact ---------------------------------------------------------------
    def read_fact(self, run: int | None = None) -> DataFrame:
        return self.fact.read(run, FACT_SCHEMA).select(*FACT_COLUMNS)

    def apply_fact_run(self, run: int, as_of: dt.datetime) -> None:
        """Merge the current stage tables into the fact as type 2 history and
        publish the result as one new snapshot."""
        history = self.read_fact()
        merged = wh.scd2_merge(history, fact_incoming(self.read_stage()), FACT_KEYS, FACT_COMPARE,
                               as_of, FACT_SK)
        self.fact.publish(merged.select(*FACT_COLUMNS), run, as_of)

    def load_stages(self, feed: DataFrame, load_ts: dt.datetime | None = None) -> "CatalogWarehouse":
        """Stage-load every extract in order, without fact runs."""
        load_ts = load_ts or wh.run_instant()
        for extract_no, _ in extract_instants(feed):
            self.load_stage_extract(feed, extract_no, load_ts)
        return self

    def run_history(self, feed: DataFrame, max_runs: int | None = None,
                    load_ts: dt.datetime | None = None) -> "CatalogWarehouse":
        """Apply extracts in order as stage loads plus type 2 runs.

        Extracts already committed to the fact are skipped, so a stopped job
        restarts from the first unapplied extract; ``max_runs`` limits how
        many new extracts this call applies.
        """
        load_ts = load_ts or wh.run_instant()
        applied = self.fact.applied_runs()
        done = 0
        for extract_no, as_of in extract_instants(feed):
            if extract_no in applied:
                continue
            if max_runs is not None and done >= max_runs:
                break
            self.load_stage_extract(feed, extract_no, load_ts)
            self.apply_fact_run(extract_no, as_of)
            done += 1
        return self


def extract_instants(feed: DataFrame) -> list[tuple[int, dt.datetime]]:
    """(extract_no, latest extracted_at) per extract, in order. One row per
    extract reaches the driver."""
    rows = (feed.groupBy("extract_no").agg(F.max("extracted_at").alias("as_of"))
            .orderBy("extract_no").collect())
    return [(r["extract_no"], r["as_of"]) for r in rows if r["extract_no"] is not None]


# ---------------------------------------------------------------------------
# Aggregates


def kpi_summary(fact: DataFrame, current_only: bool = True) -> DataFrame:
    """KPI cells per platform, month added and release year.

    Counts titles, exact 'Movie' and 'TV Show' rows, averages movie duration
    and show seasons, and counts distinct non-null directors and countries.
    A null month or year is a group of its own. ``current_only=False`` counts
    every version, open and closed (a view over the whole history).
    """
    src = wh.scd2_current(fact) if current_only else fact
    movie = F.col("type") == "Movie"
    show = F.col("type") == "TV Show"
    return (src.groupBy("ott_platform", month_bucket(F.col("date_added")).alias("content_added_month"),
                        "release_year")
            .agg(F.count(F.lit(1)).alias("total_titles"),
                 F.count_if(movie).cast("bigint").alias("total_movies"),
                 F.count_if(show).cast("bigint").alias("total_tv_shows"),
                 F.avg(F.when(movie, F.col("duration_min"))).alias("avg_movie_duration_min"),
                 F.avg(F.when(show, F.col("num_seasons"))).alias("avg_tvshow_seasons"),
                 F.count_distinct("director").alias("unique_directors"),
                 F.count_distinct("country").alias("unique_countries"))
            .select("ott_platform", "content_added_month", "release_year", "total_titles",
                    "total_movies", "total_tv_shows", "avg_movie_duration_min", "avg_tvshow_seasons",
                    "unique_directors", "unique_countries"))


def kpi_totals(summary: DataFrame) -> DataFrame:
    """Headline sums over the summary cells; zero on empty input."""
    return summary.agg(
        F.coalesce(F.sum("total_titles"), F.lit(0)).cast("bigint").alias("total_titles"),
        F.coalesce(F.sum("total_movies"), F.lit(0)).cast("bigint").alias("total_movies"),
        F.coalesce(F.sum("total_tv_shows"), F.lit(0)).cast("bigint").alias("total_tv_shows"),
        F.coalesce(F.sum("unique_countries"), F.lit(0)).cast("bigint").alias("sum_cell_unique_countries"))


def platform_rollup(summary: DataFrame) -> DataFrame:
    """Per platform: sums of titles, movies, shows and per-cell director
    counts, and unweighted means of the cell averages (nulls skipped)."""
    return (summary.filter(F.col("ott_platform").isNotNull()).groupBy("ott_platform").agg(
        F.sum("total_titles").cast("bigint").alias("titles"),
        F.sum("total_movies").cast("bigint").alias("movies"),
        F.sum("total_tv_shows").cast("bigint").alias("tv_shows"),
        F.sum("unique_directors").cast("bigint").alias("sum_cell_unique_directors"),
        F.avg("avg_movie_duration_min").alias("mean_cell_movie_duration"),
        F.avg("avg_tvshow_seasons").alias("mean_cell_tvshow_seasons")))


def type_mix(summary: DataFrame) -> DataFrame:
    """Movies and shows per platform, melted to (variable, value)."""
    sums = (summary.filter(F.col("ott_platform").isNotNull()).groupBy("ott_platform")
            .agg(F.sum("total_movies").cast("bigint").alias("total_movies"),
                 F.sum("total_tv_shows").cast("bigint").alias("total_tv_shows")))
    return sums.unpivot("ott_platform", ["total_movies", "total_tv_shows"], "variable", "value")


def monthly_trend(summary: DataFrame) -> DataFrame:
    """Titles added per month (null month dropped), in month order."""
    return (summary.filter(F.col("content_added_month").isNotNull()).groupBy("content_added_month")
            .agg(F.sum("total_titles").cast("bigint").alias("titles_added"))
            .orderBy("content_added_month"))


def filter_domains(summary: DataFrame) -> DataFrame:
    """Sorted platform list and release-year range offered by the filters."""
    return summary.agg(
        F.array_sort(F.collect_set("ott_platform")).alias("platforms"),
        F.min("release_year").alias("min_release_year"),
        F.max("release_year").alias("max_release_year"))


def distinct_approx(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of director, cast and country per platform
    over current titles: fixed memory per group, one pass, no shuffle of the
    values themselves."""
    return (wh.scd2_current(fact).groupBy("ott_platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("director", rsd).alias("approx_directors"),
        F.approx_count_distinct("cast", rsd).alias("approx_cast"),
        F.approx_count_distinct("country", rsd).alias("approx_countries")))


def date_parsing_report(feed: DataFrame) -> DataFrame:
    """Per distinct (platform, raw date text): parsed value, ok flag, rows."""
    pairs = (feed.filter(F.col("date_added").isNotNull()).groupBy("platform", "date_added")
             .agg(F.count(F.lit(1)).alias("rows")))
    parsed = typed_date_added(pairs)
    return pairs.select("platform", "date_added", parsed.alias("parsed"),
                        parsed.isNotNull().alias("ok"), "rows")


def stage_constraint_report(feed: DataFrame) -> DataFrame:
    """Not-null and unique violations of each batch's candidate stage rows
    (after whole-row dedup, before the null-key split)."""
    distinct = feed.select(*FEED_COLUMNS).dropDuplicates()
    nulls = (distinct.filter(F.col(FEED_KEY).isNull()).groupBy(*BATCH_COLS)
             .agg(F.count(F.lit(1)).alias("violations"))
             .select(*BATCH_COLS, F.lit("not_null").alias("rule"),
                     F.lit(None).cast("string").alias("key_value"), "violations"))
    dups = (distinct.filter(F.col(FEED_KEY).isNotNull()).groupBy(*BATCH_COLS, FEED_KEY)
            .agg(F.count(F.lit(1)).alias("violations")).filter("violations > 1")
            .select(*BATCH_COLS, F.lit("unique").alias("rule"), F.col(FEED_KEY).alias("key_value"),
                    "violations"))
    table = F.concat(F.lit("stage."), F.col("platform"), F.lit("#"), F.col("extract_no").cast("string"))
    return nulls.unionByName(dups).select(table.alias("table_name"), "rule", "key_value",
                                         F.col("violations").cast("bigint"))


# ---------------------------------------------------------------------------
# Queries over the named tables


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_feed")


def build_warehouse(spark: SparkSession, data_dir: str, max_runs: int | None = None) -> CatalogWarehouse:
    """Load every extract of ``title_feed`` into a fresh warehouse folder."""
    return CatalogWarehouse(spark, new_run_dir(spark, "catalog")).run_history(_feed(spark, data_dir),
                                                                              max_runs)


def build_stages(spark: SparkSession, data_dir: str) -> CatalogWarehouse:
    """Stage-load every extract of ``title_feed`` into a fresh warehouse folder."""
    return CatalogWarehouse(spark, new_run_dir(spark, "catalog")).load_stages(_feed(spark, data_dir))


def catalog_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage tables after every batch has been loaded in extract order."""
    return build_stages(spark, data_dir).read_stage()


def catalog_stage_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each batch read, dropped, rejected, and whether it loaded."""
    return wh.batch_summary(classify_feed(_feed(spark, data_dir)), BATCH_COLS, FEED_KEY)


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined feed rows with their reason, also written as CSV per platform."""
    rejects = reject_rows(classify_feed(_feed(spark, data_dir)))
    path = new_run_dir(spark, "catalog_rejects")
    (rejects.write.mode("overwrite").option("header", True).option("escape", '"')
     .partitionBy("platform").csv(path))
    return rejects


def catalog_fact_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned title fact after applying every extract as type 2 history."""
    return build_warehouse(spark, data_dir).read_fact()


def catalog_fact_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """A type 2 load that is stopped twice and started again each time.

    The first start stops after its first run. The second is cut off while
    publishing the next run: the snapshot folder is written but no commit
    record follows, so nothing of it is visible. The third start finds the
    committed runs, re-applies the interrupted extract and finishes; the
    result equals the uninterrupted history.
    """
    feed = _feed(spark, data_dir)
    w = CatalogWarehouse(spark, new_run_dir(spark, "catalog"))
    w.run_history(feed, max_runs=1)
    pending = [(e, a) for e, a in extract_instants(feed) if e not in w.fact.applied_runs()]
    if pending:
        run, as_of = pending[0]
        w.load_stage_extract(feed, run, wh.run_instant())
        merged = wh.scd2_merge(w.read_fact(), fact_incoming(w.read_stage()), FACT_KEYS, FACT_COMPARE,
                               as_of, FACT_SK)
        w.fact.write_snapshot(merged.select(*FACT_COLUMNS), run)  # stopped before the commit
    w.run_history(feed)
    w.run_history(feed)  # everything applied: a no-op
    return w.read_fact()


def catalog_fact_scd1(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Type 1 fact: the latest stage union, one current row per key, written whole."""
    w = build_stages(spark, data_dir)
    fact = wh.scd1_load(fact_incoming(w.read_stage()), FACT_KEYS, FACT_SK, as_of or wh.run_instant())
    path = f"{w.root}/fact_scd1"
    fact.select(*FACT_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest extract's staged titles labelled against the previous run's open versions."""
    w = build_warehouse(spark, data_dir)
    runs = sorted(w.fact.applied_runs())
    previous = w.read_fact(runs[-2]) if len(runs) >= 2 else spark.createDataFrame([], FACT_SCHEMA)
    changes = wh.detect_changes(fact_incoming(w.read_stage()), wh.scd2_current(previous),
                                FACT_KEYS, FACT_COMPARE)
    return changes.select(*FACT_KEYS, "change", "changed_columns")


def catalog_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and not-null violations of every batch and of the final fact."""
    w = build_warehouse(spark, data_dir)
    return stage_constraint_report(_feed(spark, data_dir)).unionByName(
        wh.fact_constraint_violations(w.read_fact(), FACT_SK, FACT_KEYS))


def title_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each platform's raw date texts with their parse and failures."""
    return date_parsing_report(_feed(spark, data_dir))


CATALOG_AS_OF_DEFAULT = dt.datetime(2025, 2, 10)


def catalog_fact_as_of(spark: SparkSession, data_dir: str,
                       instant: dt.datetime = CATALOG_AS_OF_DEFAULT) -> DataFrame:
    """The fact as it stood at ``instant``."""
    hist = materialized_history(spark, data_dir)
    return wh.scd2_as_of(hist, instant).select(
        *FACT_KEYS, FACT_SK, *FACT_COMPARE, "effective_from")


def fact_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the type 2 fact that break a history law (none when correct)."""
    return wh.history_laws(build_warehouse(spark, data_dir).read_fact(), FACT_KEYS)


def materialized_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact history for reporting, built from every extract in one pass and
    stored, so the reports below read a table, not a plan.

    It equals the history the run-by-run load publishes (the two are checked
    against each other). It is built again only when the feed has changed.
    """
    return built_once(spark, "catalog_history", _feed(spark, data_dir), lambda: catalog_fact_backfill(spark, data_dir))


def stored_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored KPI summary that all dashboard figures are read from."""
    return built_once(spark, "dashboard_summary", _feed(spark, data_dir), lambda: kpi_summary(materialized_history(spark, data_dir)))


def store_summary(spark: SparkSession, history: DataFrame, current_only: bool = True) -> DataFrame:
    """Recompute the KPI summary in full and store it as a table."""
    path = new_run_dir(spark, "catalog_summary")
    kpi_summary(history, current_only).write.parquet(path)
    return spark.read.parquet(path)


def catalog_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI summary of current titles, stored as a table."""
    return store_summary(spark, materialized_history(spark, data_dir))


def catalog_kpi_summary_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI summary over every fact version, open and closed: a title with three
    versions counts three times."""
    return kpi_summary(materialized_history(spark, data_dir), current_only=False)


def catalog_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct directors, casts and countries per platform."""
    return distinct_approx(materialized_history(spark, data_dir))


def dashboard_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_totals(stored_summary(spark, data_dir))


def dashboard_platform_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return platform_rollup(stored_summary(spark, data_dir))


def dashboard_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_mix(stored_summary(spark, data_dir))


def dashboard_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trend(stored_summary(spark, data_dir))


def dashboard_filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_domains(stored_summary(spark, data_dir))


DASHBOARD_SLICE_PLATFORMS = ["aurora_tv", "cinderbox"]
DASHBOARD_SLICE_YEARS = (2015, 2022)


def dashboard_slice(spark: SparkSession, data_dir: str, platforms=None, years=None) -> DataFrame:
    """Summary cells selected by a platform set and inclusive year range."""
    from quarry.operators.clean import filter_slice

    platforms = DASHBOARD_SLICE_PLATFORMS if platforms is None else platforms
    lo, hi = years or DASHBOARD_SLICE_YEARS
    return filter_slice(stored_summary(spark, data_dir), "ott_platform", platforms,
                        "release_year", lo, hi)


def dashboard_page(spark: SparkSession, data_dir: str, platforms=None, years=(None, None)) -> DataFrame:
    """Every figure of the dashboard page for one selection of platforms and years, in long form.

    Without platforms all are taken, and without a bound the years reach to the
    first or last one. Titles without a year are in no selection.
    """
    low, high = years
    chosen = F.col("release_year").isNotNull()
    if low is not None:
        chosen &= F.col("release_year") >= low
    if high is not None:
        chosen &= F.col("release_year") <= high
    if platforms is not None:
        chosen &= F.col("ott_platform").isin(list(platforms))
    cells = stored_summary(spark, data_dir).filter(chosen)

    def figures(table: DataFrame, ids: list[str]) -> DataFrame:
        values = [F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in table.columns if c not in ids]
        return table.select(*ids, F.inline(F.array(*values)))

    page = figures(kpi_totals(cells), []).unionByName(figures(platform_rollup(cells), ["ott_platform"]), allowMissingColumns=True)
    page = page.unionByName(figures(monthly_trend(cells), ["content_added_month"]), allowMissingColumns=True)
    return page.select("figure", "ott_platform", "content_added_month", "value")


def listed(text: F.Column) -> F.Column:
    """The parts between commas, without spaces around them and without empty ones; null for null."""
    return F.filter(F.transform(F.split(text, ","), lambda part: F.trim(part)), lambda part: part != "")


def catalog_market_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How crowded each market is: current titles for each country and category, and the platform with most of them.

    Titles are counted by platform first, so a large market reaches its last
    step as one row for each platform.
    """
    titles = wh.scd2_current(materialized_history(spark, data_dir)).select("ott_platform", "type", "categories", F.explode_outer(F.array_distinct(listed(F.col("country")))).alias("country"))
    titles = titles.select("ott_platform", "type", "country", F.explode_outer(F.array_distinct(listed(F.col("categories")))).alias("category"))
    counted = titles.groupBy("country", "category", "ott_platform").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("type") == "Movie").alias("movies"), F.count_if(F.col("type") == "TV Show").alias("shows"))
    return counted.groupBy("country", "category").agg(
        F.sum("n").alias("titles"), F.sum("movies").alias("movies"), F.sum("shows").alias("tv_shows"), F.count(F.lit(1)).alias("platforms"),
        F.min_by("ott_platform", F.struct(-F.col("n"), "ott_platform")).alias("leader"), (F.max("n") / F.sum("n")).alias("leader_share"))


def catalog_departed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that the fact counts as current although their platform's last loaded extract lacks them."""
    classified = classify_typed(_feed(spark, data_dir)).filter(~F.col("batch_failed"))
    batches = classified.groupBy("platform", "extract_no").agg(F.lit(True).alias("loaded"))
    # One row for each loaded extract: how many of the platform came after it.
    after = F.count(F.lit(1)).over(Window.partitionBy("platform").orderBy(F.desc("extract_no"))) - 1
    batches = batches.select("platform", F.col("extract_no").alias("last_seen_extract"), after.cast("int").alias("missed_loads"))
    seen = classified.filter(F.col("reason").isNull()).groupBy("platform", "show_id").agg(F.max("extract_no").alias("last_seen_extract"))
    gone = seen.join(batches.filter("missed_loads > 0"), ["platform", "last_seen_extract"])
    gone = gone.select(dashed_md5(F.col("show_id")).alias("stage_layer_sk"), F.col("platform").alias("ott_platform"), "last_seen_extract", "missed_loads")
    current = wh.scd2_current(materialized_history(spark, data_dir)).select(*FACT_KEYS, "type", "title")
    return current.join(gone, FACT_KEYS).select(*FACT_KEYS, "type", "title", "last_seen_extract", "missed_loads")


def stage_snapshots(feed: DataFrame, instants: list[tuple[int, dt.datetime]]) -> DataFrame:
    """The stage tables as they stand after each extract, all runs at once.

    A loaded batch (platform, e) serves every run from e up to the run before
    the platform's next loaded extract; its rows are replicated to those runs
    through an equi-join with the small (platform, extract, run) table.
    """
    spark = feed.sparkSession
    classified = classify_typed(feed)
    runs = spark.createDataFrame([(e, a) for e, a in instants], "run int, as_of timestamp_ntz")
    last_run = max(e for e, _ in instants)
    loaded = wh.loadable_batches(typed_feed(feed), BATCH_COLS, FEED_KEY)
    nxt = F.lead("extract_no").over(Window.partitionBy("platform").orderBy("extract_no"))
    serves = (loaded.withColumn("until", F.coalesce(nxt - 1, F.lit(last_run)))
              .select("platform", "extract_no", F.explode(F.sequence(F.col("extract_no"), F.col("until")))
                      .alias("run"))
              .join(runs, "run"))
    ok = classified.filter(F.col("reason").isNull() & ~F.col("batch_failed"))
    rows = ok.join(F.broadcast(serves), ["platform", "extract_no"])
    return rows.select(
        "run", "as_of", "platform", "show_id", dashed_md5(F.col("show_id")).alias("stage_sk"),
        *[F.col(f"`{c}`") for c in CONTENT_COLUMNS], "extract_no")


def catalog_fact_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 fact built from every extract in one pass (backfill).

    Equal to applying the extracts one by one, but with a single shuffle on
    the business key instead of one merge and one rewrite per extract; for
    rebuilding a history from archived extracts.
    """
    feed = _feed(spark, data_dir)
    snaps = stage_snapshots(feed, extract_instants(feed))
    incoming = fact_incoming(snaps, keep=["run", "as_of"])
    return wh.scd2_backfill(incoming, FACT_KEYS, FACT_COMPARE, "run", "as_of", FACT_SK).select(*FACT_COLUMNS)
