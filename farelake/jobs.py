"""Job entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the landed data as Parquet tables:
``trip_files`` (the landing manifest), ``taxi_trips`` and
``taxi_trips_old_layout`` (trip rows of each file layout, tagged with their
``file_id``), ``payment_codes`` and ``quality_rules``.  Jobs that keep
tables write them under a fresh folder inside the cluster's shared folder
(``spark.checkpoint.dir``) and return what they stored.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import audit, drift, enrich, fleet, flow, forecast, profile, release, repositioning, sketches, spread, tariff, travel
from farelake.operators import rules as rule_ops
from farelake.plans import corrections, history, loading, pipeline, reports, storage
from farelake.session import new_run_dir
from farelake.streaming import aggregates
from farelake.sources import feed as feed_src
from farelake.sources.lookups import read_payment_codes, read_quality_rules


class Inputs:
    """Lazily built inputs shared by the jobs of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._feed = None
        self._decisions = None
        self._raw = None
        self._rules = None

    @property
    def feed(self) -> feed_src.LandedFeed:
        if self._feed is None:
            self._feed = feed_src.read_landed_feed(self.spark, self.data_dir)
        return self._feed

    @property
    def decisions(self) -> DataFrame:
        if self._decisions is None:
            self._decisions = loading.feed_decisions(self.feed)
        return self._decisions

    @property
    def raw(self) -> DataFrame:
        if self._raw is None:
            self._raw = loading.raw_trips(self.feed, self.decisions)
        return self._raw

    @property
    def rules(self) -> list:
        if self._rules is None:
            self._rules = rule_ops.rules_from_table(self.quality_rules)
        return self._rules

    @property
    def quality_rules(self) -> DataFrame:
        return read_quality_rules(self.spark, os.path.join(self.data_dir, "quality_rules.parquet"))

    @property
    def labels(self) -> DataFrame:
        return read_payment_codes(self.spark, os.path.join(self.data_dir, "payment_codes.parquet"))

    @property
    def clean(self) -> DataFrame:
        return enrich.clean_trips(self.raw, self.rules)

    def clean_partials(self, partials, keys) -> DataFrame:
        """A report's partial sums over the clean trips, summed per landed file first."""
        trips = enrich.with_derived_columns(rule_ops.apply_rules(self.feed.trips, self.rules))
        return loading.sum_over_loaded(partials(trips, by=["file_id"]), self.decisions, keys)


# ------------------------------------------------------------------ landing
def parquet_scan(spark, data_dir):
    """Landed current-layout trip rows, every column and row unchanged."""
    return feed_src.read_trip_table(spark, data_dir)


def conform_schema(spark, data_dir):
    """Older-layout trip rows brought to the current names and types."""
    return feed_src.conform_layout(feed_src.read_trip_table(spark, data_dir, feed_src.OLD_LAYOUT_TABLE))


def tag_source_month(spark, data_dir):
    """Current-layout trip rows with their file's month label."""
    return feed_src.tag_source_month(
        feed_src.read_trip_table(spark, data_dir), feed_src.read_manifest(spark, data_dir)
    )


def file_schema_check(spark, data_dir):
    """Per landed file, the columns differing from the current layout."""
    return feed_src.file_schema_check(feed_src.read_landed_feed(spark, data_dir))


def month_manifest_scan(spark, data_dir):
    """Per landed file: its rows and whether the ingest loads or skips it."""
    return Inputs(spark, data_dir).decisions


def ingest_load_counts(spark, data_dir):
    """Per (month, shard) batch: loaded file, rows loaded, files landed and skipped."""
    return loading.ingest_load_counts(Inputs(spark, data_dir).decisions)


def ingest_month_totals(spark, data_dir):
    """Rows and files a load of every landed batch yields, per month and in total."""
    return loading.ingest_month_totals(Inputs(spark, data_dir).decisions)


def raw_trips(spark, data_dir):
    """The raw trip rows a load of every landed batch yields (not stored)."""
    return Inputs(spark, data_dir).raw


# ------------------------------------------------------------------ cleaning
def _single_rule(spark, data_dir, name):
    inputs = Inputs(spark, data_dir)
    return rule_ops.apply_rule(inputs.raw, rule_ops.rule_by_name(inputs.rules, name))


def filter_fare(spark, data_dir):
    """Raw trips with fare above the minimum."""
    return _single_rule(spark, data_dir, rule_ops.FARE_RULE)


def filter_distance(spark, data_dir):
    """Raw trips with distance above the minimum."""
    return _single_rule(spark, data_dir, rule_ops.DISTANCE_RULE)


def filter_passengers(spark, data_dir):
    """Raw trips with at least the minimum number of passengers."""
    return _single_rule(spark, data_dir, rule_ops.PASSENGER_RULE)


def filter_time_order(spark, data_dir):
    """Raw trips whose drop-off is strictly after pickup."""
    return _single_rule(spark, data_dir, rule_ops.TIME_ORDER_RULE)


def filter_duration(spark, data_dir):
    """Raw trips of at most the maximum number of minutes."""
    return _single_rule(spark, data_dir, rule_ops.DURATION_RULE)


def filter_cost_per_mile(spark, data_dir):
    """Raw trips charging at most the maximum per mile."""
    return _single_rule(spark, data_dir, rule_ops.COST_PER_MILE_RULE)


def custom_rules(spark, data_dir, **thresholds):
    """Raw trips passing the rule set, thresholds overriding the rule table."""
    inputs = Inputs(spark, data_dir)
    rules = rule_ops.rules_from_table(inputs.quality_rules, overrides=thresholds)
    return rule_ops.apply_rules(inputs.raw, rules)


def derived_columns(spark, data_dir):
    """Every raw trip with duration, cost per mile, pickup date and hour."""
    return enrich.with_derived_columns(Inputs(spark, data_dir).raw)


def clean_trips(spark, data_dir):
    """Raw trips passing every rule, enriched (the clean table's rows)."""
    return Inputs(spark, data_dir).clean


def cleaning_funnel(spark, data_dir):
    """Rows removed per rule, charged to the first rule each row fails."""
    inputs = Inputs(spark, data_dir)
    per_file = audit.funnel_counts(inputs.feed.trips, inputs.rules, by=["file_id"])
    return audit.funnel_from_counts(loading.sum_over_loaded(per_file, inputs.decisions, []), inputs.rules)


def cleaning_totals(spark, data_dir):
    """Raw, removed and clean rows of a cleaning run, with percent removed."""
    inputs = Inputs(spark, data_dir)
    return audit.cleaning_totals(inputs.raw, inputs.rules)


def funnel_by_month(spark, data_dir):
    """The cleaning funnel per month label."""
    inputs = Inputs(spark, data_dir)
    return audit.funnel_by_month(inputs.raw, inputs.rules)


def funnel_by_vendor(spark, data_dir):
    """The cleaning funnel per meter vendor."""
    inputs = Inputs(spark, data_dir)
    return audit.funnel_by_vendor(inputs.raw, inputs.rules)


def rule_violation_counts(spark, data_dir):
    """Per month and rule, rows failing that rule on its own."""
    inputs = Inputs(spark, data_dir)
    return audit.rule_violation_counts(inputs.raw, inputs.rules)


def quarantine_rejected_rows(spark, data_dir):
    """Write rejected raw trips, tagged with their first failed rule, to the quarantine table."""
    inputs = Inputs(spark, data_dir)
    store = _store(spark, "quarantine")
    return storage.write_quarantine(spark, store, inputs.raw, inputs.rules)


# ------------------------------------------------------------------- reports
def daily_summary(spark, data_dir):
    """Per pickup date: trips and mean fare, duration and distance."""
    return reports.daily_finish(Inputs(spark, data_dir).clean_partials(reports.daily_partials, reports.DAILY_KEYS))


def hourly_demand(spark, data_dir):
    """Per hour: mean trips per day and mean of daily mean fares."""
    return reports.hourly_finish(Inputs(spark, data_dir).clean_partials(reports.grid_partials, reports.GRID_KEYS))


def date_hour_demand(spark, data_dir):
    """Per pickup date and hour: trips and mean fare."""
    return reports.date_hour_finish(Inputs(spark, data_dir).clean_partials(reports.grid_partials, reports.GRID_KEYS))


def pickup_location_ranking(spark, data_dir, n: int = reports.DEFAULT_TOP_N):
    """The busiest pickup locations with mean fare."""
    return reports.ranking_finish(Inputs(spark, data_dir).clean_partials(reports.location_partials, ["PULocationID"]), n)


def payment_type_breakdown(spark, data_dir):
    """Per payment code: label, trips, mean fare and mean total."""
    inputs = Inputs(spark, data_dir)
    return reports.payment_finish(inputs.clean_partials(reports.payment_partials, ["payment_type"]), inputs.labels)


def payment_label_lookup(spark, data_dir):
    """Clean trips with their payment method label."""
    inputs = Inputs(spark, data_dir)
    return reports.payment_label_lookup(inputs.clean, inputs.labels)


def location_payment_breakdown(spark, data_dir):
    """Per pickup location and payment code: trips and mean fare."""
    inputs = Inputs(spark, data_dir)
    return reports.location_payment_breakdown(inputs.clean, inputs.labels)


def pickup_tip_pct(spark, data_dir):
    """The ten busiest pickup locations with mean card tip percent."""
    return reports.pickup_tip_pct(Inputs(spark, data_dir).clean)


def tip_pct_by_hour(spark, data_dir):
    """Per pickup hour: card-paid trips and their mean tip percentage."""
    return reports.tip_pct_by_hour(Inputs(spark, data_dir).clean)


def airport_trip_summary(spark, data_dir):
    """Per month label: clean airport trips with mean fare, total and duration."""
    return reports.airport_trip_summary(Inputs(spark, data_dir).clean)


def daily_top_locations(spark, data_dir):
    """Per pickup date, the five busiest pickup locations."""
    return reports.daily_top_locations(Inputs(spark, data_dir).clean)


def monthly_summary(spark, data_dir):
    """Per month label: trips and mean fare, duration, distance and total."""
    return reports.monthly_summary(Inputs(spark, data_dir).clean)


# ------------------------------------------------------------------ profiles

def raw_row_count(spark, data_dir):
    """Number of raw trips a load of every landed batch yields."""
    return profile.raw_row_count(Inputs(spark, data_dir).raw)


def raw_duplicate_rows(spark, data_dir):
    """Per month label: rows, distinct rows and exact repeats in raw."""
    return profile.raw_duplicate_rows(Inputs(spark, data_dir).raw)


def pickup_outside_month(spark, data_dir):
    """Per month label: pickups before, after and outside the labelled month."""
    return profile.pickup_outside_month(Inputs(spark, data_dir).raw)


def raw_column_profile(spark, data_dir):
    """Per month label and feed column: NULL counts and value ranges."""
    return profile.raw_column_profile(Inputs(spark, data_dir).raw)


def flag_variant_profile(spark, data_dir):
    """Per month label: raw store-and-forward flag spellings and their rows."""
    return profile.flag_variant_profile(Inputs(spark, data_dir).raw)


def late_file_arrivals(spark, data_dir):
    """Landed files arriving after files of a later month."""
    return profile.late_file_arrivals(Inputs(spark, data_dir).decisions)


def redelivery_changes(spark, data_dir):
    """How each skipped re-delivery differs from its batch's loaded file."""
    inputs = Inputs(spark, data_dir)
    return profile.redelivery_changes(inputs.feed.trips, inputs.decisions)


# ----------------------------------------------------------------- estimates
def approx_fare_quantiles_by_hour(spark, data_dir):
    """Per pickup hour: estimated fare percentiles of clean trips."""
    return sketches.fare_quantiles_by_hour(Inputs(spark, data_dir).clean)


def approx_duration_median_by_location(spark, data_dir):
    """Per pickup location: estimated median trip duration."""
    return sketches.duration_median_by_location(Inputs(spark, data_dir).clean)


def approx_cost_per_mile_percentiles(spark, data_dir):
    """Per month label: high percentiles of raw charge per mile."""
    return sketches.cost_per_mile_percentiles(Inputs(spark, data_dir).raw)


def approx_distinct_routes_by_day(spark, data_dir):
    """Per pickup date: estimated number of distinct zone pairs travelled."""
    return sketches.distinct_routes_by_day(Inputs(spark, data_dir).clean)


def approx_top_routes(spark, data_dir):
    """The twenty most travelled zone pairs."""
    return sketches.top_routes(Inputs(spark, data_dir).clean)


def trip_sample(spark, data_dir, fraction: float = 0.01, seed: int = 20240101):
    """A reproducible one-percent Bernoulli sample of clean trips.

    Landed rows are sampled as they are read; which files and rows are clean
    doesn't depend on the sample, so this is a sample of the clean trips.
    """
    inputs = Inputs(spark, data_dir)
    layouts = {name: sketches.sample_rows(df, fraction, seed) for name, df in inputs.feed.layouts.items()}
    sample = feed_src.LandedFeed(inputs.feed.manifest, layouts)
    return enrich.clean_trips(loading.raw_trips(sample, inputs.decisions), inputs.rules)


def fare_linear_fit(spark, data_dir):
    """Per month label: least-squares tariff of standard-rate clean trips."""
    return tariff.fare_linear_fit(Inputs(spark, data_dir).clean)


def zone_flow_rank(spark, data_dir):
    """Zone importance in the clean-trip flow network."""
    return flow.zone_flow_rank(Inputs(spark, data_dir).clean)


def taxis_in_use(spark, data_dir):
    """Per clock hour: the most taxis with passengers at one instant, when, and the average."""
    return fleet.taxis_in_use(Inputs(spark, data_dir).clean)


def ride_sharing_potential(spark, data_dir):
    """Per route: trips that could have been saved by sharing taxis."""
    return fleet.ride_sharing_potential(Inputs(spark, data_dir).clean)


def taxi_repositioning(spark, data_dir):
    """Per zone and hour: pickups that found no free taxi near by, and freed taxis that no pickup took."""
    return repositioning.taxi_repositioning(Inputs(spark, data_dir).clean)


def feed_drift(spark, data_dir):
    """Per month and feed column: how far its values moved since the month before."""
    return drift.feed_drift(Inputs(spark, data_dir).raw)


def public_trip_release(spark, data_dir):
    """Trip figures of at least ten trips each, as fine as that allows, stored as the current release."""
    path = os.path.join(_store(spark, "release").root, "analytics", "public_release")
    return release.publish(release.public_trip_release(Inputs(spark, data_dir).clean), path)


def zone_travel_times(spark, data_dir):
    """Typical minutes from any zone to any other, by way of other zones where few trips go directly."""
    return travel.zone_travel_times(Inputs(spark, data_dir).clean)


def fare_outlier_trips(spark, data_dir):
    """Clean trips whose fare is far from the median of their route and rate code."""
    return spread.fare_outlier_trips(Inputs(spark, data_dir).clean)


def zone_pair_duration_spread(spark, data_dir):
    """Per zone pair and pickup hour: duration percentiles, and how far they swing over the day."""
    return spread.zone_pair_duration_spread(Inputs(spark, data_dir).clean)


def zone_demand_forecast(spark, data_dir):
    """Hourly pickups per zone in the newest month, forecast from the trips before it."""
    return forecast.zone_demand_forecast(Inputs(spark, data_dir).clean)


# ------------------------------------------------------------- stored tables
def _store(spark, name):
    return storage.TripStore(new_run_dir(spark, name))


def raw_month_ingest(spark, data_dir):
    """Load every landed batch once into a fresh raw table; returns the stored table."""
    store = _store(spark, "ingest")
    storage.ingest(spark, feed_src.read_landed_feed(spark, data_dir), store)
    return storage.read_raw(spark, store)


def clean_table_rebuild(spark, data_dir):
    """Ingest, then rebuild the clean table from the stored raw table; returns it."""
    inputs = Inputs(spark, data_dir)
    store = _store(spark, "rebuild")
    storage.ingest(spark, inputs.feed, store)
    storage.rebuild_clean(spark, store, inputs.rules)
    return storage.read_clean(spark, store)


def quality_audit_log(spark, data_dir):
    """The audit rows of one full run from an empty store."""
    inputs = Inputs(spark, data_dir)
    store = _store(spark, "audit")
    pipeline.full_refresh(spark, inputs.feed, store, inputs.rules, inputs.labels)
    return storage.read_audit(spark, store).select(*storage.AUDIT_COLUMNS)


def report_export(spark, data_dir):
    """Export the four standard reports as CSV; returns rows written per report."""
    inputs = Inputs(spark, data_dir)
    store = _store(spark, "reports")
    storage.ingest(spark, inputs.feed, store)
    storage.rebuild_clean(spark, store, inputs.rules)
    return storage.export_reports(spark, store, inputs.labels)


def redelivery_restatement(spark, data_dir):
    """Per month: what replacing loaded batches by their latest delivery changes in the stored tables."""
    inputs = Inputs(spark, data_dir)
    store = _store(spark, "restated")
    storage.ingest(spark, inputs.feed, store)
    storage.rebuild_clean(spark, store, inputs.rules)
    return corrections.restatement_by_month(spark, inputs.feed, store, inputs.rules, inputs.labels)


def daily_refresh_history(spark, data_dir):
    """What each daily run loaded and left behind, had the refresh run every night while files landed."""
    inputs = Inputs(spark, data_dir)
    return history.replay_daily_runs(spark, inputs.feed, _store(spark, "daily"), inputs.rules, inputs.labels)


def full_refresh_run(spark, data_dir):
    """Ingest, clean and report end to end; returns raw and clean rows per month."""
    inputs = Inputs(spark, data_dir)
    store = _store(spark, "full")
    return pipeline.full_refresh(spark, inputs.feed, store, inputs.rules, inputs.labels)


EXAMPLE_SQL_REPORT = os.path.join(os.path.dirname(__file__), "plans", "sql", "vendor_retention.sql")


def sql_report(spark, data_dir, sql_path: str = EXAMPLE_SQL_REPORT):
    """Run a SQL report file over freshly built tables and export it as CSV."""
    inputs = Inputs(spark, data_dir)
    store = _store(spark, "sql")
    storage.ingest(spark, inputs.feed, store)
    storage.rebuild_clean(spark, store, inputs.rules)
    return pipeline.run_sql_report(spark, store, sql_path)


# ----------------------------------------------------------------- streaming
STREAM_FILES_PER_TRIGGER = 4


def _streamed(spark, data_dir, name):
    """Load the landed data into a fresh store, then maintain ``name`` over its raw table."""
    inputs = Inputs(spark, data_dir)
    store = _store(spark, f"stream-{name}")
    storage.ingest(spark, inputs.feed, store)
    run = aggregates.stream_run(store.root, name)
    return inputs, store, run


def _maintained(spark, data_dir, name):
    inputs, store, run = _streamed(spark, data_dir, name)
    return aggregates.maintain_report(
        spark, store.raw_path, name, inputs.rules, inputs.labels, run, STREAM_FILES_PER_TRIGGER
    )


def stream_cleaning_funnel(spark, data_dir):
    """The cleaning funnel kept up to date as raw files stream in."""
    return _maintained(spark, data_dir, "cleaning_funnel")


def stream_daily_summary(spark, data_dir):
    """The daily summary kept up to date as raw files stream in."""
    return _maintained(spark, data_dir, "daily_summary")


def stream_hourly_demand(spark, data_dir):
    """The hourly demand report kept up to date as raw files stream in."""
    return _maintained(spark, data_dir, "hourly_demand")


def stream_payment_breakdown(spark, data_dir):
    """The payment-type breakdown kept up to date as raw files stream in."""
    return _maintained(spark, data_dir, "payment_type_breakdown")


def stream_pickup_ranking(spark, data_dir):
    """The top-twenty pickup ranking kept up to date as raw files stream in."""
    return _maintained(spark, data_dir, "pickup_location_ranking")


def stream_hourly_windows(spark, data_dir):
    """Trips and mean fare per one-hour pickup window, late files included."""
    return _maintained(spark, data_dir, "hourly_windows")


def stream_quarantine(spark, data_dir):
    """Rejected raw trips appended to a quarantine table as files stream in."""
    inputs, store, run = _streamed(spark, data_dir, "quarantine")
    return aggregates.stream_quarantine(spark, store.raw_path, inputs.rules, run, STREAM_FILES_PER_TRIGGER)


def stream_watermarked_hourly(spark, data_dir):
    """Hourly pickup windows with a lateness limit (late rows dropped)."""
    inputs, store, run = _streamed(spark, data_dir, "watermarked_hourly")
    return aggregates.watermarked_hourly(spark, store.raw_path, inputs.rules, run,
                                         max_files_per_trigger=STREAM_FILES_PER_TRIGGER)


def hourly_windows(spark, data_dir):
    """Batch form of the hourly pickup windows: trips and mean fare per window."""
    return aggregates.hourly_windows(Inputs(spark, data_dir).clean)
