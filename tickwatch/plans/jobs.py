"""Runnable jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet input
tables (``watchlists``, ``us_panels``, ``us_quotes``, ``br_quotes``,
``br_responses``, ``daily_bars``) and returns the job's result as a
DataFrame.  Jobs that store tables write them into the store named by
``spark.tickwatch.store.root``, where each run replaces or updates the tables of
earlier ones.  Without that setting every call has a fresh store, in a
``tickwatch-store`` folder of the session's warehouse directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions.dates import epoch_to_date
from tickwatch.operators import bars as bar_ops
from tickwatch.operators import features as feature_ops
from tickwatch.operators import filters
from tickwatch.operators import landings, reports
from tickwatch.operators.adjustments import adjusted_closes, adjustment_moves
from tickwatch.operators.coverage import universe_coverage
from tickwatch.operators.explain import anomaly_aftermath, anomaly_reasons
from tickwatch.operators.forest import ForestParams, fit_forest, forest_sample
from tickwatch.operators.reshape import (
    drop_adjusted_close,
    lowercase_columns,
    row_ordinal,
    tag_market,
    unpivot_quotes,
)
from tickwatch.operators.restatements import closes_then_and_now, feature_changes, update_features
from tickwatch.operators.walk_forward import walk_forward_scores
from tickwatch.plans import bronze as bronze_plans
from tickwatch.plans import gold as gold_plans
from tickwatch.plans import history
from tickwatch.plans import refresh as refresh_plans
from tickwatch.plans.report import anomaly_report
from tickwatch.session import ensure_parallel, materialize
from tickwatch.sources import payloads
from tickwatch.sources.store import TableStore, new_version
from tickwatch.sources.tables import read_table
from tickwatch.sources.universe import ticker_universe
from tickwatch.streaming.latest_bars import CURRENT_BARS, upsert_landings

FEATURE_KEY = ["market", "ticker", "date"]
PUBLISHED_FEATURES = "published_features"
FEATURES_KNOWN_AT = dt.datetime(2024, 12, 1, tzinfo=dt.UTC)


def job_store(spark: SparkSession) -> TableStore:
    """The configured table store, or a fresh one for this run."""
    root = spark.conf.get("spark.tickwatch.store.root", None)
    if root:
        return TableStore(spark, root)
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return TableStore(spark, f"{warehouse}/tickwatch-store/{new_version()}")


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_bars")


def _frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_ops.feature_frame(_bars(spark, tables_dir))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(feature_ops.stock_features(_bars(spark, tables_dir)))


def _forest(spark: SparkSession, tables_dir: str, exact: bool = True):
    return gold_plans.forest_over_features(_features(spark, tables_dir), ForestParams(), exact)


def _scores(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    features = _features(spark, tables_dir)
    scores = materialize(gold_plans.gold_anomalies(features))
    return features, scores


def _joined(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    features, scores = _scores(spark, tables_dir)
    joined = materialize(reports.join_features_scores(features, scores))
    return joined, filters.eligible_rows(features)


# ---------------------------------------------------------------- sources


def ticker_universe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned (market, symbol) universe of the saved watchlists."""
    return ticker_universe(read_table(spark, tables_dir, "watchlists"))


def scan_wide_quotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide US download restricted to the universe's symbol columns."""
    universe = ticker_universe(read_table(spark, tables_dir, "watchlists"))
    return bronze_plans.scan_wide_quotes(read_table(spark, tables_dir, "us_panels"), universe)


def sink_replace_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all bars under one name, replace them with the Brazilian bars,
    and read the table back."""
    store = job_store(spark)
    bars = _bars(spark, tables_dir)
    store.replace("bars", bars)
    return store.replace("bars", bars.where(F.col("market") == "brasil"))


# ---------------------------------------------------------------- filters


def lookback_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of each market's lookback window ending at the latest bar date."""
    bars = _bars(spark, tables_dir)
    as_of = bars.agg(F.max("date")).first()[0]
    return filters.lookback_window(bars, as_of)


def require_non_empty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The US bars, or an error when there are none."""
    bars = filters.filter_market(_bars(spark, tables_dir), "eua")
    return filters.require_non_empty(bars, "daily bars of market 'eua'")


def duplicate_bar_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker-days delivered more than once, stored beside the bars."""
    store = job_store(spark)
    report = bar_ops.duplicate_bar_report(_bars(spark, tables_dir))
    return store.replace("duplicate_bar_report", report)


def epoch_to_date_job(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Trading date in ``tz`` of every Brazilian bar's epoch seconds."""
    quotes = read_table(spark, tables_dir, "br_quotes")
    return quotes.select("ticker", "index", "date", epoch_to_date("date", tz).alias("trade_date"))


def filter_warmed_up_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows whose previous 14 changes are all present."""
    return filters.filter_warmed_up(feature_ops.stock_features(_bars(spark, tables_dir)))


def split_by_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warmed-up rows of the brasil and eua markets, tagged with their part."""
    warmed = filters.filter_warmed_up(feature_ops.stock_features(_bars(spark, tables_dir)))
    return filters.split_by_market(warmed)


def filter_selection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined features and scores of the default selection."""
    joined, scored = _joined(spark, tables_dir)
    return reports.apply_selection(joined, scored, reports.Selection())


def filter_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined rows the forest flagged."""
    joined, _ = _joined(spark, tables_dir)
    return filters.filter_anomalies(joined)


# ---------------------------------------------------------------- layers


def bronze_us_quotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest wide download to long rows, replacing the bronze US table."""
    store = job_store(spark)
    universe = ticker_universe(read_table(spark, tables_dir, "watchlists"))
    rows = bronze_plans.bronze_us_quotes(read_table(spark, tables_dir, "us_panels"), universe)
    return store.replace("bronze_us", rows)


def bronze_br_quotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest answers to bronze bars in quarantine mode, replacing the bronze
    Brazilian table and storing the quarantined answers beside it."""
    store = job_store(spark)
    universe = ticker_universe(read_table(spark, tables_dir, "watchlists"))
    result = bronze_plans.bronze_br_quotes(
        read_table(spark, tables_dir, "br_responses"), universe, on_bad="quarantine"
    )
    version = new_version()
    store.write_version("bronze_br", result.bars, version)
    store.write_version("bronze_br_quarantine", result.quarantine, version)
    store.publish("bronze_br", version)
    store.publish("bronze_br_quarantine", version)
    return store.read("bronze_br")


def silver_all_stocks_job(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Both feeds to one bar table, replacing the silver table."""
    store = job_store(spark)
    silver = bar_ops.silver_all_stocks(
        read_table(spark, tables_dir, "us_quotes"), read_table(spark, tables_dir, "br_quotes"), tz
    )
    return store.replace("silver", silver)


def gold_stock_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every bar, replacing the stored features table (partitioned
    by market, so per-market reads prune the other markets' files)."""
    store = job_store(spark)
    features = feature_ops.stock_features(_bars(spark, tables_dir))
    return store.replace("features", features, partition_by=["market"])


def gold_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-market forest scores, replacing the stored scores table."""
    store = job_store(spark)
    features = feature_ops.stock_features(_bars(spark, tables_dir))
    features = store.replace("features", features, partition_by=["market"])
    return store.replace("scores", gold_plans.gold_anomalies(features), partition_by=["market"])


def flag_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose flag differs between the refit without the latest trading
    day and the refit with it."""
    bars = _bars(spark, tables_dir)
    last_day = bars.agg(F.max("date")).first()[0]
    before = gold_plans.gold_anomalies(
        materialize(feature_ops.stock_features(bars.where(F.col("date") < F.lit(last_day))))
    )
    after = gold_plans.gold_anomalies(_features(spark, tables_dir))
    return gold_plans.flag_changes(materialize(before), materialize(after))


def full_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily rebuild of every layer from the raw feeds."""
    return refresh_plans.full_refresh(
        job_store(spark),
        read_table(spark, tables_dir, "watchlists"),
        read_table(spark, tables_dir, "us_panels"),
        read_table(spark, tables_dir, "br_responses"),
    )


def incremental_daily_refresh_job(
    spark: SparkSession, tables_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Seed stored features with the bars before ``day`` (default: the latest
    bar date), then add that day incrementally; returns the day's rows."""
    bars = _bars(spark, tables_dir)
    if day is None:
        day = bars.agg(F.max("date")).first()[0]
    history = bars.where(F.col("date") < F.lit(day))
    state = refresh_plans.IncrementalFeatures(job_store(spark))
    previous_day = history.agg(F.max("date")).first()[0]
    state.seed(materialize(feature_ops.stock_features(history)), previous_day or day)
    return state.add_day(bars, day)


def anomaly_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report for the default selection, summarised per selected ticker."""
    features, scores = _scores(spark, tables_dir)
    return anomaly_report(features, scores).ticker_summary()


def anomaly_report_sections_job(
    spark: SparkSession, tables_dir: str, selection: reports.Selection = reports.Selection()
) -> DataFrame:
    """The report's counts, options, series and table from one scoring run, as one table."""
    features, scores = _scores(spark, tables_dir)
    return anomaly_report(features, scores, selection).sections()


def latest_landing_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed US bars merged into one current bar per ticker and day, upserted
    into a stored table partitioned by date."""
    store = job_store(spark)
    upsert_landings(store, read_table(spark, tables_dir, "us_quotes"))
    return store.read_partitioned(CURRENT_BARS).select(*bar_ops.LANDED_COLUMNS)


def quarantine_bad_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad provider answers with a reason, stored in a quarantine table."""
    store = job_store(spark)
    bad = payloads.quarantine_bad_responses(read_table(spark, tables_dir, "br_responses"))
    return store.replace("quarantine", bad)


# ---------------------------------------------------------------- forest


def _sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _eligible(spark, tables_dir).select(*FEATURE_KEY, *filters.MODEL_FEATURES)
    return forest_sample(ensure_parallel(materialize(rows)))


def iforest_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's training rows per tree."""
    return _sample(spark, tables_dir).select("market", F.col("tree").cast("int"), "ticker", "date")


def iforest_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node rows of every market's trees."""
    return fit_forest(_sample(spark, tables_dir))


def iforest_raw_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw isolation score of every eligible row."""
    return _forest(spark, tables_dir).scored.select(*FEATURE_KEY, "raw_score")


def iforest_decision_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw score and its shift by the market's exact 3rd percentile."""
    return _forest(spark, tables_dir).scored.select(*FEATURE_KEY, "raw_score", "anomaly_score")


def iforest_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision score and anomaly flag of every eligible row."""
    return _forest(spark, tables_dir).scored.select(*FEATURE_KEY, "anomaly_score", "anomaly_flag")


def approx_anomaly_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores and flags with an approximate 3rd-percentile threshold."""
    run = _forest(spark, tables_dir, exact=False)
    return run.scored.select(*FEATURE_KEY, "raw_score", "anomaly_score", "anomaly_flag")


def union_scored_markets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every market, each by its own forest, in one table."""
    return gold_plans.union_scored_markets(_features(spark, tables_dir))


# ---------------------------------------------------------------- reports


def unusual_moves_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warmed-up moves ranked by absolute self z-score."""
    warmed = filters.filter_warmed_up(feature_ops.stock_features(_bars(spark, tables_dir)))
    return reports.unusual_moves_ranked(warmed)


def join_features_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features joined with scores on ticker and date."""
    return _joined(spark, tables_dir)[0]


def anomaly_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, Brazilian and US anomaly counts before any selection."""
    return reports.anomaly_counts(_joined(spark, tables_dir)[0])


def _eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.eligible_rows(feature_ops.stock_features(_bars(spark, tables_dir)))


def distinct_markets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets with scored rows."""
    return reports.distinct_markets(_eligible(spark, tables_dir))


def distinct_tickers_job(spark: SparkSession, tables_dir: str, market: str = "eua") -> DataFrame:
    """Scored tickers of one market."""
    return reports.distinct_tickers(_eligible(spark, tables_dir), market)


def date_bounds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last scored date."""
    return reports.date_bounds(_eligible(spark, tables_dir))


def selection_options_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scored market's sorted tickers, the default market and date range."""
    return reports.selection_options(materialize(_eligible(spark, tables_dir)))


def anomaly_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked anomaly table of the default selection."""
    joined, scored = _joined(spark, tables_dir)
    return reports.anomaly_table(reports.apply_selection(joined, scored, reports.Selection()))


def price_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes of the default selection with flagged days marked."""
    joined, scored = _joined(spark, tables_dir)
    return reports.price_series(reports.apply_selection(joined, scored, reports.Selection()))


# ---------------------------------------------------------------- payloads


def flatten_quote_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bar of every valid provider answer."""
    return payloads.flatten_quote_json(read_table(spark, tables_dir, "br_responses"))


def tag_ticker_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested ticker beside the echoed symbol and bar count."""
    return payloads.tag_ticker(read_table(spark, tables_dir, "br_responses"))


def union_ticker_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of each requested ticker's latest answer with bars."""
    return payloads.union_ticker_batches(read_table(spark, tables_dir, "br_responses"))


# ---------------------------------------------------------------- reshaping


def unpivot_quotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wide download in long form."""
    return unpivot_quotes(read_table(spark, tables_dir, "us_panels"))


def row_ordinal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based position of each bar in its series."""
    ordered = row_ordinal(_bars(spark, tables_dir))
    return ordered.select("market", "ticker", "date", "close", "ordinal")


def lowercase_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US landings with lower-case column names."""
    return lowercase_columns(read_table(spark, tables_dir, "us_quotes"))


def drop_adjusted_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brazilian bars without the adjusted close."""
    return drop_adjusted_close(read_table(spark, tables_dir, "br_quotes"))


def tag_market_job(spark: SparkSession, tables_dir: str, market: str = "brasil") -> DataFrame:
    """Brazilian bars with a market label."""
    return tag_market(read_table(spark, tables_dir, "br_quotes"), market)


def union_feeds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every US landing and every Brazilian bar in the shared bar shape."""
    us = bar_ops.us_feed_to_silver_shape(read_table(spark, tables_dir, "us_quotes"))
    br = bar_ops.br_feed_to_silver_shape(read_table(spark, tables_dir, "br_quotes"))
    return bar_ops.union_feeds(us, br)


# ---------------------------------------------------------------- features


def previous_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's close beside the previous row's close."""
    return _frame(spark, tables_dir).select(*FEATURE_KEY, "close", "previous_close")


def daily_variation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded percent change of each bar."""
    return _frame(spark, tables_dir).select(*FEATURE_KEY, "daily_variation_pct")


def rolling_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each bar's previous 14 changes."""
    return _frame(spark, tables_dir).select(*FEATURE_KEY, "rolling_avg_variation")


def rolling_stddev_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of each bar's previous 14 changes."""
    return _frame(spark, tables_dir).select(*FEATURE_KEY, "rolling_stddev_variation")


def rolling_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null changes among each bar's previous 14 rows."""
    return _frame(spark, tables_dir).select(*FEATURE_KEY, "rolling_observation")


def self_zscore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change against the series' previous 14 changes."""
    return _frame(spark, tables_dir).select(*FEATURE_KEY, "self_zscore")


def market_day_moments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, count and sum of squares of the changes per market and day."""
    bars = _bars(spark, tables_dir)
    changes = feature_ops.with_rolling_stats(
        feature_ops.with_daily_variation(feature_ops.reduce_daily_bars(bars))
    )
    return feature_ops.moments_as_columns(feature_ops.market_day_moments(changes))


def peer_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave-one-out mean change of the market that day."""
    return _frame(spark, tables_dir).select(*FEATURE_KEY, "peer_mean")


def peer_variance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave-one-out population variance of the market that day."""
    return _frame(spark, tables_dir).select(*FEATURE_KEY, "peer_variance")


def peer_stddev_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leave-one-out population deviation of the market that day."""
    return _frame(spark, tables_dir).select(*FEATURE_KEY, "peer_stddev")


def market_zscore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change against the other changes of its market that day."""
    return _frame(spark, tables_dir).select(*FEATURE_KEY, "daily_market_zscore")


# ---------------------------------------------------------------- monitoring


def feature_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly level and spread of the model features per market."""
    return reports.feature_drift(_eligible(spark, tables_dir))


def anomaly_rate_by_ticker_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored days, flagged days and flagged share per ticker."""
    return reports.anomaly_rate_by_ticker(_joined(spark, tables_dir)[0])


def market_day_breadth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean change, advancers, decliners and breadth per market and day."""
    changes = feature_ops.with_daily_variation(feature_ops.reduce_daily_bars(_bars(spark, tables_dir)))
    return feature_ops.market_day_breadth(changes)


def universe_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars, gaps and delay of every universe symbol over all its feeds."""
    universe = materialize(ticker_universe(read_table(spark, tables_dir, "watchlists")))
    feeds = [read_table(spark, tables_dir, name) for name in ("us_quotes", "us_panels", "br_responses")]
    return universe_coverage(universe, history.delivered_days(universe, *feeds))


def walk_forward_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's scores by forests fitted only on earlier bars."""
    return walk_forward_scores(_eligible(spark, tables_dir))


def anomaly_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How rare the features of each flagged move are in its market."""
    return anomaly_reasons(_scores(spark, tables_dir)[1])


def anomaly_aftermath_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether moves reverse or go on over the next day, week and month."""
    return anomaly_aftermath(*_scores(spark, tables_dir))


# ---------------------------------------------------------------- corrections


def adjustment_moves_job(spark: SparkSession, tables_dir: str, min_gap: float = 1.0) -> DataFrame:
    """Moves that come from dividends, splits or corrections."""
    closes = adjusted_closes(read_table(spark, tables_dir, "us_quotes"), read_table(spark, tables_dir, "br_quotes"))
    return adjustment_moves(closes, min_gap)


def bar_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each US bar, after adding all landings to the stored ones."""
    store = job_store(spark)
    landings.add_landings(store, read_table(spark, tables_dir, "us_quotes"))
    return landings.stored_versions(store)


def run_readiness_job(spark: SparkSession, tables_dir: str, run_time: dt.time = dt.time(21)) -> DataFrame:
    """How complete each trading day was when each daily run read it."""
    return landings.run_readiness(read_table(spark, tables_dir, "us_quotes"), run_time)


def restated_features_job(
    spark: SparkSession, tables_dir: str, known_at: dt.datetime = FEATURES_KNOWN_AT
) -> DataFrame:
    """US features published at ``known_at`` that later landings changed.

    Brings the stored features up to date, which start as those of ``known_at``.
    """
    then, now = closes_then_and_now(read_table(spark, tables_dir, "us_quotes"), known_at)
    old = materialize(feature_ops.stock_features(then))
    new = materialize(feature_ops.stock_features(now))
    store = job_store(spark)
    if not store.exists(PUBLISHED_FEATURES):
        store.overwrite_partitions(PUBLISHED_FEATURES, old, "date")
    update_features(store, PUBLISHED_FEATURES, new)
    return feature_changes(old, new).drop("market")


def accumulated_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored price history after adding every recorded delivery."""
    universe = materialize(ticker_universe(read_table(spark, tables_dir, "watchlists")))
    store = job_store(spark)
    us = history.us_deliveries(read_table(spark, tables_dir, "us_panels"), universe)
    br = history.br_deliveries(read_table(spark, tables_dir, "br_responses"), universe)
    history.add_deliveries(store, us.union(br))
    return history.price_history(store)
