"""Queries that build and audit the feature table, split it by time and detect feature drift."""

from pyspark.sql import DataFrame, SparkSession

from market_signals.columns import BAR_KEY, FEATURES
from market_signals.functions import constant_rows
from market_signals.jobs.features import build_all_datasets
from market_signals.models.fitting import labelled_calendar
from market_signals.models.walk_forward import folds_or_none
from market_signals.operators import distributions, features, splits
from market_signals.operators.selection import index_tickers
from market_signals.plans.inputs import (
    load_features,
    load_labelled_rows,
    build_price_merge,
    read_raw_table,
)
from market_signals.session import materialize, make_scratch_path
from market_signals.sources.datasets import panel_dataset


def build_features(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Build the stocks, news and features datasets, and return the features dataset."""
    output = output or make_scratch_path(spark, "datasets")
    build_all_datasets(spark, landing, output)
    return panel_dataset(spark, f"{output}/features").read()


def latest_features(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latest feature vector for each ticker."""
    return features.get_latest_features(load_features(spark, landing))


def feature_drop_audit(spark: SparkSession, landing: str) -> DataFrame:
    """Count each ticker's bars dropped from the feature table for warm-up or missing values."""
    return features.audit_dropped_bars(build_price_merge(spark, landing).bars())


def missing_tickers(spark: SparkSession, landing: str) -> DataFrame:
    """Return the index members that cannot be scored, with the reason for each."""
    members = index_tickers(read_raw_table(spark, landing, "index_members"))
    return features.find_unscorable_tickers(
        members, build_price_merge(spark, landing).bars()
    )


def time_holdout(spark: SparkSession, landing: str) -> DataFrame:
    """Return the size and date range of the training and holdout sets."""
    return splits.summarize_holdout_split(load_labelled_rows(spark, landing))


def class_weights(spark: SparkSession, landing: str) -> DataFrame:
    """Compute balanced class weights for each horizon over the training period."""
    calendar = labelled_calendar(load_labelled_rows(spark, landing))
    return splits.class_weights(splits.filter_training_days(calendar))


def time_series_folds(
    spark: SparkSession,
    landing: str,
    folds: int = splits.VALIDATION_FOLDS,
    gap: int = 0,
) -> DataFrame:
    """Return the expanding-window validation folds for the training period."""
    calendar = splits.filter_training_days(
        splits.build_calendar(load_labelled_rows(spark, landing)), gap=gap
    )
    return splits.expanding_folds(calendar, folds, gap).select(
        "fold",
        "train_rows",
        "test_rows",
        "train_from",
        "train_to",
        "test_from",
        "test_to",
    )


def time_series_folds_gapped(
    spark: SparkSession, landing: str, folds: int = splits.VALIDATION_FOLDS
) -> DataFrame:
    """Return validation folds per horizon, purging training rows whose labels leak test data."""
    label_dates = materialize(
        features.label_dates(build_price_merge(spark, landing).bars()), "label-dates"
    )
    return splits.purged_folds(label_dates, folds)


def walk_forward_folds(
    spark: SparkSession, landing: str, folds: int = splits.WALK_FORWARD_FOLDS
) -> DataFrame:
    """Return the walk-forward backtest folds, or no rows if the history is too short."""
    fold_rows = folds_or_none(load_labelled_rows(spark, landing), folds)
    schema = """fold INT, train_rows BIGINT, test_rows BIGINT, train_to DATE, test_from DATE,
        test_to DATE, used BOOLEAN"""
    return constant_rows(spark, (fold.asDict() for fold in fold_rows), schema)


def standardize_features(spark: SparkSession, landing: str) -> DataFrame:
    """Standardize the features using statistics from the training period."""
    features_df = materialize(
        load_features(spark, landing).select(*BAR_KEY, *FEATURES), "features"
    )
    split = splits.build_holdout_split(splits.build_calendar(features_df)).first()
    return distributions.standardize(features_df, split and split.test_from)


def feature_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Detect drift by comparing each feature's mean over the last 30 days with all earlier rows."""
    return distributions.feature_drift(load_features(spark, landing))


def feature_quantiles_approx(spark: SparkSession, landing: str) -> DataFrame:
    """Compute approximate quantiles per feature for the last 30 days and for all earlier rows."""
    features_df = materialize(
        load_features(spark, landing).select("date", *FEATURES), "features"
    )
    return distributions.feature_quantiles(features_df)
