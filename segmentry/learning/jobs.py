"""Built-in ML jobs that read from a directory of Parquet sources.

Each job that trains a model saves it to a scratch warehouse and scores with the saved model.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from segmentry.job_inputs import (
    current_mart,
    load_next_staged_extract,
    load_staged_extract,
)
from segmentry.learning import behaviour, propensity, responses, uplift
from segmentry.learning.scorecards import StoredModel
from segmentry.reporting_dates import AS_OF, PREVIOUS_MONTH_END
from segmentry.sources.warehouse import Warehouse

# Delivery date range of the open model's test set. The log also covers the response window.
OPEN_TEST_DATES = (date(2025, 6, 1), date(2025, 7, 11))


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar high-value customer for each remaining eligible customer."""
    return behaviour.find_lookalikes(current_mart(spark, data_dir))


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster eligible customers into five behavioural segments based on their metrics."""
    return behaviour.cluster_customers(
        current_mart(spark, data_dir), _model(spark, "behaviour")
    )


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's 30-day churn probability and actual outcome."""
    staged = load_staged_extract(spark, data_dir)
    return propensity.backtest_churn(staged, PREVIOUS_MONTH_END, _model(spark, "churn"))


def upgrade_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basic or standard customer's upgrade probability and actual outcome."""
    staged = load_staged_extract(spark, data_dir)
    next_staged = load_next_staged_extract(spark, data_dir)
    return propensity.backtest_upgrades(
        staged, next_staged.customers, AS_OF, _model(spark, "upgrade")
    )


def open_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's 72-hour open probability and actual outcome."""
    interactions = load_staged_extract(spark, data_dir).interactions
    return responses.backtest_opens(
        interactions, *OPEN_TEST_DATES, _model(spark, "opens")
    )


def next_best_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the channel and hour most likely to get a response from each eligible customer."""
    staged = load_staged_extract(spark, data_dir)
    return responses.predict_next_best_contact(
        staged, AS_OF, _model(spark, "channel_choice")
    )


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reactivation uplift from messaging each dormant or winback customer."""
    return uplift.estimate_uplift(
        load_staged_extract(spark, data_dir), AS_OF, _model(spark, "uplift")
    )


def _model(spark: SparkSession, name: str) -> StoredModel:
    return StoredModel(Warehouse.scratch(spark), name)
