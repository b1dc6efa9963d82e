"""Session-level visitor behavior queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import records, visits
from footfall.sources.catalog import read_topic


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions with their times, page views, and entry and exit pages."""
    return visits.sessions(records.get_valid_records(read_topic(spark, data_dir)))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of session entry pages and page-to-page transitions."""
    return visits.count_page_transitions(
        records.get_valid_records(read_topic(spark, data_dir))
    )


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily device counts for each funnel step, from product page to receipt."""
    return visits.compute_funnel(records.get_valid_records(read_topic(spark, data_dir)))


def app_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of error-free devices per day and app version."""
    return visits.compute_error_rates(
        records.get_valid_records(read_topic(spark, data_dir), also=["err"])
    )
