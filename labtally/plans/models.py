"""Modelling jobs: next-month activity, category mix clusters, demand forecast."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from labtally.operators import models as ops
from labtally.operators.activity import monthly_category_usage
from labtally.plans.common import REPORT_AS_OF
from labtally.plans.summaries import consolidated
from labtally.sources.tables import load_inputs
from labtally.spec import Catalogue


def next_month_activity_model(spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Probability that each roster email reserves a lab in the month after ``as_of``."""
    i = load_inputs(spark, tables_dir)
    return ops.next_month_activity(i.reservations, i.employees, as_of)


def category_mix_clusters(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    """Typical category mixes among active people of the consolidated report."""
    report, catalogue = consolidated(spark, tables_dir)
    return ops.category_mix_clusters(report, catalogue, k=k)


def category_demand_forecast(spark: SparkSession, tables_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Reservations per site and category forecast for the three months from ``as_of``'s month."""
    i = load_inputs(spark, tables_dir)
    monthly = monthly_category_usage(i.reservations, Catalogue.from_frame(i.lab_catalog))
    return ops.category_demand_forecast(monthly, as_of)
