"""Comparing the warehouse's daily sales with the lake, and loading again what differs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .daytables import DayTables

_KEY = ("date", "country_code", "payment_currency")
#: The day on which a row was computed may differ.
_NOT_COMPARED = (*_KEY, "processing_date")


def deviations(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """One row per group of daily sales on either side, and how the stored ones deviate.

    status is the first of these that holds: missing, unexpected, repeated, changed, equal. A NULL key
    is a key like any other.
    """
    c = F.col
    values = F.struct(*[name for name in expected.columns if name not in _NOT_COMPARED])
    both = (stored.select(*_KEY, values.alias("stored"))
            .unionByName(expected.select(*_KEY, values.alias("expected")), allowMissingColumns=True))
    groups = both.groupBy(*_KEY).agg(
        F.count("stored").alias("stored_rows"), F.sum("stored.gross_revenue").alias("stored_revenue"),
        F.max("stored").alias("stored"), F.max("expected").alias("expected"))
    status = (F.when(c("stored_rows") == 0, "missing").when(c("expected").isNull(), "unexpected")
              .when(c("stored_rows") > 1, "repeated").when(~c("stored").eqNullSafe(c("expected")), "changed").otherwise("equal"))
    return groups.select(*_KEY, status.alias("status"), "stored_rows", c("stored_revenue").cast("decimal(24,2)").alias("stored_revenue"),
                         c("expected.gross_revenue").alias("expected_revenue"))


def reconcile(warehouse: DayTables, expected: DataFrame, report_path: str) -> DataFrame:
    """Report how the stored ``daily_sales`` deviate from ``expected``, then load the dates that do, as one change.

    The report is stored first: it shows the state before. Dates without a deviation keep their rows.
    """
    deviations(warehouse.read("daily_sales"), expected).write.parquet(report_path)
    report = warehouse.spark.read.parquet(report_path)
    days = [row.date for row in report.where("status <> 'equal'").select("date").distinct().collect()]
    if days:
        warehouse.replace({"daily_sales": expected}, days)
    return report
