"""Star schema dimensions. Products and departments already have keys in the source data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.periods import date_key, in_calendar, month_start
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.settings import Calendar


def statement_line(category: Column) -> Column:
    """Map an account category to its income statement line."""
    return (
        F.when(category == "Revenue", "Revenue")
        .when(category == "COGS", "Cost of Revenue")
        .otherwise("Operating Expense")
    )


def statement_order(line: Column) -> Column:
    return F.when(line == "Revenue", 1).when(line == "Cost of Revenue", 2).otherwise(3)


def dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build the date dimension with one row per calendar month, including inactive months."""
    start_date = month_start("period")
    periods_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(calendar.periods)).alias("period")
    )
    return periods_df.select(
        date_key("period").alias("date_key"),
        "period",
        start_date.alias("month_start"),
        F.year(start_date).alias("year"),
        F.quarter(start_date).alias("quarter"),
        F.month(start_date).alias("month_number"),
        F.date_format(start_date, "MMMM").alias("month_name"),
        F.concat(F.lit("FY"), F.year(start_date)).alias("fiscal_year"),
    )


def with_posting_counts(
    dates_df: DataFrame, postings_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Add each month's distinct posting count across all departments."""
    counts_df = (
        postings_df.filter(in_calendar("period", calendar))
        .groupBy("period")
        .agg(F.count_distinct("transaction_id").alias("posting_count"))
    )
    return dates_df.join(counts_df, "period", "left").select(
        *dates_df.columns, F.zeroifnull("posting_count").alias("posting_count")
    )


def dim_customer(customers_df: DataFrame) -> DataFrame:
    """Add a gapless surrogate key, ``customer_key``, ordered by customer ID."""
    return with_row_number(customers_df, ["customer_id"], "customer_key")


def dim_account(accounts_df: DataFrame) -> DataFrame:
    """Build the account dimension with surrogate keys in income statement order."""
    line = statement_line(F.col("account_category"))
    classified_df = accounts_df.withColumns(
        {"statement_line": line, "display_order": statement_order(line)}
    )
    keyed_df = with_row_number(
        classified_df, ["display_order", "account"], "account_key"
    )
    return keyed_df.withColumn("account_key", F.col("account_key").cast("int"))
