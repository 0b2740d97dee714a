"""Short-term forecasts of weekly hiring trends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_diff,
    explode,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
)

from jobloom.analytics.market import weekly_postings
from jobloom.functions.dates import week_start
from jobloom.functions.numbers import zero_if_null


def forecast_weekly_postings(jobs: DataFrame, weeks_ahead: int = 4) -> DataFrame:
    """Forecast postings per source and role with a least-squares trend, starting at the latest, incomplete week.

    The trend is fitted to all earlier weeks in the table; with fewer than two, the result is empty. Weeks in
    which a series has no jobs count as 0. They contribute nothing to the sums, so no gap filling is needed.
    """
    week_range = struct(
        week_start(F.min("scraped_at")).alias("first"),
        week_start(F.max("scraped_at")).alias("latest"),
    )
    first_week = col("span.first")
    latest_week = col("span.latest")
    num_weeks = date_diff(latest_week, first_week) / 7
    centered_week = date_diff("week", first_week) / 7 - (num_weeks - 1) / 2
    complete_week_jobs = when(col("week") < latest_week, col("jobs_posted"))
    week_sum_of_squares = num_weeks * (num_weeks**2 - 1) / 12
    return (
        weekly_postings(jobs.filter(isnotnull("scraped_at")))
        .withColumn("span", jobs.agg(week_range).scalar())
        .filter(num_weeks >= 2)
        .groupBy("source", "role", "span")
        .agg(
            zero_if_null(F.sum(complete_week_jobs)).alias("jobs"),
            zero_if_null(F.sum(complete_week_jobs * centered_week)).alias("moment"),
        )
        .withColumn("slope", col("moment") / week_sum_of_squares)
        .withColumn(
            "week",
            explode(
                array(
                    *(
                        date_add(latest_week, 7 * offset)
                        for offset in range(weeks_ahead)
                    )
                )
            ),
        )
        .select(
            "source",
            "role",
            "week",
            "slope",
            greatest(
                col("jobs") / num_weeks + col("slope") * centered_week, lit(0.0)
            ).alias("forecast"),
        )
    )
