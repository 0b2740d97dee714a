"""Incrementally join the stream of job cards to the stream of fetched detail pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from jobloom.functions.dates import SECONDS_PER_DAY, epoch_period_index
from jobloom.operators.extraction import (
    explode_job_cards,
    parse_detail_pages,
    parse_result_pages,
)
from jobloom.operators.skew import salt_column
from jobloom.schemas import texts
from jobloom.sources import folders
from jobloom.streaming.live_table import (
    PERIOD_COLUMN,
    LiveTable,
    list_period_partitions,
    overwrite_period_partitions,
)
from jobloom.streaming.runner import BatchId

# A fetch matches a card if it occurred within this interval after the card's result page was fetched.
MATCH_WINDOW_SECONDS = 3_600
PERIOD_SECONDS = 7 * SECONDS_PER_DAY


class CardDetails(LiveTable):
    """One row per card and matching fetch. An unmatched card has one row with a null `fetch_id`.

    Spark's stream-stream outer join requires a watermark and therefore drops late data. Instead, incoming
    rows are partitioned by the week of the cards they can match, and each batch rejoins only the affected
    weeks. A fetch can therefore arrive arbitrarily late and still replace its card's unmatched row.
    """

    types = {
        "page_id": "bigint",
        "card_no": "int",
        "fetch_id": "bigint",
        **texts("job_url", "description"),
        PERIOD_COLUMN: "bigint",
    }

    def changes(
        self, result_pages_df: DataFrame, detail_pages_df: DataFrame
    ) -> DataFrame:
        common_columns = ["source", "job_url", "fetched_at"]
        cards_df = explode_job_cards(parse_result_pages(result_pages_df)).select(
            *common_columns,
            "page_id",
            "card_no",
            epoch_period_index("fetched_at", PERIOD_SECONDS).alias(PERIOD_COLUMN),
        )
        fetches_df = (
            parse_detail_pages(detail_pages_df.filter(col("url") != ""))
            .withColumnRenamed("url", "job_url")
            .select(
                *common_columns,
                "fetch_id",
                "description",
                _explode_card_periods(PERIOD_SECONDS).alias(PERIOD_COLUMN),
            )
        )
        return cards_df.unionByName(fetches_df, allowMissingColumns=True)

    def update(self, changes: DataFrame, batch_id: BatchId) -> None:
        events_path = f"{self.folder}/arrivals"
        overwrite_period_partitions(
            changes.withColumn("batch", lit(batch_id.number)), events_path, "batch"
        )
        partition_paths = [
            f"{events_path}/{PERIOD_COLUMN}={period}"
            for period in list_period_partitions(self.spark, events_path)
        ]
        affected_paths = [
            path
            for path in partition_paths
            if folders.exists(self.spark, f"{path}/batch={batch_id.number}")
        ]
        if affected_paths:
            events_df = (
                self.spark.read.schema(changes.schema)
                .option("basePath", events_path)
                .parquet(*affected_paths)
            )
            joined_df = _join_cards_to_fetches(
                events_df.filter(isnotnull("page_id")),
                events_df.filter(isnotnull("fetch_id")),
            )
            overwrite_period_partitions(joined_df.select(*self.types), self.result)


def _explode_card_periods(period_seconds: int) -> Column:
    """Explode a fetch into the one or two periods that can contain its matching cards."""
    window_start = timestamp_seconds(unix_seconds("fetched_at") - MATCH_WINDOW_SECONDS)
    return explode(
        sequence(
            epoch_period_index(window_start, period_seconds),
            epoch_period_index("fetched_at", period_seconds),
        )
    )


def _join_cards_to_fetches(cards_df: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Left join cards to fetches on URL, hour bucket and salt.

    The hour bucket avoids comparing rows that are far apart in time, and the salt mitigates skew from promoted
    URLs. Each fetch is replicated only for the salts that its cards use. Cards without a URL bypass the join.
    """
    join_key = struct(PERIOD_COLUMN, "source", "job_url", "hour").alias("slot")
    salted_cards_df = (
        cards_df.filter(col("job_url") != "")
        .withColumn("hour", epoch_period_index("fetched_at", MATCH_WINDOW_SECONDS))
        .withColumn(
            "card_slot",
            struct(
                join_key, salt_column(cards_df.sparkSession, "page_id").alias("salt")
            ),
        )
        .select(
            "card_slot",
            unix_micros("fetched_at").alias("shown_at"),
            PERIOD_COLUMN,
            "page_id",
            "card_no",
            "job_url",
        )
    )
    keyed_fetches_df = (
        fetches_df.dropDuplicates([PERIOD_COLUMN, "fetch_id"])
        .withColumn("hour", _explode_card_periods(MATCH_WINDOW_SECONDS))
        .select(
            join_key,
            unix_micros("fetched_at").alias("opened_at"),
            "fetch_id",
            "description",
        )
    )
    salted_fetches_df = (
        salted_cards_df.select(col("card_slot").alias("fetch_slot"), "card_slot.slot")
        .distinct()
        .join(keyed_fetches_df, "slot")
    )
    within_window = (col("opened_at") - col("shown_at")).between(
        0, MATCH_WINDOW_SECONDS * 1_000_000
    )
    joined_df = salted_cards_df.join(
        salted_fetches_df,
        (col("card_slot") == col("fetch_slot")) & within_window,
        "left",
    )
    return joined_df.unionByName(
        cards_df.filter(col("job_url") == ""), allowMissingColumns=True
    )
