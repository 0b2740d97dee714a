"""Extract raw postings from stored search result and detail pages. No network requests are made.

Pages are parsed in the scan stage, so only the extracted fields are shuffled, never the HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    xxhash64,
)

from jobloom.functions.boards import (
    BOARD_PARSERS,
    DETAIL_FIELDS,
    parse_page_cards,
    parse_page_detail,
)
from jobloom.functions.dates import format_timestamp, utc_date
from jobloom.functions.numbers import zero_if_null
from jobloom.functions.text import or_empty
from jobloom.operators.skew import salted_join, with_offsets
from jobloom.schemas import RAW_FIELDS
from jobloom.scratch import MAX_BROADCAST_ROWS

RUN_KEY = ["source", "run_id"]
PAGE_ORDER = ["page_no", "page_id"]

# Page offsets are computed in buckets of this many page ids, to avoid sorting a whole run in one task.
_PAGES_PER_BUCKET = 100_000


def parse_result_pages(result_pages: DataFrame) -> DataFrame:
    """Replace each result page's `html` with its parsed `cards`, or null if the page has no result list."""
    return result_pages.withColumn(
        "cards", parse_page_cards("source", "url", "html")
    ).drop("html")


def parse_detail_pages(detail_pages: DataFrame) -> DataFrame:
    """Replace each detail page's `html` with its parsed `description` and `salary_raw`."""
    parsed_df = detail_pages.withColumn("detail", parse_page_detail("source", "html"))
    return parsed_df.select("*", "detail.*").drop("html", "detail")


def explode_job_cards(pages: DataFrame) -> DataFrame:
    """Explode parsed result pages into one row per card that has a title, with `card_no` and the page columns."""
    cards = pages.select("*", posexplode("cards").alias("card_no", "card"))
    return cards.select("*", "card.*").drop("cards", "card").filter(col("title") != "")


def filter_linked_detail_pages(detail_pages: DataFrame, pages: DataFrame) -> DataFrame:
    """Prefilter detail pages to those linked from a card in the parsed `pages`, to avoid unnecessary parsing.

    The filter matches on hashes, so some unlinked pages may remain. To avoid shuffling HTML, it is
    skipped if there are too many cards to broadcast their hashes.
    """
    url_hashes = explode_job_cards(pages).select(
        xxhash64("source", "job_url").alias("wanted")
    )
    if url_hashes.count() > MAX_BROADCAST_ROWS:
        return detail_pages
    return detail_pages.join(
        broadcast(url_hashes), xxhash64("source", "url") == col("wanted"), "left_semi"
    )


def _latest_fetch_value(value: Column | str) -> Column:
    """Aggregate to the value from a detail page's latest fetch, breaking ties by highest `fetch_id`."""
    return max_by(value, struct("fetched_at", "fetch_id"))


def join_latest_details(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Enrich each card with the latest fetch of its detail page, defaulting missing fields to ''.

    The join is salted because promoted listings repeat across many pages and skew the join key.
    """
    latest_details = (
        details.filter(col("url") != "")
        .groupBy("source", col("url").alias("job_url"))
        .agg(_latest_fetch_value(struct(*DETAIL_FIELDS)).alias("detail"))
    )
    enriched_columns = {
        "description": or_empty("detail.description"),
        "salary_raw": coalesce("salary_raw", or_empty("detail.salary_raw")),
    }
    joined_df = salted_join(
        cards, latest_details, ["source", "job_url"], ["page_id"], "left"
    )
    return joined_df.withColumns(enriched_columns).drop("detail")


def assemble_postings(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Build raw postings from parsed pages, with a zero-based `run_pos` within each run.

    A posting's position is the number of cards on the run's earlier pages plus its index on its own
    page, so only pages need sorting. `pages` is read several times and should be staged.
    """
    filtered_pages = pages.withColumn(
        "cards", F.filter("cards", lambda card: card.title != "")
    )
    nonempty_pages = filtered_pages.withColumn("card_count", size("cards")).filter(
        col("card_count") > 0
    )
    bucket = struct("page_no", floor(col("page_id") / _PAGES_PER_BUCKET))
    page_offsets = with_offsets(
        nonempty_pages.select(*RUN_KEY, *PAGE_ORDER, "card_count"),
        RUN_KEY,
        bucket,
        PAGE_ORDER,
        "card_count",
    )
    cards = explode_job_cards(
        nonempty_pages.join(page_offsets.select("page_id", "offset"), "page_id", "left")
    )
    return (
        join_latest_details(cards, details)
        .withColumns(
            {
                "run_pos": col("offset") + col("card_no"),
                "scraped_at": format_timestamp("fetched_at"),
            }
        )
        .select("run_id", "run_pos", *RAW_FIELDS)
    )


def get_run_searches(pages: DataFrame) -> DataFrame:
    """Return one row per run with the `query` and `location` of its first page."""
    search = struct(
        col("search_query").alias("query"), col("search_location").alias("location")
    )
    return (
        pages.groupBy(RUN_KEY)
        .agg(min_by(search, struct(*PAGE_ORDER)).alias("search"))
        .select(*RUN_KEY, "search.*")
    )


def summarize_extraction_health(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Count blocked pages and postings with empty fields per board and day, to detect markup changes."""
    group_columns = ["source", "fetch_date"]
    monitored_fields = {
        "no_company": "company",
        "no_location": "location",
        "no_url": "job_url",
        "no_description": "description",
        "no_salary": "salary_raw",
    }
    dated_pages = pages.filter(col("source").isin(*BOARD_PARSERS)).withColumn(
        "fetch_date", utc_date("fetched_at")
    )
    blocked_count = count_if(isnull("cards")).alias("blocked")
    page_counts = dated_pages.groupBy(group_columns).agg(
        count("*").alias("page_count"), blocked_count
    )
    empty_counts = [
        count_if(col(field) == "").alias(name)
        for name, field in monitored_fields.items()
    ]
    posting_counts = (
        join_latest_details(explode_job_cards(dated_pages), details)
        .groupBy(group_columns)
        .agg(count("*").alias("postings"), *empty_counts)
    )
    return page_counts.join(posting_counts, group_columns, "left").withColumns(
        {name: zero_if_null(name) for name in ("postings", *monitored_fields)}
    )


def build_refetch_queue(pages: DataFrame, details: DataFrame) -> DataFrame:
    """Return the detail pages to refetch because the postings that link to them have no description.

    The result has one row per board and URL, with the number of linking `cards`, the `last_listed` time
    and the number of fetch `attempts`. Both sides are aggregated to one row per URL before the join.
    """
    join_key = ["source", "job_url"]
    linked_urls = (
        explode_job_cards(pages)
        .filter(col("job_url") != "")
        .groupBy(join_key)
        .agg(count("*").alias("cards"), F.max("fetched_at").alias("last_listed"))
    )
    has_description = (col("description") != "").alias("described")
    fetch_stats = (
        details.select(
            "source",
            col("url").alias("job_url"),
            "fetch_id",
            "fetched_at",
            has_description,
        )
        .distinct()
        .groupBy(join_key)
        .agg(
            count("*").alias("attempts"),
            _latest_fetch_value("described").alias("described"),
        )
    )
    pending_urls = linked_urls.join(fetch_stats, join_key, "left").filter(
        ~col("described").eqNullSafe(True)
    )
    return pending_urls.select(
        *linked_urls.columns, zero_if_null("attempts").alias("attempts")
    )
