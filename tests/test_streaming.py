"""Test that streaming results match batch results regardless of arrival order or crashes."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from jobloom.queries import live, stages
from jobloom.schemas import (
    DETAIL_PAGES,
    JOB_SKILLS,
    JOBS,
    RAW_POSTINGS,
    RESULT_PAGES,
    SCRAPE_RUNS,
)
from jobloom.sources.tables import DataFolder
from jobloom.streaming.card_details import CardDetails
from jobloom.streaming.counters import JobsLastSevenDays, SkillDemand, WeeklyPostings
from jobloom.streaming.runner import STATE_STORE_DEFAULTS
from jobloom.streaming.spells import ListingSessions
from tests import odd_tables
from tests.helpers import assert_same_rows, run_reference_sql, append_rows, utc, values


def with_crash_before_commit(table_cls):
    """Return a streaming table subclass that fails after writing a micro-batch but before Spark commits it."""

    class CrashingTable(table_cls):
        def update(self, changes, batch):
            super().update(changes, batch)
            raise ConnectionError

    return CrashingTable


def run_stream_in_three_batches(spark, base_dir, table_cls, tables: dict):
    """Feed the rows in three batches, restarting the stream for each and crashing once on each of the first two."""
    source = DataFolder(spark, f"{base_dir}/inbox")
    for batch_index in range(3):
        for table, rows in tables.items():
            append_rows(source.path, table, rows[batch_index::3])
        if batch_index < 2:
            with pytest.raises(StreamingQueryException, match="ConnectionError"):
                with_crash_before_commit(table_cls)(spark, f"{base_dir}/live").catch_up(
                    *map(source.stream, tables)
                )
        result = table_cls(spark, f"{base_dir}/live").catch_up(
            *map(source.stream, tables)
        )
    return result


@pytest.mark.parametrize(
    "kind, table, name",
    [
        (WeeklyPostings, RAW_POSTINGS, "stream_weekly_postings"),
        (SkillDemand, RAW_POSTINGS, "stream_skill_demand"),
        (ListingSessions, RAW_POSTINGS, "stream_listing_spells"),
        (JobsLastSevenDays, JOBS, "stream_jobs_last_7_days"),
    ],
)
def test_stream_matches_batch_after_restarts_and_crashes(
    spark, odd_dir, tmp_path, kind, table, name
):
    result = run_stream_in_three_batches(
        spark, tmp_path, kind, {table: odd_tables.build_all_tables()[table]}
    )
    assert_same_rows(result, run_reference_sql(name, odd_dir))
    assert all(
        spark.conf.get(conf_key, None) is None for conf_key in STATE_STORE_DEFAULTS
    )


def test_late_posting_merges_two_sessions(spark, tmp_path):
    start = utc("2025-01-01T00:00:00")
    gap = timedelta(days=14)
    epsilon = timedelta(microseconds=1)
    source = DataFolder(spark, f"{tmp_path}/inbox")
    sessions = ListingSessions(spark, f"{tmp_path}/live")

    def ingest_and_get_sessions(*offsets):
        timestamps = [
            f"{start + offset:%Y-%m-%dT%H:%M:%S.%f}" for offset in offsets
        ] + ["unreadable"]
        append_rows(
            source.path,
            RAW_POSTINGS,
            [{"title": "Dev", "scraped_at": timestamp} for timestamp in timestamps],
        )
        rows = values(
            sessions.catch_up(source.stream(RAW_POSTINGS)),
            "first_seen",
            "last_seen",
            "sightings",
        )
        return sorted(
            (first_seen - start, last_seen - start, count)
            for first_seen, last_seen, count in rows
        )

    isolated_session = (3 * gap + epsilon, 3 * gap + epsilon, 1)
    assert ingest_and_get_sessions() == []
    assert ingest_and_get_sessions(0 * gap, 2 * gap, 3 * gap + epsilon) == [
        (0 * gap, 0 * gap, 1),
        (2 * gap, 2 * gap, 1),
        isolated_session,
    ]
    assert ingest_and_get_sessions(gap) == [(0 * gap, 2 * gap, 3), isolated_session]
    existing_files = set(tmp_path.glob("live/result/*/*.parquet"))
    assert ingest_and_get_sessions(9 * gap) == [
        (0 * gap, 2 * gap, 3),
        isolated_session,
        (9 * gap, 9 * gap, 1),
    ]
    assert existing_files < set(tmp_path.glob("live/result/*/*.parquet"))


def test_cards_join_detail_fetches_regardless_of_arrival_order(
    spark, odd_dir, tmp_path
):
    pages = odd_tables.result_pages()
    fetches = odd_tables.detail_pages()
    expected = []
    for page in pages:
        for card_no, card in enumerate(page["cards"] or []):
            url = odd_tables.build_listing_url(page["source"], card["key"])
            matches = {
                fetch["fetch_id"]: fetch["description"]
                for fetch in fetches
                if url and fetch["url"] == url
                if timedelta(0)
                <= fetch["fetched_at"] - page["fetched_at"]
                <= timedelta(hours=1)
            }
            expected += [
                dict(
                    page_id=page["page_id"],
                    card_no=card_no,
                    fetch_id=fetch_id,
                    job_url=url,
                    description=description,
                )
                for fetch_id, description in (matches or {None: None}).items()
                if card["title"]
            ]
    assert {row["fetch_id"] is None for row in expected} == {True, False}

    assert_same_rows(live.stream_card_details(spark, odd_dir), expected)
    tables = {RESULT_PAGES: pages, DETAIL_PAGES: fetches + fetches[:10]}
    assert_same_rows(
        run_stream_in_three_batches(spark, tmp_path, CardDetails, tables), expected
    )


def test_incremental_ingest_in_small_batches_matches_reference(spark, odd_dir):
    batch_bytes = (
        sum(len(file["body"].encode()) for file in odd_tables.raw_files()) // 3
    )
    assert_same_rows(
        stages.incremental_ingest(spark, odd_dir, batch_bytes),
        run_reference_sql("incremental_ingest", odd_dir),
    )
