"""Tests for the data quality reports on collector and rule coverage, using synthetic postings."""

from collections import defaultdict
from datetime import date

from jobloom.analytics import quality
from jobloom.queries.quality import refetch_queue
from jobloom.rules import Rule, RuleBook
from jobloom.schemas import JOBS, RAW_POSTINGS
from tests import odd_tables
from tests.helpers import assert_same_rows, make_df, values


def test_listings_without_description_are_queued_for_refetch(spark, odd_dir):
    times_by_listing = defaultdict(list)
    fetches_by_url = defaultdict(set)
    for page in odd_tables.result_pages():
        for card in page["cards"] or []:
            if card["title"] and card["key"]:
                times_by_listing[
                    page["source"],
                    odd_tables.build_listing_url(page["source"], card["key"]),
                ].append(page["fetched_at"])
    for fetch in odd_tables.detail_pages():
        fetches_by_url[fetch["url"]].add(
            (fetch["fetched_at"], fetch["fetch_id"], fetch["description"])
        )
    expected = [
        dict(
            source=source,
            job_url=url,
            cards=len(times),
            last_listed=max(times),
            attempts=len(fetches_by_url[url]),
        )
        for (source, url), times in times_by_listing.items()
        if not fetches_by_url[url] or not max(fetches_by_url[url])[-1]
    ]
    assert {row["attempts"] > 0 for row in expected} == {True, False}
    assert_same_rows(refetch_queue(spark, odd_dir), expected)


def test_rule_hits_reports_unmatched_and_shadowed_rules(spark):
    city_rules = (
        Rule("Delhi", "delhi"),
        Rule("New Delhi", "new delhi"),
        Rule("Atlantis", "atlantis"),
    )
    jobs_df = make_df(
        spark,
        JOBS,
        [{"location": location} for location in ("New Delhi", "Delhi", "Pune", None)],
    )
    hits_df = quality.rule_hits(
        jobs_df, RuleBook(skills=(), levels=(), cities=city_rules)
    ).orderBy("position")
    assert values(hits_df, "label", "matched", "decided") == [
        ("Delhi", 2, 2),
        ("New Delhi", 1, 0),
        ("Atlantis", 0, 0),
    ]


def test_relative_dates_resolve_against_first_seen_date(spark):
    expected = {
        "2025-07-01": (date(2025, 7, 1), "stated", 9),
        "Posted 1 day ago": (date(2025, 7, 9), "relative", 1),
        " just\u00a0POSTED ": (date(2025, 7, 10), "relative", 0),
        "Posted 30+ days ago": (date(2025, 6, 10), "at_latest", 30),
        "Active 2 days ago": (None, "unknown", None),
        "99999999999 days ago": (None, "unknown", None),
        None: (None, "unknown", None),
    }
    postings = [
        {
            "title": "Dev",
            "source": str(i),
            "date_posted": date_posted,
            "scraped_at": "2025-07-10T00:30:00",
        }
        for i, date_posted in enumerate(expected)
    ]
    posting_dates_df = quality.infer_posting_dates(
        make_df(spark, RAW_POSTINGS, postings)
    ).orderBy("source")
    assert values(posting_dates_df, "posted_on", "basis", "days_unseen") == list(
        expected.values()
    )


def test_short_ids_and_ambiguous_concatenation_cause_collisions(spark):
    postings = [{"title": f"Dev {i}"} for i in range(200)] * 2
    postings += [
        {"title": "Dev", "company": "ab", "location": "c"},
        {"title": "Dev", "company": "a", "location": "bc"},
    ]
    collisions_df = quality.job_id_collisions(
        make_df(spark, RAW_POSTINGS, postings), lengths=(1, 20)
    )
    assert values(collisions_df, "digits", "jobs", "lost") == [
        (1, 202, 202 - 16),
        (20, 202, 1),
    ]
