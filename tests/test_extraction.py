"""Test that every job that parses pages extracts the known field values the pages were rendered from."""

import json
from collections import Counter, defaultdict

import pytest

from jobloom.plans.scrape import scrape
from jobloom.queries import inputs
from jobloom.queries.trial import TRIAL_RUN
from jobloom.sources.tables import DataFolder
from tests import odd_tables
from tests.helpers import assert_same_rows, collect_dicts, values


@pytest.fixture(scope="module")
def runs() -> dict[tuple, list[dict]]:
    return odd_tables.build_scraped_runs()


def build_run_summaries(postings_by_run) -> list[dict]:
    first_pages = {}
    for page in sorted(
        odd_tables.result_pages(), key=lambda page: (page["page_no"], page["page_id"])
    ):
        first_pages.setdefault((page["source"], page["run_id"]), page)
    return [
        {
            "source": source,
            "run_id": run_id,
            "query": first_pages[source, run_id]["search_query"],
            "location": first_pages[source, run_id]["search_location"],
            "total_jobs": len(postings),
            "described": sum(posting["description"] != "" for posting in postings),
            "first_title": postings[0]["title"] if postings else None,
            "last_title": postings[-1]["title"] if postings else None,
        }
        for (source, run_id), postings in postings_by_run.items()
    ]


@pytest.mark.parametrize(
    "source, query",
    [("linkedin", inputs.linkedin_cards), ("indeed", inputs.indeed_cards)],
)
def test_untitled_cards_are_dropped_without_renumbering(spark, odd_dir, source, query):
    expected = [
        (
            page["page_id"],
            card_no,
            card["title"],
            odd_tables.build_listing_url(source, card["key"]),
        )
        for page in odd_tables.result_pages()
        for card_no, card in enumerate(page["cards"] or [])
        if page["source"] == source and card["title"]
    ]
    assert (
        sorted(values(query(spark, odd_dir), "page_id", "card_no", "title", "job_url"))
        == expected
    )


def test_page_details_deduplicates_fetches(spark, odd_dir):
    expected = sorted(
        {(page["fetch_id"], page["description"]) for page in odd_tables.detail_pages()}
    )
    assert (
        sorted(values(inputs.page_details(spark, odd_dir), "fetch_id", "description"))
        == expected
    )


def test_postings_use_latest_detail_page_and_preserve_run_order(spark, odd_dir, runs):
    expected = [
        {"run_id": run_id, "run_pos": position, **posting}
        for (_, run_id), postings in runs.items()
        for position, posting in enumerate(postings)
    ]
    assert_same_rows(inputs.assemble_postings(spark, odd_dir), expected)


def test_extraction_health(spark, odd_dir, runs):
    fields = {"company": "company", "location": "location", "url": "job_url"}
    fields |= {"description": "description", "salary": "salary_raw"}
    expected = defaultdict(Counter)
    for page in odd_tables.result_pages():
        expected[page["source"], str(page["fetched_at"].date())].update(
            page_count=1, blocked=page["cards"] is None
        )
    for posting in (posting for postings in runs.values() for posting in postings):
        missing_flags = {
            f"no_{name}": posting[field] == "" for name, field in fields.items()
        }
        expected[posting["source"], posting["scraped_at"][:10]].update(
            postings=1, **missing_flags
        )
    actual = collect_dicts(inputs.extraction_health(spark, odd_dir))
    assert {
        (row.pop("source"), str(row.pop("fetch_date"))): Counter(row) for row in actual
    } == expected


def test_scrape_writes_one_file_per_run_and_is_idempotent(
    spark, odd_dir, runs, tmp_path
):
    data = DataFolder(spark, odd_dir)
    output_dir = tmp_path / "raw é 100%"
    for _ in range(2):
        scrape(data.result_pages, data.detail_pages, str(output_dir), TRIAL_RUN.at)
    written_files = {
        path.name: json.loads(path.read_text("utf-8")) for path in output_dir.iterdir()
    }
    assert {name: body["jobs"] for name, body in written_files.items()} == {
        f"{source}_{run_id}.json": postings
        for (source, run_id), postings in runs.items()
    }
    assert all(
        body["total_jobs"] == len(body["jobs"]) for body in written_files.values()
    )
    assert [] in runs.values()
