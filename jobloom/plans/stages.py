"""Entry point for running the three pipeline stages, individually or in sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from jobloom.plans.analyze import analyze
from jobloom.plans.etl import Etl
from jobloom.plans.scrape import ALL_SEARCHES, Search, scrape
from jobloom.schemas import JOB_SKILLS, JOBS
from jobloom.sources import folders
from jobloom.sources.files import read_files
from jobloom.sources.tables import DataFolder
from jobloom.warehouse.loading import Run

STAGES = ("scrape", "etl", "analyze")


def run_stages(
    stage: str,
    etl: Etl,
    run: Run,
    pages: DataFolder | None = None,
    search_filter: Search = ALL_SEARCHES,
    raw_file: str | None = None,
) -> dict[str, DataFrame]:
    """Run 'scrape', 'etl', 'analyze' or 'all' and return a summary table for each stage that ran.

    The scrape stage reads the stored `pages` that match `search_filter`. The ETL stage loads the scrape
    output or, when run on its own, `raw_file` (by default, every file in the workspace's raw folder).
    """
    if stage not in (*STAGES, "all"):
        raise ValueError(
            f"unknown stage {stage!r}; choose one of {', '.join(STAGES)} or all"
        )
    warehouse = etl.warehouse
    workspace = etl.workspace
    summaries = {}
    if stage in ("scrape", "all"):
        if pages is None:
            raise ValueError(
                "the scrape stage needs the folder that holds result_pages and detail_pages"
            )
        postings = scrape(
            *search_filter.of(pages.result_pages, pages.detail_pages),
            workspace.raw,
            run.at,
        )
        summaries["scrape"] = postings.groupBy("source", "search_query").agg(
            count("*").alias("postings")
        )
    if stage == "all":
        summaries["etl"] = etl.load_records(postings, run)
    if stage == "etl":
        folders.make_folder(warehouse.spark, workspace.raw)
        summaries["etl"] = etl.load_files(
            read_files(warehouse.spark, raw_file or workspace.raw), run
        )
    if stage in ("analyze", "all"):
        summaries["analyze"] = analyze(
            warehouse.read(JOBS), warehouse.read(JOB_SKILLS), workspace
        )
    return summaries
