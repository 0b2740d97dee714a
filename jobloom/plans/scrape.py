"""The scrape stage: extract raw postings from stored pages and write one JSON file per run."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lower

from jobloom.operators import extraction
from jobloom.schemas import RAW_FIELDS
from jobloom.scratch import stage, staged
from jobloom.sources.envelopes import render_envelopes
from jobloom.sources.files import write_file_chunks

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Search:
    """Selects the stored pages to scrape. All fields are optional; query and location are case-insensitive."""

    source: str | None = None
    query: str | None = None
    location: str | None = None
    max_pages: int | None = None

    def of(
        self, result_pages: DataFrame, detail_pages: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        if self.source is not None:
            matches_source = col("source") == self.source
            result_pages = result_pages.filter(matches_source)
            detail_pages = detail_pages.filter(matches_source)
        for column, filter_value in (
            ("search_query", self.query),
            ("search_location", self.location),
        ):
            if filter_value is not None:
                result_pages = result_pages.filter(
                    lower(column) == filter_value.lower()
                )
        if self.max_pages is not None:
            result_pages = result_pages.filter(col("page_no") <= self.max_pages)
        return result_pages, detail_pages


ALL_SEARCHES = Search()


def scrape(
    result_pages: DataFrame,
    detail_pages: DataFrame,
    raw_folder: str,
    saved_at: datetime,
) -> DataFrame:
    """Write each run's JSON envelope to `raw_folder`, overwriting any existing one.

    Returns the postings for the ETL stage; their input order is source, run id and position in the run.
    """
    with staged(extraction.parse_result_pages(result_pages), "pages") as pages:
        details = extraction.parse_detail_pages(
            extraction.filter_linked_detail_pages(detail_pages, pages)
        )
        postings = stage(extraction.assemble_postings(pages, details), "postings")
        file_count = write_file_chunks(
            render_envelopes(extraction.get_run_searches(pages), postings, saved_at),
            raw_folder,
        )
    log.info("wrote %d raw files to %s", file_count, raw_folder)
    return postings.select(
        concat_ws(" ", *extraction.RUN_KEY).alias("file_name"),
        col("run_pos").alias("file_pos"),
        *RAW_FIELDS,
    )
