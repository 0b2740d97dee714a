"""HTML parsers that extract posting fields from each job board. Register new boards in `BOARD_PARSERS`."""

from __future__ import annotations

from collections.abc import Iterable
from operator import attrgetter
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from jobloom.functions.markup import Element, parse_html
from jobloom.schemas import ddl, texts
from jobloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

CARD_FIELDS = ("title", "company", "location", "date_posted", "job_url", "salary_raw")
DETAIL_FIELDS = ("description", "salary_raw")

Fields = dict[str, str]


def _sort_by_document_order(elements: Iterable[Element]) -> list[Element]:
    return sorted(elements, key=attrgetter("number"))


def _first_text(elements: list[Element]) -> str:
    return elements[0].text() if elements else ""


def _first_attribute(elements: list[Element], name: str) -> str | None:
    return elements[0].attribute(name) if elements else None


def _resolve_url(href: str, page_url: str) -> str:
    try:
        return urljoin(page_url, href.strip())
    except ValueError:
        return href


class LinkedInParser:
    """Parser for LinkedIn pages. Job cards are items of the results list; the salary is on the detail page."""

    def cards(self, page: Element) -> list[Element] | None:
        result_lists = page.find("ul", "jobs-search__results-list")
        return (
            _sort_by_document_order(
                li for ul in result_lists for li in ul.children("li")
            )
            if result_lists
            else None
        )

    def card_fields(self, card: Element, page_url: str) -> Fields:
        href = _first_attribute(card.find("a", "base-card__full-link"), "href")
        return {
            "title": _first_text(card.find("h3", "base-search-card__title")),
            "company": _first_text(card.find("h4", "base-search-card__subtitle")),
            "location": _first_text(card.find("span", "job-search-card__location")),
            "date_posted": _first_attribute(
                card.find("time", "job-search-card__listdate"), "datetime"
            )
            or "",
            "job_url": "" if href is None else _resolve_url(href, page_url),
        }

    def detail_fields(self, page: Element) -> Fields:
        description = page.find("div", "show-more-less-html__markup")
        # A page without a description is a login wall; any salary it shows does not belong to this job.
        if not description:
            return {}
        salary = page.find("span", "compensation__salary") + page.find(
            "div", "salary-main-rail__salary-info"
        )
        return {
            "description": _first_text(description),
            "salary_raw": _first_text(_sort_by_document_order(salary)),
        }


class IndeedParser:
    """Parser for Indeed pages. Job cards include the salary; the detail URL uses the job key in an anchor's id."""

    def cards(self, page: Element) -> list[Element] | None:
        return (
            page.find("div", "job_seen_beacon")
            if page.find_id("mosaic-provider-jobcards")
            else None
        )

    def card_fields(self, card: Element, page_url: str) -> Fields:
        headings = card.find("h2", "jobTitle")
        title_spans = [
            span for span in card.find("span") if span.attribute("title") is not None
        ]
        salary = card.find("div", "salary-snippet-container") + card.find(
            "div", "salary-snippet", "metadata"
        )
        anchors = [anchor for heading in headings for anchor in heading.find("a")]
        job_key = (_first_attribute(anchors, "id") or "").replace("job_", "")
        return {
            "title": _first_text(title_spans)
            or _first_text([span for h2 in headings for span in h2.find("span")]),
            "company": _first_text(card.find("span", "companyName")),
            "location": _first_text(card.find("div", "companyLocation")),
            "date_posted": _first_text(card.find("span", "date")),
            "job_url": (
                _resolve_url("/viewjob?jk=", page_url) + job_key if anchors else ""
            ),
            "salary_raw": _first_text(_sort_by_document_order(salary)),
        }

    def detail_fields(self, page: Element) -> Fields:
        return {"description": _first_text(page.find_id("jobDescriptionText"))}


BOARD_PARSERS = {"linkedin": LinkedInParser(), "indeed": IndeedParser()}


def read_cards(source: str, url: str, html: str | None) -> list[Fields] | None:
    """Parse a search page's job cards in document order, or return None if it has no result list (e.g. blocked)."""
    parser = BOARD_PARSERS.get(source)
    cards = parser.cards(parse_html(html)) if parser else None
    return None if cards is None else [parser.card_fields(card, url) for card in cards]


def read_details(source: str, html: str | None) -> Fields:
    """Parse the description and salary text from a detail page. Missing fields default to ''."""
    fields = (
        BOARD_PARSERS[source].detail_fields(parse_html(html))
        if source in BOARD_PARSERS
        else {}
    )
    return {name: fields.get(name, "") for name in DETAIL_FIELDS}


def _string_struct_type(field_names: Iterable[str]) -> pa.DataType:
    return pa.struct([(name, pa.string()) for name in field_names])


def parse_page_cards(source: str, url: str, html: str) -> Column:
    """Apply `read_cards` to the named columns. `salary_raw` is null for boards whose cards have no salary."""

    def extract(sources: pa.Array, urls: pa.Array, pages: pa.Array) -> pa.Array:
        rows = map(
            read_cards,
            sources.to_pylist(),
            urls.to_pylist(),
            (page.as_py() for page in pages),
        )
        return pa.array(list(rows), pa.list_(_string_struct_type(CARD_FIELDS)))

    return _nondeterministic_arrow_udf(
        extract, f"array<struct<{ddl(texts(*CARD_FIELDS))}>>"
    )(source, url, html)


def parse_page_detail(source: str, html: str) -> Column:
    """Apply `read_details` to the named columns."""

    def extract(sources: pa.Array, pages: pa.Array) -> pa.Array:
        rows = map(read_details, sources.to_pylist(), (page.as_py() for page in pages))
        return pa.array(list(rows), _string_struct_type(DETAIL_FIELDS))

    return _nondeterministic_arrow_udf(extract, ddl(texts(*DETAIL_FIELDS)))(
        source, html
    )


def _nondeterministic_arrow_udf(func, return_type: str):
    """Create a nondeterministic Arrow UDF, so the optimizer cannot copy it into filters and parse pages twice."""
    return arrow_udf(func, return_type).asNondeterministic()
