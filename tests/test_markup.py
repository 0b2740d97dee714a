"""Tests for field extraction from individual pages. All HTML, including the malformed cases, is synthetic."""

import time

import pytest

from jobloom.functions.boards import read_cards, read_details

PAGE_URL = "https://board.example/jobs/search?q=x"
RESULTS_LIST_TAG = '<ul class="jobs-search__results-list">'
TITLE_TAG = '<h3 class="base-search-card__title">'


@pytest.mark.parametrize(
    "inside, visible",
    [
        ("<p>one</p><p> two\n\t three </p>", "one\ntwo three"),
        ("a<BR>b<br/>c</br>d", "a\nb\nc\nd"),
        ("<b>bo</b>ld<!-- hidden <p> --> text", "bold text"),
        ("R&amp;D&nbsp;&#8377;5 &lt;p&gt; & more <8", "R&D ₹5 <p> & more <8"),
        ("a<script>'<div>'</script><style>p{}</style>b", "ab"),
        ("<ul><li>one<li>two<ul><li>deep</ul></ul>after", "one\ntwo\ndeep\nafter"),
        ("<p>open<div>block</div>tail", "open\nblock\ntail"),
        ("stray</p>end</span>!", "stray\nend!"),
        ("<span><div>in</span> block</div>", "in block"),
        ("<i title='a>b' lang=x>in</i><!-->out&am<!-- -->p;", "inout&amp;"),
        ("a<section>b</section>c", "abc"),
        ("<p>\u2003</p>", ""),
        ("<b>" * 5000 + "deep", "deep"),
        ("<table><tr><td>one</div> cell</td></tr></table> after", "one cell after"),
        (
            "<svg><title/></svg>after <svg><title id='a' /></svg>icons<svg><title>hint</title></svg>",
            "after icons",
        ),
        (
            "a<textarea></div></textarea>b<template><template></template></div>x</template>c",
            "abc",
        ),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_visible_text(inside, visible):
    page = (
        f'<body><DIV id="jobDescriptionText">{inside}</div><aside>Also viewed</aside>'
    )
    assert read_details("indeed", page) == {"description": visible, "salary_raw": ""}


@pytest.mark.parametrize(
    "cut",
    ["", "</p", '<a href="x>y', "<!-- hid", "<script>" + "</scrip " * 50_000],
    ids=len,
)
def test_truncated_page_returns_partial_text(cut):
    assert (
        read_details("indeed", f'<div id="jobDescriptionText"><p>one<p>tw{cut}')[
            "description"
        ]
        == "one\ntw"
    )


@pytest.mark.parametrize(
    "page",
    [
        "<table><tr><td>{}mine<td>other cell",
        "<table><thead><tr><th>{}mine<tbody>other rows",
        "<table><tr><td>{}mi<table><tr><td>n<tr><td>e</table><tr><td>other row",
        "<dl><dt>term<dd>{}mine<dt>other term",
        "<dl><dd>{}mine<dd>other",
        "<textarea>{0}draft</div></textarea><template>{0}unused</div></template>{0}mine",
    ],
)
def test_element_closes_with_parent_cell_or_item_and_inert_markup_is_ignored(page):
    assert (
        read_details("indeed", page.format('<div id="jobDescriptionText">'))[
            "description"
        ]
        == "mine"
    )


def test_card_field_closes_with_parent_cell():
    page = (
        '<svg><title/></svg><div id="mosaic-provider-jobcards"><div class="job_seen_beacon">'
        '<table><tr><td><span title="t">Dev<td><span class="companyName">Acme<td>Pune</table></div>'
    )
    assert [
        (card["title"], card["company"])
        for card in read_cards("indeed", PAGE_URL, page)
    ] == [("Dev", "Acme")]


@pytest.mark.parametrize("before", ["", "<i><div>"])
def test_unmatched_end_tags_parse_in_linear_time(before):
    start_time = time.process_time()
    page = (
        f'<div id="jobDescriptionText">{before}'
        + "<b>" * 50_000
        + "</i>" * 50_000
        + "end"
    )
    assert read_details("indeed", page)["description"] == "end"
    # Scanning the stack of open tags for each unmatched end tag would take minutes.
    assert time.process_time() - start_time < 10


def test_salary_extraction_requires_description_element():
    salary_html = '<div class="x salary-main-rail__salary-info">5 LPA</div><span class="compensation__salary">6</span>'
    empty_details = {"description": "", "salary_raw": ""}
    for source, page in (
        ("linkedin", salary_html),
        ("linkedin", None),
        ("other", salary_html),
    ):
        assert read_details(source, page) == empty_details
    assert (
        read_details(
            "linkedin", salary_html + '<div class="show-more-less-html__markup">'
        )["salary_raw"]
        == "5 LPA"
    )


def test_distinguishes_blocked_page_from_empty_results():
    lookalike_html = f'<ul class="jobs-search__results-list-v2"><li>{TITLE_TAG}x</ul><div class="job_seen_beacon"></div>'
    for page in (
        None,
        lookalike_html,
        f"<script>'{RESULTS_LIST_TAG}'</script><!-- <p id=mosaic-provider-jobcards> -->",
    ):
        assert read_cards("linkedin", PAGE_URL, page) is None
        assert read_cards("indeed", PAGE_URL, page) is None
    assert read_cards("linkedin", PAGE_URL, RESULTS_LIST_TAG) == []
    assert read_cards("indeed", PAGE_URL, "<p id=mosaic-provider-jobcards>") == []


def test_linkedin_cards_are_direct_list_children_even_when_unclosed():
    page = (
        f'{RESULTS_LIST_TAG}<li><div>{TITLE_TAG}One<h4 class="base-search-card__subtitle">Firm</h4><ul><li>perk</li></ul>'
        '<a class="base-card__full-link" href="../view/1?a=1&amp;b=2&copy=3"></a>'
        '<time class="job-search-card__listdate--new" datetime="x"></time>'
        f'<li>{TITLE_TAG}Two</h3><a class="base-card__full-link"></a><time class="job-search-card__listdate" datetime="d">'
    )
    cards = read_cards("linkedin", PAGE_URL, page)
    assert [
        (card["title"], card["company"], card["date_posted"], card["job_url"])
        for card in cards
    ] == [
        ("One", "Firm", "", "https://board.example/view/1?a=1&b=2&copy=3"),
        ("Two", "", "d", ""),
    ]


def test_indeed_cards_extract_fallback_title_url_and_salary():
    page = (
        '<div class="job_seen_beacon"><span title="icon"></span>'
        '<h2 class="jobTitle"><a id="job_1job_2"><span>Fallback</span></a></h2>'
        '<div class="metadata">Full-time</div><div class="salary-snippet metadata">5 LPA</div></div>'
        '<div id="mosaic-provider-jobcards"></div>'
        '<div class="job_seen_beacon"><h2 class="jobTitle"><a><span title>No id</span></a></h2></div>'
        '<div class="job_seen_beacon"><span title="t">No link</span></div>'
    )
    assert [
        (card["title"], card["job_url"], card["salary_raw"])
        for card in read_cards("indeed", PAGE_URL, page)
    ] == [
        ("Fallback", "https://board.example/viewjob?jk=12", "5 LPA"),
        ("No id", "https://board.example/viewjob?jk=", ""),
        ("No link", "", ""),
    ]
