"""Test each report on a small inline dataset against manually computed expected values."""

from datetime import date

import pytest
from pytest import approx

from jobloom.analytics import (
    dashboard,
    entities,
    market,
    quality,
    salaries,
    search,
    skills,
)
from jobloom.learning.forecast import forecast_weekly_postings
from jobloom.operators.cleaning import clean_postings, cleaning_funnel
from jobloom.operators.deltas import find_repost_changes
from jobloom.schemas import JOB_SKILLS, JOBS, RAW_POSTINGS, SCRAPE_RUNS
from tests.helpers import make_df, utc, values

ENTRY_LEVEL = "Entry Level"


@pytest.fixture
def table(spark):
    """Return a DataFrame factory that assigns sequential `job_id` and `file_pos` values and parses timestamp strings."""

    def build_df(columns: str, *rows: tuple, schema=JOBS):
        records = [
            {"job_id": str(n), "file_pos": n} | dict(zip(columns.split(), row))
            for n, row in enumerate(rows)
        ]
        timestamp_cols = [
            name for name in columns.split() if schema.types[name] == "timestamp"
        ]
        return make_df(
            spark,
            schema,
            [
                row | {name: utc(row[name]) for name in timestamp_cols if row.get(name)}
                for row in records
            ],
        )

    return build_df


@pytest.fixture
def links(spark):
    """Return a `job_skills` factory. Argument n lists the skills of job n, one character per skill."""
    return lambda *skills_per_job: make_df(
        spark,
        JOB_SKILLS,
        [
            {"job_id": str(n), "skill_name": skill}
            for n, skill_names in enumerate(skills_per_job)
            for skill in skill_names
        ],
    )


def collect_sorted_rows(df) -> list[tuple]:
    return values(df.orderBy(*df.columns), *df.columns)


def test_skill_demand_rounds_half_up_and_breaks_ties_by_code_point(table, links):
    jobs = table("title", *[()] * 32)
    job_skills = links("aBZ", "Z", *[""] * 30, "Z")
    assert collect_sorted_rows(skills.skill_demand(jobs, job_skills)) == [
        ("B", 1, 3.13),
        ("Z", 3, 9.38),
        ("a", 1, 3.13),
    ]
    assert collect_sorted_rows(skills.top_skills(jobs, job_skills, 2)) == [
        ("B", 1, 3.13),
        ("Z", 3, 9.38),
    ]
    assert collect_sorted_rows(skills.top_skills(table("title"), job_skills, 1)) == [
        ("Z", 3, None)
    ]


def test_skills_by_role_and_ranking_tiers(table, links):
    jobs = table(
        "title_normalized",
        ("sr DATA analyst",),
        ("data  analyst",),
        (None,),
        ("data analyst",),
    )
    job_skills = links("ABCDEF", "X", "X", "F", "X")
    assert collect_sorted_rows(
        skills.skills_by_role(jobs, job_skills, "data analyst", 2)
    ) == [("A", 1), ("F", 2)]
    assert collect_sorted_rows(
        skills.skills_by_role(jobs, job_skills, "d_ta _an%t")
    ) == [("X", 1)]
    ranked_df = skills.ranked_skills(jobs, job_skills, "data analyst").select(
        "rank", "skill_name", "pct_of_jobs", "tier"
    )
    assert collect_sorted_rows(ranked_df) == [
        (1, "F", None, 1),
        *((n + 2, "ABCD"[n], None, 1) for n in range(4)),
        (6, "E", None, 2),
    ]


def test_top_skill_cooccurrence_pairs_and_matrix(links):
    job_skills = links("AB", "AB", "ACD", "E")
    assert collect_sorted_rows(skills.skill_pairs(job_skills, 3)) == [
        ("A", "B", 2),
        ("A", "C", 1),
    ]
    assert collect_sorted_rows(skills.skill_matrix(job_skills, 3)) == [
        *[("A", "A", 0, False), ("A", "B", 2, False), ("A", "C", 1, False)],
        *[("B", "A", 2, True), ("B", "B", 0, False), ("B", "C", 0, False)],
        *[("C", "A", 1, True), ("C", "B", 0, True), ("C", "C", 0, False)],
    ]


def test_job_is_counted_for_every_matching_role(table, links):
    titles = [
        ("data analyst / data engineer", None),
        ("data analyst", None),
        ("data analyst", None),
        ("data engineer", ""),
    ]
    jobs = table("title_normalized experience_level", *titles)
    job_skills = links("BC", "AC", "", "D")
    assert collect_sorted_rows(skills.role_top_skills(jobs, job_skills)) == [
        *[
            ("Data Analyst", 1, "C", 2),
            ("Data Analyst", 2, "A", 1),
            ("Data Analyst", 3, "B", 1),
        ],
        *[
            ("Data Engineer", 1, "B", 1),
            ("Data Engineer", 2, "C", 1),
            ("Data Engineer", 3, "D", 1),
        ],
    ]
    assert collect_sorted_rows(skills.role_skill_pivot(jobs, job_skills)) == [
        ("B", 0, 1, 1, 0, 0),
        ("C", 0, 2, 1, 0, 0),
    ]
    expected_combos = [
        ("data analyst", None, "A", "C", 1, 3),
        ("data engineer", None, "B", "C", 1, 1),
    ]
    assert (
        collect_sorted_rows(skills.top_skill_combo(jobs, job_skills)) == expected_combos
    )


def test_skill_trends_compare_with_previous_calendar_month(table, links):
    jobs = table(
        "scraped_at",
        ("2025-01-31T23:59:59",),
        ("2025-02-01",),
        ("2025-02-02",),
        ("2025-04-01",),
        (None,),
    )
    assert collect_sorted_rows(
        skills.skill_trends(jobs, links("AB", "B", "", "B", "B"))
    ) == [
        (date(2025, 1, 1), "A", 1, 1.0, 1, None, None),
        (date(2025, 1, 1), "B", 1, 1.0, 2, None, None),
        (date(2025, 2, 1), "B", 1, 0.5, 1, 1.0, 2),
        (date(2025, 4, 1), "B", 1, 1.0, 1, None, None),
    ]


def test_salary_stats_bands_and_rows(table):
    jobs = table(
        "title_normalized city salary_min salary_max",
        *[("ml eng", None, 1, 2), ("ml eng", None, 2, 3), ("ml eng", None, None, 99)],
        *[("ml eng", "", 10, None), ("ml eng", "", 10, None), ("ml eng", "", 41, None)],
        *[("b", "", 5, 4), ("a", "", 7, 9), (None, "", 3, 3), (None, "", 3, 3)],
    )
    columns = (
        "role",
        "city",
        "job_count",
        "avg_salary_min",
        "avg_salary_max",
        "median_salary",
    )
    expected = [
        (None, "", 2, 3, 3, 3),
        ("ml eng", None, 2, 2, 3, 2),
        ("ml eng", "", 3, 20, None, 10),
    ]
    assert (
        collect_sorted_rows(salaries.salary_cells(jobs, min_jobs=2).select(*columns))
        == expected
    )
    assert collect_sorted_rows(
        salaries.salary_cells(jobs).filter("job_count = 1").select(*columns)
    ) == [("a", "", 1, 7, 9, 7), ("b", "", 1, 5, 4, 5)]
    assert collect_sorted_rows(
        salaries.role_salary_bands(jobs, limit=2, min_jobs=1)
    ) == [("A", 7, 9, 7, 2), ("Ml Eng", 11, 3, 6, 1)]
    assert sorted(values(salaries.salary_rows(jobs, "ENG"), "salary_min")) == [
        1,
        2,
        10,
        10,
        41,
    ]
    assert salaries.salary_rows(jobs).count() == 9


def test_value_on_iqr_fence_is_not_an_outlier(table):
    rows = [(ENTRY_LEVEL, salary) for salary in (-6, 10, 15, 20, 35)] + [
        ("Management", salary) for salary in (0, 0, 0, 100)
    ]
    jobs = table("experience_level salary_min", *rows, (None, 999), ("", 999))
    assert collect_sorted_rows(salaries.salary_box_stats(jobs)) == [
        (ENTRY_LEVEL, 1, 5, 10, 10, 15, 20, 35),
        ("Management", 5, 4, 0, 0, 0, 25, 25),
    ]
    assert collect_sorted_rows(
        salaries.salary_outliers(jobs).select("salary_min", "side")
    ) == [(-6, "low"), (100, "high")]


def test_top_paying_cities_and_city_summary(table):
    rows = [
        ("b", 1),
        ("b", 2),
        ("B", 1),
        ("B", 2),
        ("B", None),
        ("c", 9),
        ("d", None),
        ("", 9),
        ("", 9),
        (None, 9),
    ]
    jobs = table("city salary_min", *rows)
    assert collect_sorted_rows(
        salaries.top_paying_cities(jobs, limit=1, min_jobs=2)
    ) == [(1, "B", 1.5, 2, 1)]
    assert collect_sorted_rows(market.city_summary(jobs)) == [
        ("B", 3, 2),
        ("b", 2, 2),
        ("c", 1, 9),
        ("d", 1, None),
    ]


def test_salary_labels_round_lakhs_half_even_and_truncate_rupees(table):
    jobs = table(
        "salary_min", (250_000,), (350_000,), (99_999.9,), (-1_234.5,), (None,)
    )
    assert values(salaries.salary_labels(jobs).orderBy("job_id"), "label") == [
        "₹2L",
        "₹4L",
        "₹99,999",
        "₹-1,234",
    ]


def test_salary_premium_requires_min_jobs_with_and_without_skill(table, links):
    jobs = table(
        "salary_min salary_currency",
        *((salary, "INR") for salary in (30, 45, 10, 15, 50, 0)),
        (900, "USD"),
    )
    premium_df = salaries.skill_salary_premium(
        jobs, links("AB", "A", "", "", "", "AB", "AB"), min_jobs=2
    )
    assert collect_sorted_rows(premium_df) == [(None, "A", 2, 3, 37.5, 15, 2.5)]


def test_weeks_start_on_monday_in_utc(table):
    jobs = table(
        "scraped_at search_query",
        ("2025-01-05T23:59:59", ""),
        ("2025-01-06", ""),
        ("2025-01-12", None),
        (None, ""),
    )
    assert collect_sorted_rows(market.weekly_postings(jobs).drop("source")) == [
        *[(None, "", 1), (date(2024, 12, 30), "", 1)],
        *[(date(2025, 1, 6), None, 1), (date(2025, 1, 6), "", 1)],
    ]


def test_company_summary_top_companies_and_top_roles(table):
    rows = [
        ("z", "Pune", 1),
        ("z", "", 2),
        ("z", "Pune", None),
        ("a", None, None),
        ("A", "X", 4),
        ("", "X", 4),
        (None, "X", 4),
    ]
    jobs = table("company city salary_min", *rows)
    assert collect_sorted_rows(market.company_summary(jobs)) == [
        ("A", 1, "X", 4),
        ("a", 1, "", None),
        ("z", 3, "|Pune", 2),
    ]
    assert collect_sorted_rows(market.top_companies(jobs, 2)) == [
        ("A", 1, 4),
        ("z", 3, 2),
    ]
    assert collect_sorted_rows(
        market.top_roles(table("title_normalized", *rows), 2)
    ) == [(1, "z", 3), (2, "A", 1)]


@pytest.fixture
def four_jobs(table):
    return table(
        "source company city experience_level salary_min scraped_at",
        ("indeed", "a", "Pune", ENTRY_LEVEL, 1, "2025-06-21T23:59:59"),
        ("indeed", "A", "Pune", ENTRY_LEVEL, 2, "2025-06-22"),
        ("indeed", "", "", "", None, "2025-06-28T23:59:59"),
        ("linkedin", None, None, None, None, "2025-06-29"),
    )


def test_dashboard_kpis_and_distributions(four_jobs, links):
    assert collect_sorted_rows(dashboard.overview_kpis(four_jobs)) == [
        (4, 3, 2, 2, 2, date(2025, 6, 21), date(2025, 6, 29))
    ]
    assert collect_sorted_rows(
        dashboard.headline_kpis(four_jobs, links("aB"), date(2025, 6, 28))
    ) == [(4, 1.5, 0.5, "B", 2)]
    assert collect_sorted_rows(dashboard.jobs_by_source(four_jobs)) == [
        ("indeed", 3),
        ("linkedin", 1),
    ]
    assert collect_sorted_rows(dashboard.experience_level_distribution(four_jobs)) == [
        (None, 1, 0.25),
        ("", 1, 0.25),
        (ENTRY_LEVEL, 2, 0.5),
    ]


def test_job_level_reports_and_slicer_filters(four_jobs, links):
    job_skills = links("aB", "", "C", "C", "D")
    assert values(
        dashboard.jobs_flat(four_jobs, job_skills).orderBy("job_id"), "skills"
    ) == ["B, a", None, "C", "C"]
    assert collect_sorted_rows(dashboard.salary_vs_skills(four_jobs, job_skills)) == [
        ("0", 1, None, 2),
        ("1", 2, None, 0),
    ]
    selection = dashboard.SlicerSelection(
        date(2025, 6, 22), date(2025, 6, 28), cities=["Pune", ""]
    )
    assert collect_sorted_rows(
        skills.skill_demand(*selection.of(four_jobs, job_skills))
    ) == [("C", 1, 50.0)]


def test_slicer_cube_distinguishes_null_value_from_rolled_up_dimension(four_jobs):
    cube_df = (
        dashboard.slicer_cube(four_jobs)
        .filter("sliced_by IN ('', 'city')")
        .drop("month", "role", "experience_level")
    )
    assert collect_sorted_rows(cube_df) == [
        *[("", None, 4, 2, 1.5, 3), ("city", None, 1, 0, None, 0)],
        *[("city", "", 1, 0, None, 1), ("city", "Pune", 2, 2, 1.5, 2)],
    ]


def test_monthly_growth_zero_fills_missing_months(table):
    jobs = table(
        "scraped_at city",
        *[("2025-01-09", "Pune")] * 2,
        ("2025-02-09", "Pune"),
        ("2025-04-09", "Pune"),
        ("2026-01-01", ""),
    )
    assert [
        row[3:] for row in collect_sorted_rows(market.monthly_role_growth(jobs))
    ] == [(2, None, None), (1, 2, -50), (0, 1, -100), (1, 0, None)]


def test_forecast_excludes_partial_week_and_clamps_at_zero(table):
    jobs = table(
        "scraped_at",
        *[("2025-01-06",)] * 5,
        *[("2025-01-13",)] * 3,
        *[("2025-01-20",)] * 9,
    )
    actual = collect_sorted_rows(
        forecast_weekly_postings(jobs, 2).select("week", "slope", "forecast")
    )
    assert actual == [
        (date(2025, 1, 20), approx(-2), approx(1)),
        (date(2025, 1, 27), approx(-2), 0),
    ]


def test_fuzzy_search_scores_by_trigram_similarity(table):
    # 'data' has 5 trigrams. It shares 3 with 'date' (5), 'datings' (8) and 'datelike' (9).
    jobs = table(
        "title", ("DATA, data",), ("date",), ("datings",), ("datelike",), ("?",)
    )
    actual = collect_sorted_rows(
        search.fuzzy_title_search(jobs, ["data"]).select("title", "similarity")
    )
    assert actual == [
        ("DATA, data", 1),
        ("date", approx(3 / 7)),
        ("datings", approx(0.3)),
    ]


def test_company_name_variants_merge_transitively_except_short_names(table):
    names = [
        "Brightway",
        "brightway Pvt. Ltd",
        "Brightwey",
        "Brightwey",
        "Brightweys",
        "Acme",
        "Acne",
        "株",
        "式",
        "",
        None,
    ]
    assert collect_sorted_rows(
        entities.canonicalize_company_names(table("company", *zip(names)))
    ) == [
        *[("Acme", 1, "Acme", 1), ("Acne", 1, "Acne", 1)],
        *[
            ("Brightway", 1, "Brightwey", 5),
            ("Brightwey", 2, "Brightwey", 5),
            ("Brightweys", 1, "Brightwey", 5),
        ],
        *[
            ("brightway Pvt. Ltd", 1, "Brightwey", 5),
            ("式", 1, "式", 1),
            ("株", 1, "株", 1),
        ],
    ]


@pytest.fixture
def postings(table):
    return table(
        "title search_query salary_raw description",
        *[
            ("Senior Dev", None, "6 LPA", "SQL"),
            ("senior  dev", "", "12.5  lpa", ""),
            (" ", "", None, ""),
        ],
        ("Tester", "", "Negotiable", None),
        schema=RAW_POSTINGS,
    )


def test_cleaning_funnel_and_salary_format_profile(postings):
    assert collect_sorted_rows(cleaning_funnel(postings)) == [
        (None, None, 1, 0, 0, 1, 1, 0, 1, 1),
        (None, "", 3, 1, 1, 1, 0, 1, 0, 0),
    ]
    assert collect_sorted_rows(quality.profile_salary_formats(postings)) == [
        ("# lpa", "INR", "annual", 2, 0, 600_000, 1_250_000, "12.5  lpa"),
        ("negotiable", "", "annual", 1, 1, None, None, "Negotiable"),
    ]


@pytest.mark.parametrize(
    "stored_currency, changed", [("", []), (None, [(None, None, None)])]
)
def test_repost_changes_detect_salary_and_null_vs_empty_differences(
    table, postings, stored_currency, changed
):
    cleaned_df = clean_postings(postings)
    id_by_title = dict(values(cleaned_df, "title", "job_id"))
    stored_rows = [
        (id_by_title["Senior Dev"], 400_000, "INR", ENTRY_LEVEL),
        (id_by_title["Tester"], None, stored_currency, "Not specified"),
    ]
    changes_df = find_repost_changes(
        cleaned_df,
        table("job_id salary_min salary_currency experience_level", *stored_rows),
    )
    assert collect_sorted_rows(
        changes_df.select("old_salary_min", "new_salary_min", "pay_change")
    ) == [*changed, (400_000, 600_000, 0.5)]


def test_weekly_scrape_yield(table):
    rows = [
        ("2025-01-06", "q", 3, 1, 2),
        ("2025-01-12", "q", 1, None, 1),
        (None, "", 0, 0, None),
    ]
    runs = table(
        "ran_at query total_scraped inserted skipped", *rows, schema=SCRAPE_RUNS
    )
    assert collect_sorted_rows(market.weekly_scrape_yield(runs).drop("source")) == [
        (None, "", 1, 1, 0, 0, 0, None),
        (date(2025, 1, 6), "q", 2, 1, 4, 1, 3, 0.25),
    ]
