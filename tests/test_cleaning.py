import hashlib
import random
import re

import pytest
from pyspark.sql.functions import concat, lit

from jobloom.functions import dates, text
from jobloom.functions.salary import format_rupees
from jobloom.ids import DEFAULT_ID_FORMAT, JobIdFormat
from jobloom.operators import cleaning
from jobloom.operators.deltas import conform_jobs
from jobloom.rules import DEFAULT_RULES, Rule, RuleBook
from jobloom.schemas import JOBS, RAW_POSTINGS
from jobloom.sources.records import postings_from_records
from jobloom.sources.tables import DataFolder
from tests import odd_tables
from tests.helpers import assert_same_rows, make_df, collect_dicts, utc, values


def build_postings_with_column(spark, column_name, column_values, **extra_columns):
    return make_df(
        spark,
        RAW_POSTINGS,
        [{column_name: value, **extra_columns} for value in column_values],
    )


def test_clean_postings_end_to_end(spark):
    # Synthetic sample postings from FIXTURES.md §1.
    analyst = {
        "source": "linkedin",
        "title": "  data analyst  ",
        "company": "Northwind",
        "location": "Bangalore, Karnataka, India",
        "description": "Python, SQL, pandas and Power BI; Excel, PostgreSQL or Tableau. 2-4 years.",
        "salary_raw": "8 - 14 LPA",
    }
    engineer = {
        "source": "indeed",
        "title": "Machine Learning Engineer",
        "location": "Hyderabad, Telangana",
        "description": "Senior ML role: TensorFlow, PyTorch, Docker on AWS.",
        "salary_raw": "₹25,00,000 - ₹40,00,000",
    }
    raw_df = postings_from_records(
        spark, [analyst, engineer, {"title": ""}, analyst | {"salary_raw": "99 LPA"}]
    )

    first, second = collect_dicts(cleaning.clean_postings(raw_df).orderBy("file_pos"))

    assert (
        first["job_id"]
        == hashlib.md5(
            b"linkedinData AnalystNorthwindBangalore, Karnataka, India"
        ).hexdigest()[:12]
    )
    assert (first["title"], first["title_normalized"], first["city"]) == (
        "Data Analyst",
        "data analyst",
        "Bengaluru",
    )
    assert (first["salary_min"], first["salary_max"], first["salary_currency"]) == (
        800_000,
        1_400_000,
        "INR",
    )
    assert first["skills"] == [
        "Excel",
        "PostgreSQL",
        "Power BI",
        "Python",
        "SQL",
        "Tableau",
        "pandas",
    ]
    assert (first["skills_count"], first["experience_level"]) == (7, "Junior (1–3 yrs)")
    assert second["skills"] == [
        "AWS",
        "Docker",
        "Machine Learning",
        "PyTorch",
        "TensorFlow",
    ]
    assert (second["salary_min"], second["company"], second["experience_level"]) == (
        2_500_000,
        "",
        "Senior (6+ yrs)",
    )


def test_parses_salary_strings(spark):
    expected = {
        "8 - 14 LPA": (800_000, 1_400_000, "INR", "annual"),
        "12 LPA": (1_200_000, 1_200_000, "INR", "annual"),
        "4.5 TO 6lpa": (450_000, 600_000, "INR", "annual"),
        "6 LPA paid monthly": (600_000, 600_000, "INR", "annual"),
        "8 LPA - 12 LPA": (800_000, 800_000, "INR", "annual"),
        "1.2.5 - 7 LPA": (None, 700_000, "INR", "annual"),
        "As per exp. LPA, 5000 monthly": (None, None, "INR", "annual"),
        "$80,000 – $120,000": (80_000, 120_000, "USD", "annual"),
        "$80k - $120k": (80, 80, "USD", "annual"),
        "₹60,000 per month": (720_000, 720_000, "INR", "monthly"),
        "₹30,000 a month": (30_000, 30_000, "INR", "annual"),
        "USD 10/month": (10, 10, "USD", "annual"),
        "£20 - £25.50 per\u00a0hour": (41_600, 53_040, "GBP", "hourly"),
        "€50,000 - €60,000": (50_000, 50_000, "", "annual"),
        "700 to 500": (700, 500, "", "annual"),
        "500 TO 700": (500, 500, "", "annual"),
        "v1.2.5-7": (2.5, 7, "", "annual"),
        "१२ LPA": (None, None, "INR", "annual"),
        "Fixed pay, ₹5,000": (None, None, "INR", "annual"),
        "Competitive salary": (None, None, "", "annual"),
        " ": (None, None, "", "annual"),
        "": (None, None, "", ""),
        None: (None, None, "", ""),
    }
    parsed_df = cleaning.with_salary(
        build_postings_with_column(spark, "salary_raw", expected)
    )
    actual = values(
        parsed_df, "salary_min", "salary_max", "salary_currency", "salary_period"
    )
    assert dict(zip(expected, actual)) == expected


def test_title_case_matches_python_str_title(spark):
    rng = random.Random(0)
    titles = [
        "".join(rng.choices("aBzÉéßǆΩя3 /-'._\tड🚀", k=rng.randrange(9)))
        for _ in range(500)
    ]
    title_cased_df = build_postings_with_column(spark, "title", titles).select(
        text.title_case("title").alias("title")
    )
    assert values(title_cased_df, "title") == [title.title() for title in titles]


def test_skill_matching_uses_unicode_word_boundaries(spark):
    expected = {
        "R&D with Node.js": ["JavaScript", "R"],
        "Spark\u00a0ML": ["Machine Learning", "Spark ML"],
        "Spark, GitHub, REST APIs, sql_helpers, a résumé": [],
        "xgboost DBT dbt": ["XGBoost", "dbt"],
        "scikit\nlearn": [],
        "scikit\rlearn": ["scikit-learn"],
        "filler " * 5000 + "Kafka": ["Kafka"],
        "": [],
        None: [],
    }
    skills_df = cleaning.with_skills(
        build_postings_with_column(spark, "description", expected, title="Python Dev")
    )
    assert values(skills_df, "skills") == list(expected.values())


def test_rule_rewriting_preserves_regex_semantics(spark):
    patterns = [
        r"\bab\b",
        r"\bab?\b",
        r"\bab+c",
        r"\bab{2}",
        r"\b(a|b)c\b",
        r"a\|b",
        r"[|a]c|\bb\b",
        r"\ba\b|",
        r"^b",
    ]
    patterns += [r"\ba\s*b|c$", r"a'b", r"\$\{a\}", r"\\|\bc\b", r"[^a]b\b", r"\bé\b"]
    patterns += [r"(?i)\bA\b|C", r"[\]|]a", r"\ba."]
    patterns += [
        r"\ba\s+b",
        r"\bab\s+?c",
        r"\bc\+\+",
        r"\bc\+?a",
        r"\bb\+*c",
        r"\ba\b.c",
    ]
    rules = RuleBook(
        *[tuple(Rule(f"it's ${{{i:02d}}}", regex) for i, regex in enumerate(patterns))]
        * 3
    )
    rng = random.Random(0)
    fragments = ["a", "b", "c", "ab", " ", "é", "|", "'", "\\", "]", "${a}", "+"]
    samples = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(600)]

    skills_df = cleaning.with_skills(
        build_postings_with_column(spark, "description", samples), rules
    )
    city_df = cleaning.with_city(
        build_postings_with_column(spark, "location", samples), rules
    )

    expected = [
        [rule.label for rule in rules.skills if re.search(rule.regex, sample)]
        for sample in samples
    ]
    assert values(skills_df, "skills") == expected
    assert values(city_df, "city") == [labels[0] for labels in expected]


@pytest.mark.parametrize("seed", range(3))
def test_random_patterns_match_python_regex_results(spark, seed):
    rng = random.Random(seed)
    atoms = [
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "é",
        " ",
        ".",
        "[ab]",
        "[^c]",
        r"\s",
        r"\w",
        r"\+",
        r"\x61",
        "(a|c)",
    ]

    def generate_branch():
        fragments = [
            rng.choice(atoms) + rng.choice([""] * 8 + ["?", "*", "+", "{2}", "{0,1}"])
            for _ in range(3)
        ]
        return (
            rng.choice([r"\b", ""])
            + "".join(fragments[: rng.randrange(1, 4)])
            + rng.choice([r"\b", ""])
        )

    rules = tuple(
        Rule(f"{i % 50:02d}", "|".join(generate_branch() for _ in range(1 + i % 2)))
        for i in range(60)
    )
    samples = [
        "".join(rng.choices("aaabbbcé+  \n", k=rng.randrange(1, 9))) for _ in range(400)
    ]

    skills_df = cleaning.with_skills(
        build_postings_with_column(spark, "description", samples),
        RuleBook(skills=rules),
    )

    expected = [
        sorted({label for label, regex in rules if re.search(regex, sample)})
        for sample in samples
    ]
    assert values(skills_df, "skills") == expected


def test_first_matching_rule_determines_level_and_city(spark):
    levels = {
        "Senior dev mentoring juniors": "Junior (1–3 yrs)",
        "Manager at a leading firm": "Senior (6+ yrs)",
        "10+ years": "Not specified",
    }
    cities = {
        "Remote - Bombay": "Mumbai",
        "St Pancras, London": "Delhi NCR",
        "Kochi , Kerala": "Kochi",
        "": "",
    }
    actual_levels = values(
        cleaning.with_experience_level(
            build_postings_with_column(spark, "title", levels)
        ),
        "experience_level",
    )
    assert actual_levels == list(levels.values())
    assert values(
        cleaning.with_city(build_postings_with_column(spark, "location", cities)),
        "city",
    ) == list(cities.values())


def test_default_rules_match_sample_rule_table(spark, sample_dir):
    assert DataFolder(spark, sample_dir).rules == DEFAULT_RULES


@pytest.mark.parametrize(
    "ids, distinct", [(DEFAULT_ID_FORMAT, 2), (JobIdFormat(20, "|"), 3)]
)
def test_job_id_uniqueness_depends_on_id_format(spark, ids, distinct):
    base = {"title": "dev", "company": "ab", "location": "c"}
    postings = [
        base,
        base | {"title": " DEV "},
        base | {"company": "AB"},
        base | {"company": "a", "location": "bc"},
    ]
    job_ids = values(
        cleaning.identify(make_df(spark, RAW_POSTINGS, postings), ids), "job_id"
    )
    assert (
        job_ids[0] == job_ids[1]
        and len(set(job_ids)) == distinct
        and len(job_ids[0]) == ids.digits
    )


def test_missing_columns_get_defaults(spark):
    cleaned_df = cleaning.clean_postings(
        postings_from_records(spark, [{"title": "Python Dev", "unknown": "x"}])
    )
    (job,) = collect_dicts(conform_jobs(cleaned_df, "skills"))
    assert (job["skills"], job["source"], job["salary_period"], job["salary_min"]) == (
        ["Python"],
        "",
        "",
        None,
    )
    assert job["scraped_at"] > utc("2025-01-01T00:00:00")


def test_cleaning_is_unaffected_by_partitioning_and_later_duplicates(spark):
    raw_df = make_df(spark, RAW_POSTINGS, odd_tables.raw_postings(100))
    duplicates_df = raw_df.withColumns(
        {"file_name": concat(lit("zz"), "file_name"), "description": lit("Scala")}
    )
    assert_same_rows(
        cleaning.clean_postings(duplicates_df.union(raw_df).repartition(5)),
        cleaning.clean_postings(raw_df),
    )


def test_timestamps_are_parsed_and_formatted_as_utc(spark):
    # The first timestamp falls in the spring DST gap of the test session's time zone.
    valid = [
        "2025-03-09T02:30:00.000000",
        "1969-12-31T23:59:59.999999",
        "2024-02-29T00:00:00.500000",
    ]
    invalid = [
        *odd_tables.INVALID_TIMESTAMPS,
        "2025-07-01T10:00:00\n",
        "2025-07-01T10:00:00.1234567",
        "0000-01-01T00:00:00",
    ]
    timestamp_col = dates.parse_timestamp("scraped_at")
    parsed_df = build_postings_with_column(
        spark, "scraped_at", valid + invalid
    ).withColumns(
        {
            "instant": timestamp_col,
            "text": dates.format_timestamp(timestamp_col),
            "day": dates.utc_date(timestamp_col),
        }
    )
    expected = [(utc(value), value, utc(value).date()) for value in valid] + [
        (None, None, None)
    ] * len(invalid)
    assert values(parsed_df, "instant", "text", "day") == expected


def test_formats_rupee_amounts(spark):
    expected = {
        250000: "₹2L",
        250000.01: "₹3L",
        350000: "₹4L",
        99999.9: "₹99,999",
        -1234.56: "₹-1,234",
        1e9: "₹10000L",
    }
    jobs_df = make_df(spark, JOBS, [{"salary_min": amount} for amount in expected])
    assert values(
        jobs_df.select(format_rupees(jobs_df.salary_min).alias("label")), "label"
    ) == list(expected.values())
