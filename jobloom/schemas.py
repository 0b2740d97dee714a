"""Table definitions: schemas, primary keys and column length limits."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, column types and primary key."""

    name: str
    types: dict[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ddl(self.types)


def ddl(types: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def texts(*names: str) -> dict[str, str]:
    """Map each column name to the string type."""
    return dict.fromkeys(names, "string")


MONEY_TYPE = "decimal(15,2)"

# Fields that a scraper records for each job posting.
RAW_FIELDS = (
    "source",
    "title",
    "company",
    "location",
    "date_posted",
    "job_url",
    "description",
    "salary_raw",
    "search_query",
    "search_location",
    "scraped_at",
)

# Sort key that restores input order. Deduplication keeps the first occurrence of each job.
INPUT_ORDER = ("file_name", "file_pos")

# Schema of a cleaned posting, in CSV snapshot column order.
CLEANED_TYPES = {
    **texts(*RAW_FIELDS, "title_normalized"),
    "salary_min": "double",
    "salary_max": "double",
    **texts("salary_currency", "salary_period"),
    "skills": "array<string>",
    "skills_count": "int",
    **texts("experience_level", "city", "job_id"),
}

RAW_POSTINGS = TableSpec(
    "raw_postings",
    {"file_name": "string", "file_pos": "bigint", **texts(*RAW_FIELDS)},
    key=INPUT_ORDER,
)
RAW_FILES = TableSpec(
    "raw_files",
    {**texts("file_name", "body"), "arrived_at": "timestamp"},
    key=("file_name",),
)
SNAPSHOT_FILES = TableSpec(
    "snapshot_files", texts("file_name", "body"), key=("file_name",)
)
RESULT_PAGES = TableSpec(
    "result_pages",
    {
        "page_id": "bigint",
        **texts("source", "run_id"),
        "page_no": "int",
        **texts("url", "html", "search_query", "search_location"),
        "fetched_at": "timestamp",
    },
    key=("page_id",),
)
DETAIL_PAGES = TableSpec(
    "detail_pages",
    {"fetch_id": "bigint", **texts("source", "url", "html"), "fetched_at": "timestamp"},
    key=("fetch_id",),
)
MATCH_RULES = TableSpec(
    "match_rules",
    {"rule_id": "bigint", **texts("rule_set", "label", "regex")},
    key=("rule_id",),
)

JOBS = TableSpec(
    "jobs",
    {
        **texts(
            "job_id",
            "source",
            "title",
            "title_normalized",
            "company",
            "location",
            "city",
        ),
        "date_posted": "date",
        **texts("job_url", "salary_raw"),
        "salary_min": MONEY_TYPE,
        "salary_max": MONEY_TYPE,
        **texts("salary_currency", "salary_period", "experience_level", "description"),
        **texts("search_query", "search_location"),
        "scraped_at": "timestamp",
        "created_at": "timestamp",
    },
    key=("job_id",),
    required=("source", "title"),
)
JOB_SKILLS = TableSpec(
    "job_skills", texts("job_id", "skill_name"), key=("job_id", "skill_name")
)
SKILLS = TableSpec(
    "skills",
    {**texts("skill_name", "category"), "created_at": "timestamp"},
    key=("skill_name",),
)
SCRAPE_RUNS = TableSpec(
    "scrape_runs",
    {
        **texts("run_id", "source", "query", "location"),
        "total_scraped": "bigint",
        "inserted": "bigint",
        "skipped": "bigint",
        "ran_at": "timestamp",
    },
    key=("run_id",),
)
WAREHOUSE_TABLES = (JOBS, JOB_SKILLS, SKILLS, SCRAPE_RUNS)

# Maximum warehouse column lengths in code points. Each limit applies to that column name in every table.
LENGTH_LIMITS = {
    "job_id": 20,
    "source": 20,
    "title": 300,
    "title_normalized": 300,
    "company": 200,
    "location": 200,
    "city": 100,
    "salary_raw": 200,
    "salary_currency": 10,
    "salary_period": 20,
    "experience_level": 50,
    "search_query": 200,
    "search_location": 200,
    "skill_name": 100,
    "category": 50,
    "run_id": 30,
    "query": 200,
}

# Stored descriptions are truncated to this many code points. Cleaning always uses the full text.
STORED_DESCRIPTION_LENGTH = 10_000
