"""Small test tables of edge-case rows. All postings, pages and corrupted files are synthetic."""

import csv
import hashlib
import html
import io
import json
import random
from datetime import timedelta

from jobloom import schemas
from jobloom.rules import DEFAULT_RULES, LEVELS, UNSPECIFIED_LEVEL
from tests.helpers import append_rows, utc

TITLES = [
    "Data Analyst",
    "  data\tANALYST ",
    "Senior Data Engineer",
    "sr. AI/ML eng-ii",
    "Business Analyst / Data Analyst",
    "Machine Learning Engineer",
    "ANALYSTE\u00a0DE DONNÉES 3d",
    "डेटा विश्लेषक 🚀",
    "Lead " + "very " * 70 + "long",
    "",
    "\u2003\n",
    None,
]
COMPANIES = ["Northwind", "NORTHWIND", "Northwind Pvt Ltd", "Nortwind"]
COMPANIES += ['A, "B"\\', "Café", "Pvt Ltd", "x" * 201, "", None]
LOCATIONS = [
    "Bangalore, India",
    "Remote in Pune",
    "Kochi , Kerala",
    "HYD",
    "Hydra",
    ", Goa",
    "y" * 101,
    " ",
    None,
]
SALARIES = [
    "8 - 14 LPA",
    "1.2.5 LPA",
    "₹25,00,000 - ₹40,00,000",
    "₹60,000 per month",
    "£20 - £25.50 per\u00a0hour",
    "$80k - $120k",
    "900 to 100",
    "₹" + "9" * 14,
    "Competitive, negotiable",
    " ",
    "",
    None,
]
PHRASES = [
    "Python and SQL",
    "R&D with Node.js",
    "send a résumé",
    "Spark\nML",
    "Power\u00a0BI, Excel",
    "C++17",
    "dbt",
    "2-4 years",
    "a leading firm",
    "freshers welcome",
    'a "quoted", back\\slashed\r\nline',
    "filler " * 1500 + "Kafka",
]
DATES = [
    "2025-07-01",
    "2025-07-01T10:00:00Z",
    "2025-06-31",
    "2025",
    "3 days ago",
    " nan ",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "2025-07-01 10:00:00",
    "2025-02-30T10:00:00",
    "2025-07-01T24:00:00",
    "unknown",
    "",
    None,
]
SKILL_NAMES = [
    "SQL",
    "Python",
    "Excel",
    "pandas",
    "R",
    "Power BI",
    "sql",
    "Fortran",
    "O'Caml",
    "Ωmega",
]
ROLES = [
    "data analyst",
    "Senior DATA Engineer",
    "business analyst / data analyst",
    "machine learning",
    "",
    None,
]
CITIES = ["Bengaluru", "Mumbai", "Remote", "bengaluru", "", None]
AMOUNTS = [
    250000,
    350000,
    600000,
    600000,
    600001,
    700000.50,
    99999.90,
    100.10,
    0,
    -1234.56,
    9_000_000_000,
    None,
    None,
]


def skewed_choice(rng: random.Random, options: list):
    """Return a random option, heavily biased toward the start of the list."""
    return options[int(len(options) * rng.random() ** 2)]


def generate_postings(count: int, seed: int) -> list[dict]:
    rng = random.Random(seed)

    def random_scraped_at():
        timestamp = utc("2025-07-06T23:00:00") + timedelta(
            hours=rng.randrange(1500), microseconds=rng.randrange(2)
        )
        return (
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.1
            else timestamp.replace(tzinfo=None).isoformat()
        )

    return [
        {
            "source": skewed_choice(rng, ["linkedin", "indeed", "indeed", "", None]),
            "title": skewed_choice(rng, TITLES),
            "company": skewed_choice(rng, COMPANIES),
            "location": skewed_choice(rng, LOCATIONS),
            "date_posted": rng.choice(DATES),
            "job_url": rng.choice(
                [f"https://jobs.example/{rng.randrange(count)}"] * 4 + ["", " ", None]
            ),
            "description": rng.choice(
                [". ".join(skewed_choice(rng, PHRASES) for _ in range(3))] * 6
                + ["", None]
            ),
            "salary_raw": rng.choice(SALARIES),
            "search_query": skewed_choice(
                rng, ["Data Analyst", "Data Engineer", "", None]
            ),
            "search_location": skewed_choice(rng, ["India", "", None]),
            "scraped_at": random_scraped_at(),
        }
        for _ in range(count)
    ]


def raw_postings(count: int = 300, seed: int = 1) -> list[dict]:
    rows = [
        {"file_name": f"{'aBz'[i % 3]}.json", "file_pos": i // 3, **posting}
        for i, posting in enumerate(generate_postings(count, seed))
    ]
    random.Random(seed).shuffle(rows)
    return rows


def build_envelope_json(postings, **overrides) -> str:
    return json.dumps(
        {
            "run_id": "r",
            "total_jobs": len(postings or []),
            "jobs": postings,
            **overrides,
        },
        indent=2,
    )


def raw_files() -> list[dict]:
    valid_json = build_envelope_json(generate_postings(40, seed=2))
    bodies = {
        "b.json": valid_json,
        "b_copy.json": valid_json,
        "a.json": build_envelope_json(
            generate_postings(40, seed=3), total_jobs=7, extra={"nested": [1]}
        ),
        "sparse.json": build_envelope_json(
            [{"title": "Only A Title", "unknown": 1}, {}], total_jobs=None
        ),
        "untitled.json": build_envelope_json([{"title": " "}]),
        "cut.json": valid_json[:-2],
        "trailing.json": valid_json + "{}",
        "list.json": f"[{valid_json}]",
        "empty.json": "",
        "bare.json": "{}",
        "null_jobs.json": build_envelope_json(None),
        "no_jobs.json": build_envelope_json([]),
        "loud.JSON": valid_json,
        "b.json.bak": valid_json,
    }
    start = utc("2025-07-01T00:00:00")
    return [
        {
            "file_name": name,
            "body": body,
            "arrived_at": start + timedelta(hours=20 if name == "a.json" else i // 2),
        }
        for i, (name, body) in enumerate(bodies.items())
    ]


def build_snapshot_csv(
    rows: list[dict], line_terminator: str = "\n", mark: str = ""
) -> str:
    output = io.StringIO()
    for cells in [
        list(schemas.CLEANED_TYPES),
        *([row.get(name) for name in schemas.CLEANED_TYPES] for row in rows),
    ]:
        row_buffer = io.StringIO()
        csv.writer(row_buffer).writerow(cells)
        output.write(row_buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return mark + output.getvalue()


def build_snapshot_files() -> list[dict]:
    rng = random.Random(4)
    rows = [
        posting
        | {
            "salary_min": rng.choice(
                ["800000.0", "1e+16", "12.345", "nan", "inf", "12d", "tbd", ""]
            ),
            "skills": rng.choice(
                ["['SQL', 'R', 'SQL']", "['A, B']", "[]", "SQL; R", ""]
            ),
            "skills_count": rng.choice(["3", "", "many"]),
            "job_id": rng.choice(
                ["000000000123", "1e5", make_job_id(0), f"{rng.randrange(20):012x}"]
            ),
        }
        for posting in generate_postings(45, seed=4)
    ]
    return [
        {"file_name": "b.csv", "body": build_snapshot_csv(rows[:20], "\r\n", "\ufeff")},
        {
            "file_name": "a.csv",
            "body": build_snapshot_csv(rows[15:] + rows[-1:]).removesuffix("\n"),
        },
        {"file_name": "header_only.csv", "body": build_snapshot_csv([], mark="\ufeff")},
    ]


def make_job_id(index: int) -> str:
    """Return the ID of a stored job. The first three IDs match the most common synthetic postings."""
    natural_key = (
        f"linkedinData Analyst{COMPANIES[index]}{LOCATIONS[0]}"
        if index < 3
        else str(index)
    )
    return hashlib.md5(natural_key.encode()).hexdigest()[:12]


def jobs(count: int = 400) -> list[dict]:
    rng = random.Random(5)
    timestamps = [
        "2024-11-30T23:59:59.999999",
        "2025-01-01T00:00:00",
        "2025-02-03T00:00:00",
        "2025-02-02T23:30:00",
    ]
    timestamps += [
        "2025-05-31T23:59:59",
        "2025-06-01T00:00:00",
        "2025-06-22T00:00:00",
        "2025-06-29T00:00:00",
    ]
    return [
        posting
        | {
            "job_id": make_job_id(i),
            "source": posting["source"] or "",
            "title": posting["title"] or "",
            "title_normalized": skewed_choice(rng, ROLES),
            "city": skewed_choice(rng, CITIES),
            "date_posted": None,
            "salary_min": rng.choice(AMOUNTS),
            "salary_max": rng.choice(AMOUNTS),
            "salary_currency": skewed_choice(
                rng, ["INR", "INR", "INR", "USD", "", None]
            ),
            "experience_level": skewed_choice(
                rng, [LEVELS[0], None, *LEVELS[1:], UNSPECIFIED_LEVEL, ""]
            ),
            "scraped_at": rng.choice([*map(utc, timestamps), None]),
        }
        for i, posting in enumerate(generate_postings(count, seed=5))
        if i != 2
    ]


def job_skills(count: int = 400) -> list[dict]:
    """Return job-skill links, including duplicates and orphaned links to a job that is about to be loaded."""
    rng = random.Random(6)
    links = [
        (i, skewed_choice(rng, SKILL_NAMES))
        for i in range(count + 3)
        for _ in range(rng.randrange(6))
    ]
    return [
        {"job_id": make_job_id(i), "skill_name": name}
        for i, name in [*links, (2, "SQL"), (2, "Fortran")]
    ]


def scrape_runs() -> list[dict]:
    return [
        {
            "run_id": "a",
            "source": "indeed",
            "total_scraped": 5,
            "inserted": 2,
            "ran_at": utc("2025-02-02T23:59:59"),
        },
        {
            "run_id": "b",
            "source": "indeed",
            "total_scraped": 0,
            "inserted": 0,
            "ran_at": utc("2025-02-03T00:00:00"),
        },
        {"run_id": "c" * 31, "source": "", "query": "q" * 201},
    ]


def build_match_rules() -> list[dict]:
    rule_sets = {
        "skill": DEFAULT_RULES.skills,
        "level": DEFAULT_RULES.levels,
        "city": DEFAULT_RULES.cities,
    }
    rules = [
        {"rule_set": name, **rule._asdict()}
        for name, rule_set in rule_sets.items()
        for rule in rule_set
    ]
    return [{"rule_id": rule_id, **rule} for rule_id, rule in enumerate(rules)][::-1]


def build_listing_url(source: str, key: str) -> str:
    path = {"linkedin": "/jobs/view/", "indeed": "/viewjob?jk="}[source]
    return f"https://{source}.example{path}{key}" if key else ""


def build_result_html(source: str, cards: list[dict]) -> str:
    """Render a search results page from job cards, each with a `title`, `company` and listing `key`."""
    items = []
    for card in cards:
        title, company, key = (
            html.escape(card[name]) for name in ("title", "company", "key")
        )
        if source == "linkedin":
            link = (
                f'<a class="base-card__full-link" href="/jobs/view/{key}"></a>'
                if key
                else ""
            )
            items.append(
                f'<li>{link}<h3 class="base-search-card__title">\n {title} </h3>'
                f'<h4 class="base-search-card__subtitle">{company}</h4><ul><li>Perk</ul>'
            )
        else:
            heading = (
                f'<a id="job_{key}"><span>{title}</span></a>'
                if key
                else f"<span>{title}</span>"
            )
            items.append(
                f'<div class="job_seen_beacon"><h2 class="jobTitle">{heading}</h2>'
                f'<span class="companyName">{company}</span><div class="salary-snippet-container">9 LPA</div></div>'
            )
    opening_tags = {
        "linkedin": '<ul class="jobs-search__results-list">',
        "indeed": '<div id="mosaic-provider-jobcards">',
    }
    return opening_tags[source] + "".join(items)


def build_detail_html(source: str, description: str) -> str:
    opening_tag = (
        '<div class="show-more-less-html__markup">'
        if source == "linkedin"
        else '<div id="jobDescriptionText">'
    )
    return f'<span class="compensation__salary">7 LPA</span>{opening_tag}<p>{html.escape(description)}'


def result_pages() -> list[dict]:
    """Return search results pages, each with the `cards` it was rendered from (None for blocked pages)."""
    rng = random.Random(7)
    pages = []
    for i in range(30):
        source = rng.choice(["linkedin", "indeed"])
        cards = [
            {
                "title": rng.choice(["Data Analyst", "Données <R&D>", "Engineer", ""]),
                "company": rng.choice([f"Firm {rng.randrange(9)}", ""]),
                "key": skewed_choice(rng, [*"abcdefgh", ""]),
            }
            for _ in range(rng.randrange(5))
        ]
        is_blocked = i % 7 == 0
        pages.append(
            {
                "page_id": i * 70_000 - 100_000,
                "source": source,
                "run_id": "20250101_000000" if i == 0 else f"2025070{i % 3}_000000",
                "page_no": rng.randrange(1, 3),
                "url": f"https://{source}.example/search?page={i}",
                "html": (
                    rng.choice([None, "<h1>Sign in</h1>"])
                    if is_blocked
                    else build_result_html(source, cards)
                ),
                "search_query": rng.choice(["Analyst", "Ingénieur", None]),
                "search_location": rng.choice(["India", None]),
                "fetched_at": _random_time_near_week_boundary(rng),
                "cards": None if is_blocked else cards,
            }
        )
    return pages


def detail_pages() -> list[dict]:
    """Return job detail pages, each with the `description` it was rendered from ('' if it has no HTML)."""
    rng = random.Random(8)
    pages = []
    for fetch_id in range(60):
        source = rng.choice(["linkedin", "indeed"])
        description = rng.choice([f"SQL & R, fetch {fetch_id}", "Python", ""])
        pages.append(
            {
                "fetch_id": fetch_id,
                "source": source,
                "url": build_listing_url(source, skewed_choice(rng, [*"abcdez", ""])),
                "html": build_detail_html(source, description) if description else None,
                "fetched_at": _random_time_near_week_boundary(rng),
                "description": description,
            }
        )
    return pages + pages[:10]


def build_scraped_runs() -> dict[tuple, list[dict]]:
    """Return the raw postings expected from the result and detail pages, keyed by (source, run_id), in scrape order."""
    fetches = sorted(
        detail_pages(), key=lambda page: (page["fetched_at"], page["fetch_id"])
    )
    descriptions_by_url = {
        page["url"]: page["description"] for page in fetches if page["url"]
    }
    runs = {}
    for page in sorted(
        result_pages(), key=lambda page: (page["page_no"], page["page_id"])
    ):
        postings = runs.setdefault((page["source"], page["run_id"]), [])
        for card in filter(lambda card: card["title"], page["cards"] or []):
            url = build_listing_url(page["source"], card["key"])
            description = descriptions_by_url.get(url, "")
            postings.append(
                {
                    "source": page["source"],
                    "title": card["title"],
                    "company": card["company"],
                    "location": "",
                    "date_posted": "",
                    "job_url": url,
                    "description": description,
                    "salary_raw": (
                        "9 LPA"
                        if page["source"] == "indeed"
                        else "7 LPA" if description else ""
                    ),
                    "search_query": page["search_query"],
                    "search_location": page["search_location"],
                    "scraped_at": f"{page['fetched_at']:%Y-%m-%dT%H:%M:%S.%f}",
                }
            )
    return runs


def _random_time_near_week_boundary(rng: random.Random):
    """Return a timestamp near Thursday 00:00 UTC, where weeks aligned to the Unix epoch begin."""
    return utc("2025-07-03T00:00:00") + timedelta(
        weeks=rng.randrange(2), minutes=30 * rng.randrange(-3, 3)
    )


def build_all_tables() -> dict[schemas.TableSpec, list[dict]]:
    return {
        schemas.RAW_POSTINGS: raw_postings(),
        schemas.RAW_FILES: raw_files(),
        schemas.SNAPSHOT_FILES: build_snapshot_files(),
        schemas.RESULT_PAGES: result_pages(),
        schemas.DETAIL_PAGES: detail_pages(),
        schemas.JOBS: jobs(),
        schemas.JOB_SKILLS: job_skills(),
        schemas.SKILLS: [
            *({"skill_name": name} for name in SKILL_NAMES[:6]),
            {"skill_name": "z", "category": "c" * 51},
        ],
        schemas.SCRAPE_RUNS: scrape_runs(),
        schemas.MATCH_RULES: build_match_rules(),
    }


def write_tables(data_dir, tables: dict[schemas.TableSpec, list[dict]]) -> str:
    for table, rows in tables.items():
        append_rows(data_dir, table, rows)
    return str(data_dir)
