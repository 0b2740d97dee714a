"""Configurable regex rules for matching skills, experience levels and cities in lowercased text."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

# Cap the number of rules because they are compiled into query plans.
MAX_RULES = 10_000


class Rule(NamedTuple):
    """Rule that assigns `label` to any text containing a match for `regex`."""

    label: str
    regex: str


# Default skill vocabulary: each canonical skill name and a pattern matching its variants.
SKILL_RULES = (
    Rule("Python", r"\bpython\b"),
    Rule("R", r"\br\b"),
    Rule("SQL", r"\bsql\b"),
    Rule("Java", r"\bjava\b"),
    Rule("Scala", r"\bscala\b"),
    Rule("C++", r"\bc\+\+"),
    Rule("JavaScript", r"\bjavascript\b|\bjs\b"),
    Rule("pandas", r"\bpandas\b"),
    Rule("NumPy", r"\bnumpy\b"),
    Rule("scikit-learn", r"\bscikit.?learn\b"),
    Rule("TensorFlow", r"\btensorflow\b"),
    Rule("PyTorch", r"\bpytorch\b"),
    Rule("Keras", r"\bkeras\b"),
    Rule("Spark ML", r"\bsparkml\b|spark\s+ml\b"),
    Rule("XGBoost", r"\bxgboost\b"),
    Rule("Apache Spark", r"\bapache\s+spark\b|\bpyspark\b"),
    Rule("Hadoop", r"\bhadoop\b"),
    Rule("Kafka", r"\bkafka\b"),
    Rule("Airflow", r"\bairflow\b"),
    Rule("dbt", r"\bdbt\b"),
    Rule("PostgreSQL", r"\bpostgresql\b|\bpostgres\b"),
    Rule("MySQL", r"\bmysql\b"),
    Rule("MongoDB", r"\bmongodb\b"),
    Rule("Redis", r"\bredis\b"),
    Rule("Snowflake", r"\bsnowflake\b"),
    Rule("BigQuery", r"\bbigquery\b"),
    Rule("AWS", r"\baws\b|amazon\s+web\s+services"),
    Rule("Azure", r"\bazure\b"),
    Rule("GCP", r"\bgcp\b|google\s+cloud"),
    Rule("Power BI", r"\bpower\s*bi\b"),
    Rule("Tableau", r"\btableau\b"),
    Rule("Looker", r"\blooker\b"),
    Rule("matplotlib", r"\bmatplotlib\b"),
    Rule("seaborn", r"\bseaborn\b"),
    Rule("Git", r"\bgit\b"),
    Rule("Docker", r"\bdocker\b"),
    Rule("Kubernetes", r"\bkubernetes\b|\bk8s\b"),
    Rule("REST API", r"\brest\s*api\b|restful"),
    Rule("Excel", r"\bexcel\b|microsoft\s+excel"),
    Rule("Jupyter", r"\bjupyter\b"),
    Rule("Machine Learning", r"\bmachine\s+learning\b|\bml\b"),
    Rule("Deep Learning", r"\bdeep\s+learning\b"),
    Rule("Data Visualization", r"\bdata\s+visualization\b"),
    Rule("Statistics", r"\bstatistic"),
    Rule("NLP", r"\bnlp\b|natural\s+language\s+processing"),
    Rule("Computer Vision", r"\bcomputer\s+vision\b"),
    Rule("Data Engineering", r"\bdata\s+engineering\b"),
    Rule("Data Science", r"\bdata\s+science\b"),
    Rule("MLOps", r"\bmlops\b"),
    Rule("CI/CD", r"\bci/?cd\b"),
    Rule("Agile", r"\bagile\b"),
)

# Default experience levels and their patterns, ordered from junior to senior.
LEVEL_RULES = (
    Rule("Entry Level", r"fresher|entry.?level|0.?[-–]?1\s*year"),
    Rule("Junior (1–3 yrs)", r"junior|[1-3]\s*[-–]\s*[2-4]\s*year"),
    Rule("Mid Level (3–6 yrs)", r"mid.?level|[3-6]\s*[-–]\s*[5-8]\s*year"),
    Rule("Senior (6+ yrs)", r"senior|lead|[6-9]\s*[-–]?\+?\s*year"),
    Rule("Management", r"manag|director|head\s+of|vp\b"),
)

# Default canonical cities and their aliases.
CITY_RULES = (
    Rule("Bengaluru", r"bangalore|bengaluru"),
    Rule("Mumbai", r"bombay|mumbai"),
    Rule("Delhi NCR", r"delhi|ncr"),
    Rule("Hyderabad", r"hyd\b|hyderabad"),
    Rule("Chennai", r"chennai|madras"),
    Rule("Pune", r"pune"),
    Rule("Kolkata", r"calcutta|kolkata"),
    Rule("Remote", r"remote|wfh|work from home"),
    Rule("Hybrid", r"hybrid"),
)

LEVELS = tuple(rule.label for rule in LEVEL_RULES)
UNSPECIFIED_LEVEL = "Not specified"


@dataclass(frozen=True)
class RuleBook:
    """Skill, level and city rule sets. All matching skill rules apply; levels and cities use the first match."""

    skills: tuple[Rule, ...] = SKILL_RULES
    levels: tuple[Rule, ...] = LEVEL_RULES
    cities: tuple[Rule, ...] = CITY_RULES

    @classmethod
    def from_table(cls, match_rules: DataFrame) -> RuleBook:
        """Load the rules from a `match_rules` table in ascending `rule_id` order."""
        rows = match_rules.orderBy("rule_id").take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise ValueError(f"match_rules holds more than {MAX_RULES} rules")

        def get_rule_set(name: str) -> tuple[Rule, ...]:
            return tuple(
                Rule(row.label, row.regex) for row in rows if row.rule_set == name
            )

        return cls(
            skills=get_rule_set("skill"),
            levels=get_rule_set("level"),
            cities=get_rule_set("city"),
        )


DEFAULT_RULES = RuleBook()
