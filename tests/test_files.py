"""Tests for raw JSON files and CSV snapshots, stored on disk or as table rows."""

import csv
import hashlib
import io
import math
import re
from datetime import date

import pytest
from jobloom.operators.cleaning import clean_postings
from jobloom.queries.trial import TRIAL_RUN
from jobloom.schemas import CLEANED_TYPES, RAW_POSTINGS, SNAPSHOT_FILES
from jobloom.sources.files import read_files, write_files
from tests.helpers import assert_same_rows, make_df, collect_dicts, values


def parse_snapshot_records(files: list[dict]) -> list[dict]:
    """Parse snapshot files into records using the standard library CSV reader."""

    def parse_number(value, numeric_type):
        try:
            return numeric_type(value) if math.isfinite(float(value)) else None
        except ValueError:
            return None

    return [
        {"file_name": file["file_name"], **row}
        | {
            name: parse_number(row[name], float)
            for name in ("salary_min", "salary_max")
        }
        | {"skills_count": parse_number(row["skills_count"], int)}
        | {
            "skills": (
                ", ".join(re.findall("'(.*?)'", row["skills"]))
                if row["skills"].startswith("[")
                else ""
            )
        }
        for file in sorted(files, key=lambda file: file["file_name"])
        for row in csv.DictReader(
            io.StringIO(file["body"].removeprefix("\ufeff"), newline="")
        )
    ]


def test_write_and_read_files_round_trip(spark, tmp_path):
    bodies = {"é 5%+.json": "₹\r\n", "b %20.gz": "x", "e m": ""}
    files = [{"file_name": name, "body": body} for name, body in bodies.items()]
    assert write_files(make_df(spark, SNAPSHOT_FILES, files), str(tmp_path)) == 3
    assert_same_rows(read_files(spark, str(tmp_path)).drop("arrived_at"), files)


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain file name"):
        write_files(
            make_df(spark, SNAPSHOT_FILES, [{"file_name": "../out", "body": ""}]),
            str(tmp_path / "in"),
        )


def build_third_party_snapshots() -> dict[str, str]:
    """Build synthetic CSV snapshots in the layouts of third-party collectors."""
    job_id = hashlib.md5(b"Dev").hexdigest()[:12]
    reversed_columns = list(CLEANED_TYPES)[::-1]
    row = {
        "job_id": job_id,
        "title": "Dev",
        "city": '"Pune, ""West"""',
        "salary_min": "nan",
    }
    return {
        "backwards.csv": f"\ufeff{','.join(reversed_columns)}\r\n{','.join(row.get(name, '') for name in reversed_columns)}\r\n",
        "header_only.csv": ",".join([*reversed_columns, "note"]),
        "narrow.csv": '"job_id",z,title,title,salary_max,a,skills\n'
        + f"{job_id},1,Dev,Other,lots,,SQL\n7,,Dev\n7,,Dev,,5,,[]\n",
        "no_ids.csv": "title,city\nDev,Pune\n",
    }
