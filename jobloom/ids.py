"""Deterministic job IDs, shared by all scraped records of the same job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, md5, substring

from jobloom.functions.text import or_empty

IDENTITY_FIELDS = ("source", "title", "company", "location")


@dataclass(frozen=True)
class JobIdFormat:
    """Settings for deriving a job ID from the MD5 hash of its normalized identity fields.

    The default matches the IDs in existing warehouses. With 48 bits, a hash collision becomes likely at
    about 20 million jobs, so a warehouse expected to exceed that should use 20 digits.
    """

    digits: int = 12
    separator: str = ""

    def column(self) -> Column:
        natural_key = concat_ws(self.separator, *map(or_empty, IDENTITY_FIELDS))
        return substring(md5(natural_key), 1, self.digits)


DEFAULT_ID_FORMAT = JobIdFormat()
