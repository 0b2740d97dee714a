"""Load postings from in-memory records, such as the output of an in-process scraper."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from jobloom.schemas import INPUT_ORDER, RAW_FIELDS, RAW_POSTINGS, ddl


def postings_from_records(
    spark: SparkSession,
    records: Sequence[Mapping[str, str | None]],
    file_name: str = "records",
) -> DataFrame:
    """Create raw postings in list order, omitting unknown fields and raw fields absent from every record."""
    fields = [
        field for field in RAW_FIELDS if any(field in record for record in records)
    ]
    rows = [
        (file_name, position, *map(record.get, fields))
        for position, record in enumerate(records)
    ]
    return spark.createDataFrame(
        rows,
        ddl({column: RAW_POSTINGS.types[column] for column in (*INPUT_ORDER, *fields)}),
    )
