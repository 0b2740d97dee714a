"""Storage paths used by the pipeline stages."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Workspace:
    """Directory layout of a deployment. The root must be accessible from every executor."""

    root: str

    @property
    def raw(self) -> str:
        """Directory of raw files, one JSON envelope per scrape run."""
        return f"{self.root}/raw"

    @property
    def snapshots(self) -> str:
        """Directory of daily cleaned CSV snapshots."""
        return f"{self.root}/snapshots"

    @property
    def warehouse(self) -> str:
        """Directory of the Parquet warehouse."""
        return f"{self.root}/warehouse"

    @property
    def journal(self) -> str:
        """Directory of the load journal for a database-backed warehouse."""
        return f"{self.root}/journal"

    @property
    def charts(self) -> str:
        """Directory of the source tables for the standard charts."""
        return f"{self.root}/charts"

    @property
    def extracts(self) -> str:
        """Directory of the CSV extracts read by the dashboard."""
        return f"{self.root}/extracts"

    @property
    def ingest_progress(self) -> str:
        """Directory that tracks which raw files the streaming ingest has loaded."""
        return f"{self.root}/ingest_progress"

    @property
    def archive(self) -> str:
        """Directory of archived jobs that are no longer advertised, and their skill links."""
        return f"{self.root}/archive"

    def reports(self, report_type: str) -> str:
        """Return the root path of a Parquet report, covering all runs."""
        return f"{self.root}/reports/{report_type}"

    def report(self, report_type: str, run_id: str) -> str:
        """Return the path of a report's partition for one run."""
        return f"{self.reports(report_type)}/run_id={quote(run_id, safe='')}"

    def write_report(self, report_type: str, run_id: str, report_df: DataFrame) -> None:
        report_df.write.parquet(self.report(report_type, run_id), mode="overwrite")
