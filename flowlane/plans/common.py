"""Shared wiring for the jobs: output folders and result tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from flowlane.session import job_folder

MINUTE = 60
HOUR = 3600
DAY = 86400


@dataclass(frozen=True)
class JobPaths:
    """Folders of one job run: its checkpoint, result table and side outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def result(self) -> str:
        return f"{self.root}/result"

    def side(self, name: str) -> str:
        return f"{self.root}/{name}"


def job_paths(spark: SparkSession, job: str, output: str | None = None) -> JobPaths:
    """Use ``output`` when given, else a fresh folder under the checkpoint root."""
    return JobPaths(output.rstrip("/") if output else job_folder(spark, job))
