"""Every job of the library by name, each a function of (spark, tables_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarterline.plans import (audit_jobs, discovery_jobs, landing_jobs, maintenance_jobs, model_jobs, release_jobs,
                               revision_jobs, streaming_jobs, trend_jobs)

_MODULES = [trend_jobs, release_jobs, revision_jobs, discovery_jobs, landing_jobs, maintenance_jobs,
            streaming_jobs, model_jobs, audit_jobs]

# Helpers inside the plan modules that are not jobs of their own.
_NOT_JOBS = {"write_validation_failures", "write_tidy", "tidy_current", "tidy_all", "latest_link_per_url_batch"}


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name to job function, for every job in the plan modules."""
    jobs = {}
    for m in _MODULES:
        for name, fn in vars(m).items():
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__
                    and name not in _NOT_JOBS and not isinstance(fn, type)):
                jobs[name] = fn
    return jobs
