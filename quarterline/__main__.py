"""Run one job from the command line.

    python -m quarterline JOB TABLES_DIR [--out DIR] [--show N] [--master URL]

Without --out the first N rows are printed; with --out the result is written
there as Parquet.  `python -m quarterline --list` names every job.
"""

from __future__ import annotations

import argparse
import sys

from quarterline.jobs import all_jobs
from quarterline.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse arguments, then list the jobs or run one."""
    p = argparse.ArgumentParser(prog="quarterline", description="Run a quarterline job over a folder of tables.")
    p.add_argument("job", nargs="?")
    p.add_argument("tables_dir", nargs="?")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master", default="local[*]")
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    jobs = all_jobs()
    if a.list or not a.job:
        width = max(len(n) for n in jobs)
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:<{width}}  {doc}")
        return 0
    if a.job not in jobs or not a.tables_dir:
        p.error(f"unknown job or missing tables folder: {a.job}")
    spark = build_session(master=a.master)
    df = jobs[a.job](spark, a.tables_dir)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
