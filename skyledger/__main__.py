"""Command line: run everything, build the warehouse, run the data tests, or show a report.

    python -m skyledger run <source_dir> <target_dir>    landed responses to bronze, warehouse, marts and data tests
    python -m skyledger load <source_dir> <target_dir>   brings the warehouse in target_dir up to date with all loads
    python -m skyledger build <source_dir> <target_dir>
    python -m skyledger quality <source_dir>        exits with status 1 when a data test fails
    python -m skyledger inputs <source_dir>         tests the bronze tables, with status 1 on a failure
    python -m skyledger report <name> <source_dir>  prints the first rows of a report
"""

from __future__ import annotations

import sys

from skyledger.operators import quality
from skyledger.plans import jobs
from skyledger.session import drop_working_tables, local_session


def main(argv: list[str]) -> int:
    needed = {"run": 3, "load": 3, "build": 3, "quality": 2, "inputs": 2, "report": 3}
    if not argv or len(argv) < needed.get(argv[0], len(argv) + 1):
        print(__doc__)
        return 2
    spark = local_session()
    try:
        if argv[0] == "run":
            summary = jobs.full_elt_run(spark, argv[1], target=argv[2])
            print(f"built the warehouse of {summary.select('city', 'country_code').distinct().count()} locations in {argv[2]}")
            return 0
        if argv[0] in {"build", "load"}:
            build = jobs.build_warehouse if argv[0] == "build" else jobs.incremental_build
            print(f"{build(spark, argv[1], target=argv[2]).count()} fact rows are in {argv[2]}")
            return 0
        if argv[0] in {"quality", "inputs"}:
            tests = jobs.run_quality_tests if argv[0] == "quality" else jobs.run_declared_tests
            report = tests(spark, argv[1]).cache()
            report.show(30, truncate=False)
            return 1 if quality.failed_tests(report) else 0
        getattr(jobs, argv[1])(spark, argv[2]).show(20, truncate=False)
        return 0
    finally:
        drop_working_tables(spark)
        spark.stop()


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
