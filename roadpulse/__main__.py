"""Command line: ``python -m roadpulse JOB TABLES_DIR OUT`` runs one export job, and
``python -m roadpulse query MODULE.NAME TABLES_DIR [OUT]`` runs a query or streaming
job of ``roadpulse.plans``, such as ``traffic.high_traffic_links``, and writes its rows
as Parquet if ``OUT`` is given.
"""

from __future__ import annotations

import sys
from importlib import import_module

from roadpulse.plans import exports
from roadpulse.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 3 or argv[0] not in exports.JOBS and argv[0] != "query":
        print(__doc__)
        print("jobs:", ", ".join(sorted(exports.JOBS)))
        return 2
    spark = build_session()
    if argv[0] == "query":
        module, _, name = argv[1].partition(".")
        rows = getattr(import_module(f"roadpulse.plans.{module}"), name)(spark, argv[2])
        rows.write.mode("overwrite").parquet(argv[3]) if len(argv) > 3 else rows.show(truncate=False)
    else:
        exports.JOBS[argv[0]](spark, argv[1], argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
