"""Run one job from the command line: ``python -m access_ledger JOB ROOT [OUT]``.

Without ``OUT`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import sys

from access_ledger.jobs import JOBS
from access_ledger.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    spark = build_session()
    df = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("errorifexists").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


def run() -> None:
    sys.exit(main(sys.argv[1:]))


if __name__ == "__main__":
    run()
