"""Run one corpus job: `python -m tillworks.llm JOB --data DIR --output DIR`."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from tillworks.llm.jobs import JOBS
from tillworks.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    job_help = "\n".join(
        f"  {name:<26} {inspect.getdoc(job)}" for name, job in JOBS.items()
    )
    parser = ArgumentParser(
        "tillworks.llm",
        epilog=f"jobs:\n{job_help}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", metavar="JOB", choices=JOBS)
    parser.add_argument(
        "--data", metavar="DIR", required=True, help="a corpus folder of Parquet tables"
    )
    parser.add_argument(
        "--output",
        metavar="DIR",
        required=True,
        help="a new folder for the result, as Parquet",
    )
    args = parser.parse_args(argv)
    JOBS[args.job](start_session("tillworks-llm"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
