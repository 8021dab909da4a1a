"""Run one corpus job and write its result: `python -m gridledger.llm JOB DATA_DIR OUT_DIR`."""

import argparse
from collections.abc import Sequence

from gridledger.llm.queries import JOBS
from gridledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "gridledger.llm", description="Examine a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="the folder with documents.parquet")
        subparser.add_argument("out_dir", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
