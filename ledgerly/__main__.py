"""Command line: ``python -m ledgerly list`` or ``python -m ledgerly run NAME --tables DIR``."""

from __future__ import annotations

import argparse
import ast

from ledgerly.catalog import JOBS, run
from ledgerly.session import build_session


def parameter(text: str) -> tuple[str, object]:
    """``year=2020`` as a name and a value; what isn't a number, list or the like is text."""
    name, given, value = text.partition("=")
    if not given:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerly")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    go = sub.add_parser("run", help="run one job over a folder of <table>.parquet files")
    go.add_argument("name")
    go.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    go.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, e.g. year=2020")
    go.add_argument("--out", help="write the result as Parquet here instead of printing it")
    go.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    go.add_argument("--master", help="Spark master, e.g. local[8]; default: the launcher's")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session(args.master)
    result = run(spark, args.name, args.tables, **dict(args.set))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
