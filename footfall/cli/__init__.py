"""The ``footfall`` command-line interface."""

import argparse
import logging
import shlex
from collections.abc import Sequence

from footfall.cli import batch, scoring, search, stream, upkeep
from footfall.session import build_session


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, line: str) -> list[str]:
        return shlex.split(line, comments=True)


def build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="footfall",
        description="Daily active devices from an app's JSON log.",
        epilog="An argument of the form @FILE stands for the options written in that file.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (stream, batch, upkeep, search, scoring):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    args.run(build_session(f"footfall {args.command}"), args)
