"""CLI entry point: parses arguments, runs the command and maps the result to an exit code."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from wardlake.cli.commands import COMMANDS
from wardlake.cli.options import OPTIONS, Invocation
from wardlake.errors import LakeError
from wardlake.session import build_session

logger = logging.getLogger("wardlake")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="wardlake", description="Jobs of a clinical lakehouse."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in sorted(COMMANDS.items()):
        subparser = subparsers.add_parser(
            name, help=command.run.__doc__, description=command.run.__doc__
        )
        subparser.add_argument(
            "--job-name", default=name, help="name of the Spark application"
        )
        for option in (*command.required, *command.optional):
            subparser.add_argument(
                f"--{option}", required=option in command.required, **OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 on a ``LakeError`` (e.g. a failed check) and 2 on an unexpected error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        COMMANDS[args.command].run(Invocation(build_session(args.job_name), args))
    except LakeError as error:
        logger.error("%s failed: %s", args.job_name, error)
        return 1
    except Exception:
        logger.exception("%s failed", args.job_name)
        return 2
    logger.info("%s succeeded", args.job_name)
    return 0
