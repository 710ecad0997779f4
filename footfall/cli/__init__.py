"""Command-line interface with one subcommand per standalone job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from footfall.cli import batch, streams
from footfall.cli.shared import Commands, add_key_value_option


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="footfall", description="Analytics over location check-ins."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    add_key_value_option(parser, "--conf", "Spark setting")
    parser.add_argument(
        "--quiet", action="store_true", help="log warnings only, not every batch"
    )
    commands = Commands(parser)
    batch.add_commands(commands)
    streams.add_commands(commands)

    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("footfall").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    options.command(options)
