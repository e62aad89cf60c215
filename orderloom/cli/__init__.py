"""Command-line interface: ``orderloom COMMAND`` or ``python -m orderloom COMMAND``."""

import argparse
import logging
from collections.abc import Sequence

from orderloom.cli import batch_commands, report_commands, stream_commands
from orderloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in a Spark session configured by ``spark-submit`` or Spark's defaults."""
    parser = argparse.ArgumentParser(
        prog="orderloom",
        description="Carry shop orders from files, through a topic, into tables.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (stream_commands, batch_commands, report_commands):
        module.register(subparsers.add_parser)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    args.run(build_session(), args)
