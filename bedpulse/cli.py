"""CLI that exposes each `bedpulse.commands` job as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Literal, get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

import bedpulse
from bedpulse.commands import COMMANDS
from bedpulse.session import build_session
from bedpulse.streaming.runner import DEFAULT_INTERVAL, Schedule


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        kwargs = {"choices": get_args(annotation)}
    else:
        kwargs = {"type": utc_time if annotation is datetime else annotation}
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    help_text = "default: %(default)s" if parameter.default else None
    return {**kwargs, "default": parameter.default, "help": help_text}


def _add_arguments(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is Schedule:
        parser.add_argument(
            "--checkpoint", required=True, help="shared folder for the progress"
        )
        parser.add_argument(
            "--interval", default=DEFAULT_INTERVAL, help="default: %(default)s"
        )
        parser.add_argument("--once", action="store_true", help="catch up, then stop")
    else:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}", **_get_argument_kwargs(parameter)
        )


def _pop_schedule(options: dict) -> Schedule:
    checkpoint, interval, once = (
        options.pop(name) for name in ("checkpoint", "interval", "once")
    )
    return Schedule(checkpoint, None if once else interval)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("bedpulse", description=bedpulse.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _spark, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_arguments(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report as a single line of JSON."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    if "checkpoint" in options:
        options["schedule"] = _pop_schedule(options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bedpulse").setLevel(logging.INFO)

    result = COMMANDS[name](build_session(f"bedpulse {name}"), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        print(json.dumps(result, ensure_ascii=False, default=str))
