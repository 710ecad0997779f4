"""Shared CLI options and helpers that build objects from them."""

from __future__ import annotations

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime
from inspect import signature
from typing import get_args, get_type_hints

from pyspark.sql import SparkSession

from footfall.operators.windows import Windows
from footfall.session import build_session
from footfall.sources.topics import Topic, open_topic

# Parsers for `--set` values by parameter type. Parameters of other types cannot be set.
_TYPE_PARSERS = {
    int: int,
    float: float,
    str: str,
    bool: json.loads,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


class Commands:
    """Registry of subcommands, each named after its handler and using its docstring as help."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        self,
        command: Callable[[Namespace], None],
        *argument_adders: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        help_text = command.__doc__
        parser = self._parsers.add_parser(name, help=help_text, description=help_text)
        parser.set_defaults(command=command)
        for add_arguments in argument_adders:
            add_arguments(parser)
        return parser


def add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add a repeatable NAME=VALUE option."""
    parser.add_argument(
        flag,
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def with_checkins(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkins", required=True, help="Parquet files of typed check-ins"
    )


def with_output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for the job's tables and progress"
    )


def with_topic(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--topic", required=required, help="kafka://host:port/name, or a folder"
    )
    add_key_value_option(parser, "--topic-option", "option of the Kafka connector")


def with_parameters(parser: ArgumentParser) -> None:
    add_key_value_option(
        parser, "--set", "parameter of the job, such as top_n=3 or windows.seconds=60"
    )


def session_from_options(options: Namespace) -> SparkSession:
    return build_session(master=options.master, settings=dict(options.conf))


def topic_from_options(options: Namespace) -> Topic:
    return open_topic(options.topic, dict(options.topic_option))


def parse_job_parameters(options: Namespace, job: Callable) -> dict[str, object]:
    """Parse `--set` values into keyword arguments for the optional parameters of `job`."""
    parameters = signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
    parsers = {
        name: parse
        for name, parse in _get_parameter_parsers(job).items()
        if name in defaults
    }
    if "windows" in defaults:
        parsers |= {
            f"windows.{name}": parse
            for name, parse in _get_parameter_parsers(Windows).items()
        }

    overrides, window_overrides = {}, {}
    for name, text in options.set:
        if name not in parsers:
            raise SystemExit(
                f"cannot set {name}; the job has: {', '.join(parsers) or 'nothing'}"
            )
        prefix, _, field = name.rpartition(".")
        try:
            (window_overrides if prefix else overrides)[field] = parsers[name](text)
        except ValueError:
            raise SystemExit(f"cannot set {name} to {text!r}") from None
    if window_overrides:
        overrides["windows"] = replace(defaults["windows"], **window_overrides)
    return overrides


def _get_parameter_parsers(target: Callable) -> dict[str, Callable[[str], object]]:
    return {
        name: _TYPE_PARSERS[param_type]
        for name, hint in get_type_hints(target).items()
        for param_type in get_args(hint) or [hint]
        if param_type in _TYPE_PARSERS
    }


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value
