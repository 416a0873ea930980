"""Command-line interface with one subcommand per query or job and one option per parameter.

A dataclass parameter, such as a time grid, expands to one option per field.
"""

import inspect
import json
import os
import re
from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, datetime, timedelta
from enum import Enum
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from reelstream.commands import COMMANDS, Command
from reelstream.session import build_session

# Read the database password from the environment so it never appears in the process list.
PASSWORD_ENV_VAR = "REELSTREAM_DATABASE_PASSWORD"

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Command] = COMMANDS
) -> None:
    """Run a command and either save its result or show the first rows."""
    args = vars(build_parser(commands).parse_args(argv))
    command = commands[args["command"]]
    result_df = command(build_session(), **build_command_kwargs(command, args))
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show(args["show"], truncate=60)


def build_parser(commands: Mapping[str, Command] = COMMANDS) -> ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = ArgumentParser("reelstream", description="Analytics jobs on Apache Spark.")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in commands.items():
        doc = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for param in _get_cli_parameters(command):
            param_type = _get_parameter_type(param)
            for option in (
                _get_cli_parameters(param_type) if is_dataclass(param_type) else [param]
            ):
                _add_option(subparser, option, required=param.default is param.empty)
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder instead"
        )
    return parser


def build_command_kwargs(command: Command, given: dict[str, Any]) -> dict[str, Any]:
    """Build a command's keyword arguments from parsed options; omitted ones keep their defaults."""
    kwargs = {}
    for param in _get_cli_parameters(command):
        param_type = _get_parameter_type(param)
        if not is_dataclass(param_type):
            if param.name in given:
                kwargs[param.name] = given[param.name]
        elif fields := {
            p.name: given[p.name]
            for p in _get_cli_parameters(param_type)
            if p.name in given
        }:
            if "user" in fields:
                fields["password"] = os.environ.get(PASSWORD_ENV_VAR)
            default = param.default
            kwargs[param.name] = (
                replace(default, **fields) if default else param_type(**fields)
            )
    return kwargs


def duration(text: str) -> timedelta:
    """Parse a duration such as ``15s``, ``5m``, ``2h`` or ``15d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise ValueError(f"{text!r} is not a duration")
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    params = inspect.signature(function).parameters.values()
    return [param for param in params if param.name not in ("spark", "password")]


def _get_parameter_type(param: inspect.Parameter) -> Any:
    """Return a parameter's annotated type, or its first member if it is a union."""
    annotation = param.annotation
    return get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation


def _add_option(
    options: ArgumentParser, param: inspect.Parameter, required: bool
) -> None:
    param_type = _get_parameter_type(param)
    converters = {
        timedelta: duration,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
    }
    if param.name == "script":
        kwargs = {"type": lambda path: Path(path).read_text("utf-8"), "metavar": "FILE"}
    elif param_type is bool:
        kwargs = {"action": "store_true"}
    elif get_origin(param_type) is Mapping:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    elif get_origin(param_type) is Sequence:
        (item_type,) = get_args(param_type)
        kwargs = {"type": converters.get(item_type, item_type), "nargs": "+"}
    elif issubclass(param_type, Enum):
        kwargs = {"type": param_type, "choices": list(param_type)}
    else:
        kwargs = {"type": converters.get(param_type, param_type)}
    flag = "--" + param.name.replace("_", "-")
    options.add_argument(flag, default=SUPPRESS, required=required, **kwargs)
