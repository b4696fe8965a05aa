"""Helpers that expose functions as CLI subcommands, with their parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tickertone.session import build_session

log = logging.getLogger("tickertone")

# A function that takes a SparkSession followed by the command's options.
Command = Callable[..., None]


def add_command(
    add_parser: Callable[..., argparse.ArgumentParser],
    command: Command,
    options: Mapping[str, Mapping[str, Any]],
) -> None:
    """Register a function as a subcommand. ``options`` maps parameters to ``argparse`` settings."""
    name = command.__name__.replace("_", "-")
    parser = add_parser(name, help=command.__doc__, description=command.__doc__)
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=is_required,
            default=None if is_required else parameter.default,
            **options[parameter.name],
        )


def run_command(
    command: Command, options: Mapping[str, Any], *error_types: type[Exception]
) -> int:
    """Run a command and return the exit status.

    File-exists, file-not-found and Spark errors, plus ``error_types``, are logged without a traceback.
    """
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        command(SparkSession.getActiveSession() or build_session(), **options)
    except (FileExistsError, FileNotFoundError, PySparkException, *error_types) as exc:
        log.error("%s", exc)
        return 1
    return 0
