"""Command-line options, derived from the keyword parameters of a job and their defaults."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Mapping

_PREFIX = "option_"


def key_and_value(text: str) -> tuple[str, str]:
    """Parse `KEY=VALUE` into a `(key, value)` tuple."""
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option for each parameter that defaults to a number, string, tuple of strings or dict of floats.

    Dataclass defaults are expanded recursively into their fields.
    """

    def add_arguments(defaults: Mapping[str, object]) -> None:
        for name, default in defaults.items():
            flag = f"--{name.replace('_', '-')}"
            common_kwargs = {
                "dest": _PREFIX + name,
                "metavar": "VALUE",
                "help": f"default: {default}",
            }
            if dataclasses.is_dataclass(default):
                add_arguments(vars(default))
            elif isinstance(default, str | int | float):
                parser.add_argument(flag, type=type(default), **common_kwargs)
            elif isinstance(default, tuple) and all(
                isinstance(item, str) for item in default
            ):
                parser.add_argument(flag, nargs="+", **common_kwargs)
            elif isinstance(default, dict) and all(
                isinstance(item, float) for item in default.values()
            ):
                parser.add_argument(
                    flag,
                    nargs="+",
                    type=_parse_named_amount,
                    **common_kwargs | {"metavar": "NAME=AMOUNT"},
                )

    add_arguments(_get_parameter_defaults(function))


def get_option_kwargs(
    args: argparse.Namespace, function: Callable
) -> dict[str, object]:
    """Build keyword arguments for `function` from the parsed options registered by `add_options`."""

    def resolve_overrides(defaults: Mapping[str, object]) -> dict[str, object]:
        overrides = {}
        for name, default in defaults.items():
            if dataclasses.is_dataclass(default):
                overrides[name] = dataclasses.replace(
                    default, **resolve_overrides(vars(default))
                )
            elif (value := getattr(args, _PREFIX + name, None)) is not None:
                overrides[name] = (
                    default | dict(value) if isinstance(default, dict) else value
                )
        return overrides

    return resolve_overrides(_get_parameter_defaults(function))


def _get_parameter_defaults(function: Callable) -> dict[str, object]:
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_named_amount(text: str) -> tuple[str, float]:
    name, amount = key_and_value(text)
    return name, float(amount)
