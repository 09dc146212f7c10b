"""CLI command registry and the ``@command`` decorator."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from wardlake.cli.options import INPUT_OPTIONS, Invocation

Action = Callable[[Invocation], None]


@dataclass(frozen=True)
class Command:
    """A command handler and the names of its required and optional CLI options."""

    run: Action
    required: list[str]
    optional: list[str]


COMMANDS: dict[str, Command] = {}


def command(required: str, optional: str = "") -> Callable[[Action], Action]:
    """Register a function as a CLI command. ``required`` and ``optional`` are space-separated option names."""

    def register(func: Action) -> Action:
        input_options = INPUT_OPTIONS.keys() & {*required.split(), *optional.split()}
        format_options = ["format", "multi-line"] if input_options else []
        COMMANDS[func.__name__.replace("_", "-")] = Command(
            func, required.split(), optional.split() + format_options
        )
        return func

    return register
