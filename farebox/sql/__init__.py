"""Plain SQL statements of what several reports compute, over the input
tables registered as views under their own names. They state the reports'
results independently of the DataFrame code and serve as its reference in
tests."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The text of ``{name}.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
