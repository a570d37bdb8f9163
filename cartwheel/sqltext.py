"""DuckDB statements stating what some queries return, kept beside their code.

Each ``<name>.sql`` file computes the result of the query of that name over the
landed tables registered as views; the test suite runs both and compares.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def available() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def load(name: str) -> str:
    return available()[name].read_text()
