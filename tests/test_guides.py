"""Tests that the documentation covers every CLI job and query."""

import inspect
from pathlib import Path

from isotherm import jobs
from isotherm.catalog import QUERIES, get_public_functions

ROOT = Path(__file__).parent.parent


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    commands = [name.replace("_", "-") for name in get_public_functions(jobs)]
    assert [command for command in commands if f"`{command}`" not in readme] == []


def test_query_guide_matches_docstring_summaries():
    guide = (ROOT / "QUERIES.md").read_text(encoding="utf-8")
    assert [line for line in guide.splitlines() if line.startswith("| `")] == [
        f"| `{name}` | {inspect.getdoc(query).splitlines()[0]} |"
        for name, query in QUERIES.items()
    ]
