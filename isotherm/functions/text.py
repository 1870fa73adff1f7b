"""Text operations with no Spark built-in, implemented as pandas UDFs over Arrow batches."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TOKEN = re.compile(
    r'"(?:[^"\\]+|\\.)*"|\{\s*\}|\[\s*\]|[{}\[\],:]|[^\s{}\[\],:]+'
)
_INDENT = " " * 4
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
    int: "integer",
    float: "fraction",
}


def pretty_print_json(name: str) -> Column:
    """Pretty-print valid JSON with a four-space indent, preserving string and number literals."""
    return _apply_string_udf(_indent_json, name)


def json_shape(name: str) -> Column:
    """Return the distinct [path, type] pairs in a JSON object as a sorted JSON array.

    Paths join field names with "." and append "[]" for array elements. Input that is not a JSON
    object produces an empty array.
    """
    return _apply_string_udf(_extract_shape, name)


def normalize_name(name: str) -> Column:
    """Trim spaces from a name, normalize it to Unicode NFC and lowercase it."""
    return _apply_string_udf(_normalize_text, name)


def _apply_string_udf(func: Callable[[str], str], name: str) -> Column:
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(func, na_action="ignore")

    return F.pandas_udf(apply, "string")(name)


def _normalize_text(name: str) -> str:
    return unicodedata.normalize("NFC", name.strip(" ")).lower()


def _indent_json(text: str) -> str:
    parts, depth = [], 0
    for token in _JSON_TOKEN.findall(text):
        if token in ("{", "["):
            depth += 1
            parts.append(f"{token}\n{_INDENT * depth}")
        elif token in ("}", "]"):
            depth -= 1
            parts.append(f"\n{_INDENT * depth}{token}")
        elif token == ",":
            parts.append(f",\n{_INDENT * depth}")
        else:
            parts.append(": " if token == ":" else token)
    return "".join(parts)


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _extract_shape(text: str) -> str:
    try:
        document = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        document = None
    path_types = set()
    stack = list(document.items()) if isinstance(document, dict) else []
    while stack:
        path, value = stack.pop()
        path_types.add((path, _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", item) for key, item in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", item) for item in value)
    return json.dumps(sorted(path_types))
