"""Expressions for labels and file names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the highest is the ideographic space, U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def matches_path(path: Column, pattern: str) -> Column:
    """Match a pattern with one ``*`` wildcard, in a form that supports Parquet filter pushdown."""
    prefix, suffix = pattern.split("*")
    return path.startswith(prefix) & path.endswith(suffix)


def extract_wildcard_match(path: Column, pattern: str) -> Column:
    """Extract the part of a matching path that corresponds to the ``*`` wildcard."""
    prefix, suffix = pattern.split("*")
    return F.substring(
        path, len(prefix) + 1, F.length(path) - len(prefix) - len(suffix)
    )


def clean_label(label: Column) -> Column:
    """Collapse double spaces in a single pass, so three become two, and trim whitespace."""
    return F.btrim(F.replace(label, F.lit("  "), F.lit(" ")), F.lit(_WHITESPACE))


def split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """Split at the first separator without trimming; the second part is null if there is none."""
    parts = F.split(text, rf"\Q{separator}\E", 2)
    return F.get(parts, 0), F.get(parts, 1)


def fold_code(code: Column) -> Column:
    """Trim spaces and uppercase ASCII letters so that mistyped codes can be recognized."""
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)
