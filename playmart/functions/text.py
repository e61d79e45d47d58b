"""Helpers for normalizing names and titles and parsing strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    reflect,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)


def normalize_text(text: Column | str) -> Column:
    """Lowercase, trim and collapse repeated spaces. Accents and Unicode normalization form are preserved."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def normalize_and_strip_accents(text: Column | str) -> Column:
    """Normalize text and strip accents, giving the same result for every Unicode normalization form."""
    normalized = normalize_text(text)
    stripped = reflect(
        lit("org.apache.commons.lang3.StringUtils"), lit("stripAccents"), normalized
    )
    return when(normalized.isNotNull(), stripped)


def strip_version_suffix(title: Column | str) -> Column:
    """Remove a version suffix such as ``(Live)`` or ``- Radio Edit`` from a title."""
    return regexp_replace(title, r" (\([^()]*\)|\[[^\[\]]*\]|- .*)\z", "")


def strip_featured_artists(artist: Column | str) -> Column:
    """Remove featured artists from an artist credit."""
    return regexp_replace(artist, r"(?i) \(?(feat\.?|ft\.?|featuring) .*\z", "")


def parent_directory(path: Column | str) -> Column:
    """Return the path up to its last slash, or an empty string if it has none."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def extract_device(user_agent: Column | str) -> Column:
    """Extract the first item in a user agent's first parentheses, defaulting to ``unknown``."""
    device = regexp_extract(user_agent, r"\(([^;)]*)", 1)
    return when(device != "", device).otherwise("unknown")


def sql_string(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
