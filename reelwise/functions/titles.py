"""Column expressions for parsing movie titles and genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_from_suffix(title: Column) -> Column:
    """Extract the release year for reports: four digits before the last character, else null."""
    return F.regexp_extract(F.right(title, F.lit(5)), r"(?s)\A([0-9]{4}).", 1).try_cast(
        "int"
    )


def year_from_pattern(title: Column) -> Column:
    """Extract the release year for the dashboard from the first ``(YYYY)`` in the title."""
    return F.regexp_extract(title, r"\(([0-9]{4})\)", 1).try_cast("int")


def title_search_key(title: Column) -> Column:
    """Build the poster lookup key: the text before the first ``(``, with whitespace trimmed.

    Uses a regex because ``trim`` strips only plain spaces, not tabs or non-breaking spaces.
    """
    base_title = F.substring_index(title, "(", 1)
    return F.regexp_extract(base_title, r"(?sU)\S(?:.*\S)?", 0)


def split_genres(genres: Column) -> Column:
    """Split a ``|``-delimited genre string, preserving empty and duplicate entries."""
    return F.split(genres, r"\|")


def has_genre(genres: Column, genre: str, match: str = "substring") -> Column:
    """Return whether the raw genre string matches ``genre`` as a ``substring`` or ``regex``.

    Matching is case-sensitive, and ``Action`` also matches ``Live-Action``.
    """
    if match == "substring":
        return genres.contains(genre)
    if match == "regex":
        return genres.rlike(genre)
    raise ValueError(f"match must be 'substring' or 'regex', not {match!r}")
