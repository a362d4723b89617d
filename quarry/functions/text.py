"""String expressions: trimming, dotted category levels, artist lists, years."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around text fields: space, tab, line breaks, form feed.
OUTER_SPACE = " \t\n\r\f\u000b"


def trimmed(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(OUTER_SPACE))


def category_level(code: Column | str, level: int) -> Column:
    """Part ``level`` (1-based) of a dotted category code.

    Split at each ``.`` exactly as written; a missing part is ``''`` and a null
    code gives null. Parts after the requested one are ignored.
    """
    return F.split_part(_col(code), F.lit("."), F.lit(level))


def artist_list(artists: Column | str) -> Column:
    """Parse an artist list literal such as ``['Ana Lo', 'Mi Ra']``.

    The rule: delete every ``[``, ``]`` and apostrophe, then split at each
    ``", "``. ``'[]'`` becomes one empty string, double quotes stay, and a name
    that holds ``", "`` is split in two; names with apostrophes lose them. A
    null list stays null.
    """
    return F.split(F.regexp_replace(_col(artists), r"[\[\]']", ""), ", ", -1)


def release_year(release_date: Column | str) -> Column:
    """First four characters of a release date as an int, else null.

    ``'1987-05-01'`` gives 1987 and ``'0000'`` gives 0; a null, shorter or
    non-digit prefix gives null.
    """
    prefix = F.substring(_col(release_date), 1, 4)
    return F.when(prefix.rlike(r"^[0-9]{4}$"), prefix.cast("int"))


def space_split(text: Column | str) -> Column:
    """Split text at every single space U+0020, keeping empty pieces."""
    return F.split(_col(text), " ", -1)
