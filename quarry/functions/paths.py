"""Region and date of a call-log delivery, read from its file path.

A delivery is a file at ``.../<region>/<yyyy-MM-dd>.csv``. Anything else in
the landing folder (``.csv.tmp`` leftovers, ``_SUCCESS`` or ``readme.txt``
markers, names that are not real dates) is not a delivery and gets nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delivery_date(path: Column | str) -> Column:
    """Date named by a delivery's file name; null if not a delivery.

    The file name must be exactly ``yyyy-MM-dd.csv`` with a real date, under
    a non-empty folder. Plain string slicing, no regular expression: this
    runs once per line of every delivered file.
    """
    p = _col(path)
    name = F.substring_index(p, "/", -1)
    folder = F.substring_index(F.substring_index(p, "/", -2), "/", 1)
    shaped = (F.length(name) == 14) & name.endswith(".csv") & (F.instr(p, "/") > 0) & (folder != "")
    return F.when(shaped, F.try_to_date(F.substring(name, 1, 10), "yyyy-MM-dd"))


def delivery_region(path: Column | str) -> Column:
    """Folder name above a delivery's file, as written; null if not a delivery."""
    p = _col(path)
    folder = F.substring_index(F.substring_index(p, "/", -2), "/", 1)
    return F.when(delivery_date(p).isNotNull(), folder)
