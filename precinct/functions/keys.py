"""Surrogate keys of the dimensions.

A key is the hex text of the bytes of the lower-case hex MD5 of its parts
joined by ``|``: 64 characters. ``concat`` is used on purpose, so a NULL part
that is not replaced makes the whole key NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def hash_key(*parts: Column) -> Column:
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(KEY_SEPARATOR))
        pieces.append(part)
    return F.hex(F.md5(F.concat(*pieces)))


def crime_type_key(category: Column, fbi_code: Column) -> Column:
    """Key of a crime type; a NULL code counts as empty, a NULL category gives NULL."""
    return hash_key(category, F.coalesce(fbi_code, F.lit("")))


def location_key(district: Column, community_area: Column, ward: Column) -> Column:
    """Key of a police area from its three numbers as plain decimal text."""
    return hash_key(*(F.coalesce(c.cast("string"), F.lit(""))
                      for c in (district, community_area, ward)))
