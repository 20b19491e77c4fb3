"""Crime-type classes: violent, property and severity.

Rules test the upper-cased category, untrimmed; anything else, or NULL, is
neither violent nor property and has severity LOW.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-cased categories counted as violent crime.
VIOLENT_CATEGORIES = [
    "HOMICIDE", "CRIM SEXUAL ASSAULT", "KIDNAPPING", "BATTERY", "ASSAULT",
    "ROBBERY", "OFFENSE INVOLVING CHILDREN",
]

# Upper-cased categories counted as property crime.
PROPERTY_CATEGORIES = [
    "ROBBERY", "ARSON", "BURGLARY", "MOTOR VEHICLE THEFT", "CRIMINAL DAMAGE",
    "THEFT", "DECEPTIVE PRACTICE",
]

# Severity bands, tested in this order; the first band that lists the
# upper-cased category wins, and every other category is LOW.
SEVERITY_BANDS = [
    ("CRITICAL", ["HOMICIDE", "CRIM SEXUAL ASSAULT", "KIDNAPPING"]),
    ("HIGH", ["BATTERY", "ASSAULT", "ROBBERY", "ARSON"]),
    ("MEDIUM", ["OFFENSE INVOLVING CHILDREN", "BURGLARY", "MOTOR VEHICLE THEFT",
                "CRIMINAL DAMAGE"]),
]

SEVERITY_LEVELS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]


def _listed(category: Column, values: list[str]) -> Column:
    return F.coalesce(F.upper(category).isin(values), F.lit(False))


def is_violent(category: Column) -> Column:
    return _listed(category, VIOLENT_CATEGORIES)


def is_property(category: Column) -> Column:
    return _listed(category, PROPERTY_CATEGORIES)


def severity(category: Column) -> Column:
    expr = None
    for level, values in SEVERITY_BANDS:
        test = F.upper(category).isin(values)
        expr = F.when(test, F.lit(level)) if expr is None else expr.when(test, F.lit(level))
    return expr.otherwise(F.lit("LOW"))
