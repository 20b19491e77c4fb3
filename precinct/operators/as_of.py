"""Incidents with the crime-type version that was valid when they happened.

The history is keyed by crime type and grows with changes of types, not with incidents.
Its versions are gathered into one sorted array for each type and joined by key, so each
incident picks its version where it stands: no range join, and no sort of a type that
holds a large share of all incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.functions.keys import hash_key
from precinct.operators.staging import STAGED_INCIDENTS_SQL

_VERSION = ["scd_id", "severity_level", "is_violent_crime", "is_property_crime"]


def type_as_of(stage: DataFrame, history: DataFrame) -> DataFrame:
    """Add each incident's key and the version of its crime type valid at its time.

    A version is valid from valid_from up to, not at, valid_to. Where versions overlap, the
    one that began last counts, then the greatest scd_id. Incidents before the first
    version, of unknown types or without a time keep NULLs.
    """
    version = F.struct("valid_from", *_VERSION, "valid_to")
    versions = history.groupBy("crime_type_key").agg(F.collect_list(version).alias("versions"))
    at = F.col("incident_timestamp")
    valid = F.filter("versions", lambda v: (v["valid_from"] <= at) & (v["valid_to"].isNull() | (v["valid_to"] > at)))
    return (stage.select("id", "incident_timestamp", "crime_category", "fbi_code",
                         hash_key(F.col("crime_category"), F.col("fbi_code")).alias("crime_type_key"))
            .join(versions, "crime_type_key", "left").withColumn("version", F.array_max(valid))
            .select("id", "incident_timestamp", "crime_category", "fbi_code", "crime_type_key",
                    *[F.col(f"version.{c}") for c in _VERSION]))


TYPE_AS_OF_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS n, *,
                  upper(hex(md5(crime_category || '|' || fbi_code))) AS crime_type_key FROM ({STAGED_INCIDENTS_SQL}))
SELECT s.id, s.incident_timestamp, s.crime_category, s.fbi_code, s.crime_type_key,
       h.scd_id, h.severity_level, h.is_violent_crime, h.is_property_crime
FROM s LEFT JOIN crime_type_history h ON h.crime_type_key = s.crime_type_key
  AND h.valid_from <= s.incident_timestamp AND (h.valid_to IS NULL OR h.valid_to > s.incident_timestamp)
QUALIFY row_number() OVER (PARTITION BY s.n ORDER BY h.valid_from DESC, h.scd_id DESC) = 1
"""
