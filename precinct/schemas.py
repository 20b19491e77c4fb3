"""Column lists of every table the warehouse reads or writes."""

from __future__ import annotations

# The data columns of a landing file, in the sorted order its header uses.
RAW_DATA_COLUMNS = [
    "arrest", "beat", "block", "case_number", "community_area", "date",
    "description", "district", "domestic", "fbi_code", "id", "iucr",
    "latitude", "location", "location_description", "longitude",
    "primary_type", "updated_on", "ward", "x_coordinate", "y_coordinate", "year",
]

# Landed rows carry the file they came from in front of the data columns.
LANDED_COLUMNS = ["file_path", "file_modified_at"] + RAW_DATA_COLUMNS

STAGE_COLUMNS = [
    "id", "case_number", "incident_timestamp", "incident_date", "incident_year",
    "crime_category", "crime_description", "location_description",
    "was_arrested", "is_domestic", "police_district", "ward", "community_area",
    "latitude", "longitude", "updated_on", "beat", "iucr", "fbi_code",
    "x_coordinate", "y_coordinate",
]

DIM_CRIME_TYPE_COLUMNS = [
    "crime_type_key", "crime_category", "crime_description", "fbi_code",
    "total_incidents", "first_seen_date", "last_seen_date", "is_violent_crime",
    "is_property_crime", "severity_level",
]

DIM_LOCATION_COLUMNS = [
    "location_key", "police_district", "community_area", "ward",
    "location_description", "avg_latitude", "avg_longitude", "total_incidents",
    "first_seen_date", "last_seen_date",
]

DIM_DATE_COLUMNS = [
    "date_key", "date", "year", "month", "day_of_month", "month_name",
    "month_name_short", "quarter", "year_quarter", "iso_year", "iso_week",
    "day_of_week_us", "day_name_short", "day_name", "is_weekend",
    "is_month_start", "is_month_end",
]

FACT_COLUMNS = [
    "crime_event_key", "id", "incident_date", "incident_year", "date_key",
    "location_key", "crime_type_key", "crime_category", "fbi_code",
    "location_description", "incident_count", "was_arrested", "is_domestic",
    "latitude", "longitude",
]

DAILY_MART_COLUMNS = [
    "date_key", "date", "year", "month", "year_quarter", "police_district",
    "community_area", "ward", "crime_type_key", "crime_category",
    "severity_level", "total_incidents", "violent_incidents",
    "property_incidents", "arrests", "domestic_incidents",
    "violent_incident_rate", "arrest_rate",
]

YEARLY_MART_COLUMNS = [
    "year", "police_district", "community_area", "ward", "total_event_rows",
    "total_incidents", "arrests", "domestic_incidents", "arrest_rate",
    "domestic_rate",
]

HISTORY_COLUMNS = ["scd_id"] + DIM_CRIME_TYPE_COLUMNS + ["updated_at", "valid_from", "valid_to"]

# The area of an incident: the three columns that identify a police area.
AREA_COLUMNS = ["police_district", "community_area", "ward"]

# The dimension columns whose change opens a new type-2 version.
TRACKED_TYPE_COLUMNS = ["crime_description", "severity_level", "is_violent_crime",
                        "is_property_crime"]

# The stored current incidents: staging columns, the file each row came from and its version.
CURRENT_SCHEMA = (
    "id string, case_number string, incident_timestamp timestamp_ntz, incident_date date, incident_year bigint, "
    "crime_category string, crime_description string, location_description string, was_arrested boolean, "
    "is_domestic boolean, police_district bigint, ward bigint, community_area bigint, latitude double, "
    "longitude double, updated_on timestamp_ntz, beat bigint, iucr string, fbi_code string, x_coordinate bigint, "
    "y_coordinate bigint, source_file string, source_modified_at timestamp_ntz")

MODEL_CHECK_SCHEMA = "model_name string, version string, column_name string, check_name string, failures bigint"

LEDGER_SCHEMA = ("file_path string, file_modified_at timestamp_ntz, loaded_at timestamp_ntz, "
                 "row_count bigint, status string, first_error string")

RUN_EVENT_SCHEMA = "event_id bigint, model_name string, event_type string, event_at timestamp_ntz"
