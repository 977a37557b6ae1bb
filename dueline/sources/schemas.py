"""Schema definitions, each an ordered mapping from column name to Spark type."""

from collections.abc import Mapping

type Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


ISSUE_FIELDS = {
    "id": "string",
    "issue_type": "string",
    "status": "string",
    "priority": "string",
}
ISSUE_LISTS = {
    "assignee": "array<struct<id: string, name: string, email: string>>",
    "timestamps": "array<struct<created_at: string, resolved_at: string>>",
}
# The fields required for scoring. All other fields are dropped before the Silver layer.
SCORED_RECORD = {**ISSUE_FIELDS, **ISSUE_LISTS}
FULL_RECORD = {
    "id": "string",
    "project": "string",
    "issue_type": "string",
    "status": "string",
    "priority": "string",
    "summary": "string",
    **ISSUE_LISTS,
}

ISSUES = {"record_no": "bigint", **FULL_RECORD}
ISSUE_UPDATES = {
    "update_id": "bigint",
    "updated_at": "timestamp",
    "received_at": "timestamp",
    "is_deleted": "boolean",
    **FULL_RECORD,
}
DELIVERY = {"file_id": "bigint", "file_name": "string", "exported_at": "timestamp"}
EXPORT_FILES = {**DELIVERY, "body": "string"}
HOLIDAYS = {
    "holiday_date": "string",
    "local_name": "string",
    "english_name": "string",
    "country_code": "string",
    "is_fixed": "boolean",
    "is_global": "boolean",
    "counties": "array<string>",
    "launch_year": "int",
    "holiday_types": "array<string>",
    "feed_year": "int",
}
HOLIDAY_FEED = {
    "fetch_id": "bigint",
    "country_code": "string",
    "feed_year": "int",
    "fetched_at": "timestamp",
    "payload": "string",
}
WORK_CALENDARS = {
    "project": "string",
    "country_code": "string",
    "county": "string",
    "time_zone": "string",
    "work_start_hour": "int",
    "work_end_hour": "int",
}
SLA_TARGETS = {
    "target_id": "bigint",
    "project": "string",
    "priority": "string",
    "valid_from": "date",
    "target_hours": "bigint",
}

FLAT_ISSUE = {
    **ISSUE_FIELDS,
    "assignee_id": "string",
    "assignee_name": "string",
    "assignee_email": "string",
    "created_at": "timestamp",
    "resolved_at": "timestamp",
}
# Silver and Gold grain: one row per record, assignee and resolved pair, so ``id`` is not unique.
SCORED_ISSUE = {
    **FLAT_ISSUE,
    "resolution_hours": "double",
    "resolution_days": "double",
    "sla_expected_hours": "bigint",
    "sla_met": "boolean",
}

_LIST_POSITIONS = {"assignee_pos": "int", "pair_pos": "int"}
# Composite keys for unnested rows of the issues table and the raw exports, respectively.
ROW_KEY = {"record_no": "bigint", **_LIST_POSITIONS}
EXPORT_ROW_KEY = {"file_name": "string", "record_pos": "int", **_LIST_POSITIONS}
# The lake key widens ``record_pos`` because its exports can have any number of records.
LAKE_ROW_KEY = {**EXPORT_ROW_KEY, "record_pos": "bigint"}
