"""Input table names and schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

CHANGES = "status_changes"
CASES = "crm_cases"
MESSAGES = "sms_messages"
BLOCKS = "blocked_operations"
CALLS = "call_attempts"
UPLOADS = "export_files"

DAILY_EXPORTS = (CHANGES, CASES, MESSAGES, BLOCKS, CALLS)

COLUMN_TYPES: dict[str, dict[str, str]] = {
    CHANGES: {
        "src_order": "bigint",
        "pan": "string",
        "changed_at": "string",
        "new_status": "string",
        "comment": "string",
        "service": "string",
        "exported_at": "timestamp_ntz",
    },
    CASES: {
        "txn_id": "bigint",
        "card_state": "string",
        "fraud_flag": "string",
        "outcome": "string",
        "phone": "string",
        "masked_pan": "string",
        "auth_at": "string",
        "event_user": "string",
        "interaction_user": "string",
        "event_type": "string",
        "has_note": "string",
        "event_at": "timestamp_ntz",
        "interaction_at": "timestamp_ntz",
        "exported_at": "timestamp_ntz",
    },
    MESSAGES: {
        "phone": "string",
        "text": "string",
        "created_at": "timestamp_ntz",
        "gateway_state": "string",
        "exported_at": "timestamp_ntz",
    },
    BLOCKS: {
        "operation_id": "string",
        "phone": "string",
        "extra_phone": "string",
        "agent": "string",
        "fraud_status": "string",
        "blocked_at": "timestamp_ntz",
        "handled_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "comment": "string",
        "channel": "string",
        "amount": "decimal(14,2)",
        "exported_at": "timestamp_ntz",
    },
    CALLS: {
        "src_order": "bigint",
        "phone": "string",
        "agent": "string",
        "started_at": "timestamp_ntz",
        "dialing": "string",
        "failed": "int",
        "cancelled": "int",
        "exported_at": "timestamp_ntz",
    },
    UPLOADS: {
        "file_id": "bigint",
        "kind": "string",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "content": "binary",
    },
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def get_schema_ddl(table: str) -> str:
    """Return the schema of an input table as a DDL string."""
    return ", ".join(f"{name} {type_}" for name, type_ in COLUMN_TYPES[table].items())


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> None:
    """Fail fast with :class:`MissingColumnsError` if ``df`` is missing any of ``columns``."""
    actual_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table} lacks required columns: {', '.join(missing_columns)}"
        )
