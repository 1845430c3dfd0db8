"""Column mappings and parsing options for each kind of uploaded file."""

from dataclasses import dataclass

from afterdesk.schemas import BLOCKS, CALLS, CASES, CHANGES, MESSAGES

TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """Mapping from an export column to a table column.

    Attributes:
        name: Column name in the loaded table.
        source: Source header or zero-based position. When several fields of a layout share a
            header, they are matched to its occurrences from left to right.
        type: Spark data type. Values that cannot be cast become null.
        required: Whether a file missing this header is rejected.
        kept: Whether the column is loaded, rather than only checked for presence.
    """

    name: str
    source: str | int
    type: str = "string"
    required: bool = True
    kept: bool = True


@dataclass(frozen=True)
class Layout:
    """Schema and parsing options for one kind of export file.

    Attributes:
        table: Name of the target table.
        format: ``csv`` or ``xlsx``.
        fields: The known columns.
        header_row: One-based number of the CSV record or sheet row that holds the headers.
        footer_rows: Number of totals rows at the end of each file.
        has_further_columns: Whether extra (unknown) columns with a header are also decoded.
        ignored_positions: Zero-based positions that are never treated as extra columns.
        keeps_other_columns: Whether extra column values are loaded as a map keyed by header.
        null_texts: Strings that are treated as null.
        encoding: Character encoding of a CSV file.
        separator: Field separator of a CSV file.
    """

    table: str
    format: str
    fields: tuple[Field, ...]
    header_row: int = 1
    footer_rows: int = 0
    has_further_columns: bool = True
    ignored_positions: tuple[int, ...] = ()
    keeps_other_columns: bool = False
    null_texts: frozenset[str] = frozenset({"", "NA", "N/A", "NULL"})
    encoding: str = "windows-1251"
    separator: str = ";"

    @property
    def kept_fields(self) -> list[Field]:
        return [field for field in self.fields if field.kept]

    @property
    def schema(self) -> str:
        """The schema of the loaded table as a DDL string."""
        known_columns = [f"{field.name} {field.type}" for field in self.kept_fields]
        extra_columns = (
            ["other_columns map<string, string>"] if self.keeps_other_columns else []
        )
        return ", ".join(
            ["file_id bigint", "row_no bigint", *known_columns, *extra_columns]
        )


# Headers as exported by the card processor, SMS gateway, CRM, online bank and telephony system.
LAYOUTS = {
    "status": Layout(
        CHANGES,
        "csv",
        (
            Field("pan", "PAN"),
            Field("changed_at", "Дата изменения", TIMESTAMP_TYPE),
            Field("new_status", "Новое значение статуса"),
            Field("comment", "Комментарий"),
            Field("service", "Сервис", kept=False),
        ),
    ),
    "sms": Layout(
        MESSAGES,
        "csv",
        (
            Field("phone", "Телефон"),
            Field("text", "Текст"),
            Field("created_at", "Дата создания", TIMESTAMP_TYPE),
        ),
        ignored_positions=(3,),
    ),
    "case": Layout(
        CASES,
        "xlsx",
        (
            Field("txn_id", "UTRNNO", "bigint"),
            Field("card_state", "Состояние карты после обработки"),
            Field("fraud_flag", "Признак мошенничества"),
            Field("outcome", "Типовой результат"),
            Field("phone", "Телефон"),
            Field("masked_pan", "MaskPAN"),
            Field("event_type", "Тип события", kept=False),
            Field("has_note", "Наличие примечания", kept=False),
            Field("event_at", "Дата/время", TIMESTAMP_TYPE, kept=False),
            Field("interaction_at", "Дата/время", TIMESTAMP_TYPE, kept=False),
            Field("auth_at", "Дата/время", TIMESTAMP_TYPE),
            Field("event_user", "Пользователь"),
            Field("interaction_user", "Пользователь"),
        ),
        header_row=2,
    ),
    "block": Layout(
        BLOCKS,
        "xlsx",
        (
            Field("operation_id", "НОМЕР ОПЕРАЦИИ"),
            Field("phone", "ОСНОВНОЙ НОМЕР"),
            Field("extra_phone", "ДОПОЛНИТЕЛЬНЫЕ НОМЕРА"),
            Field("agent", "ФИО СОТРУДНИКА, совершившего первичную обработку"),
            Field("fraud_status", "ИСХОДНЫЙ ФРОД-СТАТУС"),
            Field("blocked_at", "ВРЕМЯ БЛОКИРОВКИ", TIMESTAMP_TYPE),
            Field("handled_at", "ВРЕМЯ ПЕРВИЧНОЙ ОБРАБОТКИ", TIMESTAMP_TYPE),
            Field("closed_at", "ВРЕМЯ ЗАВЕРШЕНИЯ ОБРАБОТКИ", TIMESTAMP_TYPE),
            Field("comment", "Первичный комментарий"),
            Field("channel", "КАНАЛ", required=False),
            Field("amount", "СУММА", "decimal(14,2)", required=False),
        ),
        keeps_other_columns=True,
    ),
    "call": Layout(
        CALLS,
        "xlsx",
        (
            Field("phone", 0, required=False),
            Field("agent", 1, required=False),
            Field("started_at", 2, TIMESTAMP_TYPE, required=False),
            Field("dialing", 6, required=False),
            Field("failed", 16, "int", required=False),
            Field("cancelled", 22, "int"),
        ),
        header_row=3,
        footer_rows=1,
        has_further_columns=False,
    ),
}
