"""CSV reports in a single-byte encoding, for the desk's legacy tools.

Spark reads and writes Windows-1251 only with a session-wide legacy flag. To avoid modifying the
caller's session, strings are translated to the Latin-1 characters with the same byte values and
written as Latin-1, which produces exactly the bytes of the target encoding.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from afterdesk.folders import Folder
from afterdesk.rules import YEAR_FIRST_FORMAT

REPORT_ENCODING = "windows-1251"

_PASSTHROUGH_ENCODING = "iso-8859-1"
_CSV_OPTIONS = {
    "header": True,
    "encoding": _PASSTHROUGH_ENCODING,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": YEAR_FIRST_FORMAT,
}


def _build_translation_table(encoding: str) -> tuple[str, str]:
    """Return a code page's non-ASCII characters and the Latin-1 characters with the same bytes."""
    native_chars = bytes(range(0x80, 0x100)).decode(encoding, errors="ignore")
    if not native_chars:
        raise ValueError(f"{encoding} is not a single-byte code page")
    return native_chars, native_chars.encode(encoding).decode(_PASSTHROUGH_ENCODING)


def _transform_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: transform(F.col(name)) for name in string_columns})


def write_csv_report(
    df: DataFrame, folder: Folder, name: str, encoding: str = REPORT_ENCODING
) -> None:
    """Overwrite the report ``name``, a folder of CSV files that each have a header.

    Each character that ``encoding`` cannot represent is replaced with a single ``?``. Nulls and
    empty strings are both written as empty fields.
    """
    native_chars, latin1_chars = _build_translation_table(encoding)

    def encode(col: Column) -> Column:
        return F.translate(
            F.regexp_replace(col, rf"[^\x00-\x7F{native_chars}]", "?"),
            native_chars,
            latin1_chars,
        )

    headers = [
        column.encode(encoding, "replace").decode(_PASSTHROUGH_ENCODING)
        for column in df.columns
    ]
    encoded_df = _transform_string_columns(df, encode).toDF(*headers)
    encoded_df.write.mode("overwrite").options(**_CSV_OPTIONS, emptyValue="").csv(
        (folder / name).path
    )


def read_csv_report(
    folder: Folder, name: str, schema: StructType, encoding: str = REPORT_ENCODING
) -> DataFrame:
    """Read a report written by :func:`write_csv_report`, failing on malformed records."""
    native_chars, latin1_chars = _build_translation_table(encoding)
    reader = folder.spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    df = reader.csv((folder / name).path)
    return _transform_string_columns(
        df, lambda col: F.translate(col, latin1_chars, native_chars)
    )
