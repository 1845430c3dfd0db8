"""Extract card digits, ids and times from messages and staff comments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterdesk.functions.times import parse_timestamp_lenient
from afterdesk.rules import DAY_FIRST_FORMAT, DEFAULT_RULES

_DATETIME_PATTERN = r"\d\d\.\d\d(?:\.\d{4})?\p{IsWhite_Space}\d\d:\d\d:\d\d"

# Callback comment format is "<marker> в HH:MM": any three characters, then five for the time.
_CALLBACK_TIME_OFFSET = 3
_CLOCK_TIME_WIDTH = 5

# The lookarounds prevent matches inside dates and longer numbers.
_CLOCK_TIME_PATTERN = (
    r"(?<![0-9])(?<![0-9][.:])([01]?[0-9]|2[0-3])[:.]([0-5][0-9])(?!\.?[0-9])"
)


def card_digits_from_text(text: Column) -> Column:
    """Extract the first digit sequence, which is the card suffix in the standard SMS template."""
    return F.regexp_substr(text, F.lit("[0-9]+"))


def message_template(text: Column) -> Column:
    """Derive a message's template by replacing each digit sequence with ``#``."""
    return F.regexp_replace(text, "[0-9]+", "#")


def extract_datetime_text(text: Column) -> Column:
    """Extract the first substring matching ``dd.MM.yyyy HH:mm:ss`` or ``dd.MM HH:mm:ss``."""
    return F.regexp_substr(text, F.lit(_DATETIME_PATTERN))


def lacks_year(time_text: Column) -> Column:
    """Return whether a string from :func:`extract_datetime_text` has no year."""
    return F.length(time_text) == len("dd.MM HH:mm:ss")


def complete_year(
    time_text: Column, year: Column | int = DEFAULT_RULES.default_year
) -> Column:
    """Insert ``year`` into datetime strings that have no year, leaving others unchanged."""
    year_text = F.concat(F.lit("."), F.lpad(F.lit(year).cast("string"), 4, "0"))
    with_year = F.overlay(time_text, year_text, len("dd.MM") + 1, 0)
    return F.when(lacks_year(time_text), with_year).otherwise(time_text)


def parse_message_time(
    time_text: Column, year: Column | int = DEFAULT_RULES.default_year
) -> Column:
    """Parse an extracted datetime string into a timestamp, using ``year`` if it has none."""
    normalized = F.overlay(
        complete_year(time_text, year), F.lit(" "), DAY_FIRST_FORMAT.index(" ") + 1
    )
    return parse_timestamp_lenient(normalized, [DAY_FIRST_FORMAT])


def extract_callback_time(
    comment: Column, marker: str = DEFAULT_RULES.callback_marker
) -> tuple[Column, Column]:
    """Extract the hour and minute after the callback marker, without range validation."""
    time_text = F.trim(
        F.substring(comment, len(marker) + _CALLBACK_TIME_OFFSET + 1, _CLOCK_TIME_WIDTH)
    )
    is_parseable = time_text.rlike(r"\A[0-9]+:[0-9]+\z")
    hour = F.when(is_parseable, F.substring_index(time_text, ":", 1).try_cast("int"))
    minute = F.when(is_parseable, F.substring_index(time_text, ":", -1).try_cast("int"))
    return hour, minute


def parse_callback_time(
    comment: Column, marker: str = DEFAULT_RULES.callback_marker
) -> Column:
    """Parse the callback time as a minute of the day; null if no time is at the expected offset."""
    hour, minute = extract_callback_time(comment, marker)
    return hour * 60 + minute


def mentioned_minute(comment: Column) -> Column:
    """Parse a comment's first valid time, such as ``9:05`` or ``21.30``, as a minute of the day."""
    hour, minute = (
        F.regexp_extract(comment, _CLOCK_TIME_PATTERN, n).try_cast("int")
        for n in (1, 2)
    )
    return hour * 60 + minute


def comment_wording(comment: Column) -> Column:
    """Normalize a comment: lowercase it, replace numbers with ``#`` and strip punctuation."""
    return F.trim(
        F.regexp_replace(F.lower(message_template(comment)), r"[^\p{L}#]+", " ")
    )


def character_trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of ``text``, for typo-tolerant matching."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=(...))"), 1))


def last_cited_id(comment: Column, width: int = DEFAULT_RULES.key_width) -> Column:
    """Extract the last sequence of exactly ``width`` digits anywhere in a comment, as a bigint."""
    matches = F.regexp_extract_all(
        comment, F.lit(f"(?<![0-9])[0-9]{{{width}}}(?![0-9])"), 0
    )
    return F.try_element_at(matches, F.lit(-1)).try_cast("bigint")
