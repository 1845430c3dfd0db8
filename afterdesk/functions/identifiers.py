"""Normalize the phones, names, masked card numbers and ids used as join keys across exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterdesk.rules import DEFAULT_RULES


def normalize_phone(phone: Column, width: int = DEFAULT_RULES.phone_width) -> Column:
    """Keep the last ``width`` characters to drop a ``+7`` or ``8`` prefix. Punctuation is kept."""
    return F.right(phone.cast("string"), F.lit(width))


def phone_digits(phone: Column, width: int = DEFAULT_RULES.phone_width) -> Column:
    """Strip non-digits and return the last ``width`` digits, or null if there are fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= width, normalize_phone(digits, width))


def is_full_phone(phone: Column, width: int = DEFAULT_RULES.phone_width) -> Column:
    """Return whether a normalized phone is a full number rather than an extension or text."""
    return phone.rlike(rf"\A[0-9]{{{width}}}\z")


def strip_agent_prefix(
    agent: Column, width: int = DEFAULT_RULES.agent_prefix_width
) -> Column:
    """Remove the line-number prefix that the telephony system adds to an agent's name."""
    return F.substr(agent, F.lit(width + 1))


def comparable_name(name: Column) -> Column:
    """Normalize a name: lowercase it, remove spaces and periods, and map 'ё' to 'е'."""
    return F.translate(F.lower(name), "ё .", "е")


def card_digits_from_mask(mask: Column) -> Column:
    """Extract the trailing digits of a card number masked as ``999900***1234`` or ``***1234``."""
    return F.when(F.length(mask) > 8, F.substring(mask, 10, 4)).otherwise(
        F.substring(mask, 4, 5)
    )


def card_last_four(card_number: Column) -> Column:
    """Return the last four characters of a full or masked card number."""
    return F.right(card_number, F.lit(4))


def parse_digits(text: Column, data_type: str = "bigint") -> Column:
    """Cast a digits-only string to ``data_type``. Signs, spaces and overflow yield null."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type))


def parse_txn_id(key: Column) -> Column:
    """Parse a key extracted from a comment as a transaction id, ignoring surrounding spaces."""
    return parse_digits(F.trim(key))
