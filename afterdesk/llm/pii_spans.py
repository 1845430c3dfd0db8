"""Spans of text that may be personal data: certain ones, candidates, and what is known of each.

A span has a ``kind``, a ``start`` and an exclusive ``end``, in code points from 0. All patterns
match in linear time and without recursion, so no text is too long or too odd for them.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterdesk.llm.columns import bind_once, prefix_scan

_CONTEXT_CHARACTERS = 32


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn_sum(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        value = (F.ascii(F.substring(digits, -place, 1)) - ord("0")) * (2 - place % 2)
        return total + F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _passes_luhn(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & (_luhn_sum(digits) % 10 == 0)


def luhn_check_digit(start: Column) -> Column:
    """The digit that completes the start of a card number."""
    return F.pmod(-bind_once(F.concat(_digits(start), F.lit("0")), _luhn_sum), 10)


def _is_octet(part: Column) -> Column:
    return (part.try_cast("int") <= 255).eqNullSafe(True)


class Rule(NamedTuple):
    """A pattern whose matches are personal data whenever they pass ``check``."""

    pattern: str
    check: Callable[[Column], Column]

    def matches(self, text: Column) -> Column:
        return F.filter(
            _find_matches(text, self.pattern), lambda match: self.check(match["value"])
        )


RULES = {
    # A leftmost address starts where its run of characters does, or where the last match ended.
    "email": Rule(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": Rule(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: F.forall(F.split(value, r"\."), _is_octet),
    ),
    "card": Rule(
        r"[0-9](?:[ -]?[0-9])++", lambda value: bind_once(_digits(value), _passes_luhn)
    ),
    "phone": Rule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(9, 15),
    ),
}

_AT_PATTERN = r"(?: ?(?:@|[\[({]at[\])}]) ?)"
_DOT_PATTERN = r"(?: ?[\[({]dot[\])}] ?| dot )"
_DOMAIN_LABEL_PATTERN = r"[\p{L}0-9_-]{1,63}+"

# Loose patterns, each with the kind of data that it proposes. Their matches may overlap.
CANDIDATE_PATTERNS = (
    (
        "other_email",
        rf"(?i)(?<![\p{{L}}0-9._+-])[\p{{L}}0-9._+-]{{1,64}}+"
        rf"(?:{_AT_PATTERN}{_DOMAIN_LABEL_PATTERN}(?:(?:{_DOT_PATTERN}|\.){_DOMAIN_LABEL_PATTERN}){{1,6}}| at {_DOMAIN_LABEL_PATTERN}(?:{_DOT_PATTERN}{_DOMAIN_LABEL_PATTERN}){{1,6}})",
    ),
    (
        "other_ip",
        r"(?<![\w:])(?=[A-Fa-f:]{0,39}[0-9])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}\b",
    ),
    (
        "other_phone",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{3,4}[ .-]?\d{3,4}\b",
    ),
    ("other_phone", r"\b0\d(?:[ .-]\d\d){4}\b"),
    ("account", r"\b\d{8,19}\b"),
    ("account", r"\b\d{4}(?:[ .-]\d{4,6}){2,3}\b"),
    ("account", r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b"),
    ("national_id", r"\b\d{3}[ -]?\d\d[ -]?\d{4}\b"),
    ("birth_date", r"\b(?:\d\d?[./]\d\d?[./]\d{4}|\d{4}-\d\d-\d\d)\b"),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+={0,2}"),
)

CANDIDATE_KINDS = tuple(dict.fromkeys(kind for kind, _ in CANDIDATE_PATTERNS))
KINDS = (*RULES, *CANDIDATE_KINDS)

# Every match of a rule or generator contains one of these, so other texts need a single scan.
_PREFILTER_PATTERN = r"[0-9@]|[\[({][Aa][Tt]|[ \[({][Dd][Oo][Tt]"

# Features count the matches of these patterns in a candidate, before it and after it.
_FORMAT_FEATURE_PATTERNS = (
    *(
        r"\d",
        r"\p{Ll}",
        r"\p{Lu}",
        "[g-zG-Z]",
        " ",
        r"\.",
        "-",
        ":",
        "/",
        "_",
        r"[(\[{]",
        "@",
    ),
    *(r"\A\+", r"\A0", r"\d+", r"\p{Ll}\p{Lu}|\p{L}\d", "::"),
)
# Each group of cue words is English first, then German, French and Spanish.
_LEFT_CONTEXT_PATTERNS = (
    r"(?iu)\b(?:call|phone|tel|mobile|cell|fax|whatsapp|contact|e-?mail|write"
    r"|rufnummer|handynummer|kontakt|tél|appel|courriel|móvil|llame|correo)",
    r"(?iu)\b(?:card|visa|mastercard|amex|account|acct|iban|bank"
    r"|(?:kredit)?karte|konto|carte|compte|tarjeta|cuenta)",
    r"(?iu)\b(?:ssn|social security|taxpayer|national id|passport"
    r"|ausweis|reisepass|steuernummer|sécurité sociale|passeport|seguridad social|pasaporte)",
    r"(?iu)\b(?:born|birth|dob\b|geboren|geburts|née? le\b|naissance|naci[dóm])",
    r"(?iu)token|secret|passw|bearer|(?<![a-z])key\b|apikey"
    r"|kennwort|schlüssel|mot de passe|contraseña",
    r"(?iu)\b(?:order|invoice|isbn|serial|tracking|part|sku|version|build|ticket|timestamp"
    r"|bestellung|rechnung|seriennummer|commande|facture|pedido|factura)\b",
    r"(?iu)\b(?:commit|sha\d*|md5|checksum|hash|uuid|revision|prüfsumme)\b",
    r"(?iu)\b(?:price|total|population|published|updated|years"
    r"|preis|veröffentlicht|prix|publié le|precio|publicado)\b|[$€£]\z",
    r"[=:] ?[\"']?\z",
    r"\d[.,/-]\z",
    r"\w[./]\z",
)
_RIGHT_CONTEXT_PATTERNS = (
    r"\A[.,/-]\d",
    r"(?i)\A ?(?:usd|eur|km|kg|ms|bytes|people|views)\b",
    r"\A\.\p{L}",
)


def _find_matches(text: Column, pattern: str) -> Column:
    """The leftmost matches, with ``start``, ``end``, ``value``, ``before`` and ``after``.

    No function gives the positions of all matches, so they are summed up from the lengths of the
    matches and of the gaps between them.
    """

    def locate(cut: Column) -> Column:
        values, gaps = cut["values"], cut["gaps"]

        def describe(end: Column, at: Column) -> Column:
            return F.struct(
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                values[at].alias("value"),
                F.right(gaps[at], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[at + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, lambda x, y: x + y), describe)

    def cut_out(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return F.struct(values.alias("values"), gaps.alias("gaps"))

    return bind_once(
        bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), cut_out), locate
    )


def _collect_matches(text: Column, matches: list[tuple[str, Column]]) -> Column:
    """The matches of all kinds in one array, each as ``kind`` and ``match``."""

    def labelled(kind: str, found: Column) -> Column:
        return F.transform(
            found, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("match"))
        )

    gathered = F.concat(*[labelled(*pair) for pair in matches])
    return F.when(text.rlike(_PREFILTER_PATTERN), gathered).otherwise(F.array())


def _build_span(found: Column, *more: Column) -> Column:
    bounds = [found["match"][name].alias(name) for name in ("start", "end")]
    return F.struct(found["kind"].alias("kind"), *bounds, *more)


def find_rule_spans(text: Column) -> Column:
    """The spans that ``RULES`` find, by kind and then start. A failing match is not tried again."""
    checked = [(kind, rule.matches(text)) for kind, rule in RULES.items()]
    return F.transform(
        _collect_matches(text, checked), lambda found: _build_span(found)
    )


def find_candidate_spans(text: Column) -> Column:
    """The spans that ``GENERATORS`` propose, each with its ``features``."""

    def features(found: Column) -> Column:
        match = found["match"]
        patterns = {
            "value": _FORMAT_FEATURE_PATTERNS,
            "before": _LEFT_CONTEXT_PATTERNS,
            "after": _RIGHT_CONTEXT_PATTERNS,
        }
        counts = [
            F.regexp_count(match[part], F.lit(p))
            for part in patterns
            for p in patterns[part]
        ]
        kinds = [found["kind"] == kind for kind in CANDIDATE_KINDS]
        luhn = bind_once(_digits(match["value"]), _passes_luhn)
        values = [*kinds, F.length(match["value"]), luhn, *counts]
        return F.array(*[value.cast("double") for value in values]).alias("features")

    proposed = _collect_matches(
        text,
        [(kind, _find_matches(text, pattern)) for kind, pattern in CANDIDATE_PATTERNS],
    )
    return F.transform(proposed, lambda found: _build_span(found, features(found)))
