"""Synthetic annotated sentences for training a PII detector when no labelled data is available.

All values are generated from templates: PII in common formats, and hard negatives (harmless
numbers and codes) that differ from it only by a check digit or the surrounding context.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterdesk.llm.columns import bind_once
from afterdesk.llm.pii_spans import luhn_check_digit

# In a template, each of these placeholders is replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": "0123456789",
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "*": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
# Trailing template placeholders for a valid and an invalid Luhn check digit, respectively.
_RIGHT_DIGIT, _WRONG_DIGIT = "!", "?"

_PHONE_TEMPLATES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "0## #### ####",
)
_CARD_TEMPLATES = (
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
_VALID_CARD_TEMPLATES = tuple(
    card[:-1] + _RIGHT_DIGIT for card in (*_CARD_TEMPLATES, "####.####.####.####")
)
_INVALID_CARD_TEMPLATES = tuple(
    card[:-1] + _WRONG_DIGIT for card in _VALID_CARD_TEMPLATES
)
_NUMBER_TEMPLATES = tuple("#" * length for length in range(8, 14))
_DATE_TEMPLATES = ("1#.0#.19##", "0#/2#/19##", "19##-0#-1#", "#/1#/200#")
_DIGEST_TEMPLATES = ("%" * 32, "%" * 40, "%" * 64, "&" * 32, "&" * 40)
_API_KEY_TEMPLATES = ("*" * 24, "*" * 40, "~~_" + "*" * 32, "*" * 43 + "=")

# Entries are (PII kind or "" for negatives, value templates, phrases with "{}" for the value).
_PATTERNS = (
    (
        "other_email",
        (
            "~~~~ at ~~~~~ dot com",
            "~~~.~~~~[at]~~~~[dot]org",
            "~~~## (at) ~~~.net",
            "~~é@~~~~.fr",
        ),
        ("{}", "write to {}", "Email: {}"),
    ),
    (
        "other_email",
        ("~~~~.##@~~~~#.~~~~~~.com", "~~~~ @ ~~~~~.com"),
        ("{}", "contact {}"),
    ),
    ("", ("~~~~~@#.##.#", "~~~~@2x.png", "## @ #.##"), ("{}", "install {}")),
    (
        "other_ip",
        ("2###:%%%%::%%%%:%%%", "2###" + ":%%%%" * 7, "fe80::%%%%", "#&" + ":&&" * 5),
        ("{}", "logged in from {}"),
    ),
    ("", ("1#:3#:0#", "#:##:##", "#:#:#", "0#:2#:4#:1#"), ("{}", "it starts {}")),
    (
        "other_phone",
        (*_PHONE_TEMPLATES, "+# (###) ###-####", "+## ## #### ####"),
        ("{}", "{}.", "call {}"),
    ),
    (
        "other_phone",
        ("#" * 10, "0" + "#" * 10, "### ### ####"),
        ("Tel: {}", "my mobile is {}"),
    ),
    (
        "",
        ("###-###-####", "### ### ####", "###-##-####"),
        ("part {}", "Order no. {}", "SKU: {}"),
    ),
    ("", ("## ### ###", "###.###.###"), ("{}", "a population of {}", "{} EUR", "#.{}")),
    ("", ("1##.2##.1##",), ("{}.##", "##.{}")),
    ("account", _VALID_CARD_TEMPLATES, ("{}", "{}.", "card {}")),
    ("account", _INVALID_CARD_TEMPLATES, ("card {}", "paid by Visa {}")),
    ("", _INVALID_CARD_TEMPLATES, ("{}", "{}.")),
    ("account", _NUMBER_TEMPLATES, ("account {}", "Bank acct: {}")),
    (
        "account",
        ("^^## #### #### #### #### ##", "^^##^^^^" + "#" * 14),
        ("{}", "IBAN {}"),
    ),
    ("", _CARD_TEMPLATES, ("tracking number {}", "Serial: {}", "order {}")),
    (
        "",
        ("#" * 15, "#" * 16, "#" * 10),
        ("#.{}", "timestamp {}", "https://~~~~.org/{}"),
    ),
    ("", _NUMBER_TEMPLATES, ("{}", "{} bytes", "ISBN {}", "invoice {}", "${}")),
    ("", ("19## 19## 20## 20##", "19## 20## 20##"), ("the years {}",)),
    ("national_id", ("###-##-####",), ("{}", "{}.", "SSN {}")),
    (
        "national_id",
        ("#" * 9, "### ## ####"),
        ("SSN: {}", "passport no. {}", "taxpayer id {}"),
    ),
    ("birth_date", _DATE_TEMPLATES, ("born on {}", "DOB: {}", "date of birth {}")),
    ("", _DATE_TEMPLATES, ("{}", "published {}", "Updated: {}")),
    (
        "secret",
        (*_DIGEST_TEMPLATES, *_API_KEY_TEMPLATES),
        ("token: {}", 'API_KEY = "{}"', "Bearer {}", "password={}"),
    ),
    ("secret", _API_KEY_TEMPLATES, ("{}",)),
    (
        "",
        (*_DIGEST_TEMPLATES, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
        ("{}", "commit {}", "sha256: {}"),
    ),
    (
        "",
        (
            "~~~~-~~~~~~-~~-~~~~~-20##",
            "~~~~/~~~~~/20##/~~~~~~",
            "~~~~_~~~~~~~_~~~~~~_v#",
        ),
        ("{}",),
    ),
)

_FILLERS = (
    "",
    "and",
    "Then,",
    "it was",
    "see below.\n",
    "here:",
    "|",
    "für uns",
    "et voilà !",
)


def _choose_by_hash(options: Column, *keys: Column | str) -> Column:
    return options[F.pmod(F.xxhash64(*keys), F.size(options)).cast("int")]


def _fill_template(template: Column, salt: str) -> Column:
    alphabets = [F.split(F.lit(alphabet), "") for alphabet in _ALPHABETS.values()]
    alphabet_map = F.map_from_arrays(F.lit(list(_ALPHABETS)), F.array(*alphabets))

    def fill_placeholder(char: Column, i: Column) -> Column:
        return F.coalesce(
            _choose_by_hash(F.try_element_at(alphabet_map, char), "id", F.lit(salt), i),
            char,
        )

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def _with_check_digit(value: Column) -> Column:
    prefix = F.left(value, F.length(value) - 1)
    digit_offset = F.when(value.endswith(_RIGHT_DIGIT), 0).when(
        value.endswith(_WRONG_DIGIT), 1 + F.pmod(F.xxhash64(prefix), 9)
    )
    return F.coalesce(
        F.concat(
            prefix, ((digit_offset + luhn_check_digit(prefix)) % 10).cast("string")
        ),
        value,
    )


def generate_synthetic_annotations(
    spark: SparkSession, num_sentences: int
) -> DataFrame:
    """Deterministically generate ``num_sentences`` rows of ``text`` and labelled ``spans``."""
    templates = [
        f"{kind}\t{value_template}\t" + phrase.replace("{}", "\t")
        for kind, value_templates, phrases in _PATTERNS
        for value_template in value_templates
        for phrase in phrases
    ]
    fields = F.split(
        F.split(F.lit("\n".join(templates)), "\n")[F.col("id") % len(templates)], "\t"
    )
    prefix, suffix = (
        _choose_by_hash(F.lit(list(_FILLERS)), "id", F.lit(salt)) for salt in (0, 1)
    )
    parts_df = spark.range(num_sentences).select(
        fields[0].alias("kind"),
        F.concat_ws(" ", prefix, _fill_template(fields[2], "before")).alias("before"),
        bind_once(_fill_template(fields[1], "value"), _with_check_digit).alias("value"),
        F.concat_ws(" ", _fill_template(fields[3], "after"), suffix).alias("after"),
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    spans = F.when(F.col("kind") != "", F.array(span)).otherwise(F.array())
    return parts_df.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )
