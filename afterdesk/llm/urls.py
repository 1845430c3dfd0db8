"""Column expressions that extract the URL components used to group pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_AND_USER_PATTERN = r"\A\s*(?:[A-Za-z][\w+.-]*+:)?//(?:[^/?#]*@)?"
_URL_PATTERN = (
    _SCHEME_AND_USER_PATTERN + r"(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"
)


def url_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(""))


def url_section(url: Column | str) -> Column:
    """Return the first directory in the URL path, or an empty string for a top-level page."""
    return F.regexp_extract(url, _URL_PATTERN, 2)
