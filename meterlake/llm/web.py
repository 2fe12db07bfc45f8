"""Column expressions for parsing URLs and HTML."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w{1,10};"
_DECLARED_LANGUAGE_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment. Empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def extract_domain(host: Column | str) -> Column:
    """Extract the last two labels of a hostname."""
    return substring_index(host, ".", -2)


def extract_suffix(host: Column | str) -> Column:
    """Extract the last label of a hostname (the top-level domain), without the port."""
    return substring_index(substring_index(host, ".", -1), ":", 1)


def extract_visible_text(html: Column | str) -> Column:
    """Strip markup, scripts, styles, navigation and footers from an HTML page."""
    return regexp_replace(html, _BOILERPLATE_PATTERN, " ")


def extract_declared_language(html: Column | str) -> Column:
    """Extract the ``html`` element's language code, without the region subtag. Null if none is declared."""
    return nullif(lower(regexp_extract(html, _DECLARED_LANGUAGE_PATTERN, 1)), lit(""))
