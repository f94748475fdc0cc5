"""Column expressions for text normalization and URL parsing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
)

WHITESPACE = " \t\n\v\f\r"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Country-code TLDs often register domains under a second-level suffix, as in example.co.uk.
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))\z"
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only A to Z, so that the result is independent of Unicode version and locale."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``. Empty if null or without ``://``."""
    return lower_ascii(regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, from the end of the host to ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def extract_query(url: Column | str) -> Column:
    """Extract the query string, excluding the leading ``?`` and any ``#`` fragment."""
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 3)


def extract_domain(host: Column | str) -> Column:
    """Extract the registered domain, such as ``example.com``. Empty for a host without a dot."""
    return regexp_extract(_strip_port(host), _DOMAIN_PATTERN, 1)


def extract_suffix(host: Column | str) -> Column:
    """Extract the top-level domain, such as ``com``. Empty for a host without a dot."""
    return regexp_extract(_strip_port(host), r"\.([^.]+)\z", 1)


def _strip_port(host: Column | str) -> Column:
    return regexp_replace(host, r":[0-9]*\z", "")
