"""Hosts and paths of urls, as column expressions.

The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
A-Z lower-cased; the path follows it up to ``?``, ``#`` or the end. A null url
and one without ``://`` have an empty host and path.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    lowered = F.translate(found, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lowered, F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix(host: Column) -> Column:
    """The part under which domains are registered: ``org``, ``co.uk``.

    A country's two letters take a generic second level with them.
    """
    return F.regexp_extract(
        host, r"(?:^|\.)((?:(?:ac|co|com|edu|gov|net|or|org)\.)?[a-z]{2}|[^.]*)$", 1
    )


def registered_domain(host: Column) -> Column:
    """The suffix and the one name before it; a host without a dot is its own domain."""
    return F.regexp_extract(
        host,
        r"((?:[^.]+\.)?(?:(?:(?:ac|co|com|edu|gov|net|or|org)\.)?[a-z]{2}|[^.]*))$",
        1,
    )
