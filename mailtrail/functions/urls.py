"""URL parts: scheme, host, explicit and effective port.

Host rules follow Python's urllib: the authority is the text after '://' up to the first '/',
'?' or '#'; user info ends at its last '@'; an IPv6 literal loses its brackets; the host is
lower-cased; an empty host is null. A URL without '://' has no scheme and no host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.-]*)://"
_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)"
_PORT = r"^(?:\[[^\]]*\]|[^:\[]*):([0-9]+)$"


def _null_if_empty(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def url_scheme(url: Column) -> Column:
    return _null_if_empty(F.lower(F.regexp_extract(url, _SCHEME, 1)))


def _host_port(url: Column) -> Column:
    authority = F.regexp_extract(url, _AUTHORITY, 1)
    return F.regexp_replace(authority, r"^.*@", "")


def url_host(url: Column) -> Column:
    """Lower-case host without user info, port or IPv6 brackets; null for relative URLs."""
    hp = _host_port(url)
    host = F.when(hp.startswith("["), F.regexp_extract(hp, r"^\[([^\]]*)\]", 1)).otherwise(
        F.regexp_extract(hp, r"^([^:]*)", 1)
    )
    return F.when(url.isNull(), F.lit(None).cast("string")).otherwise(_null_if_empty(F.lower(host)))


def url_port(url: Column) -> Column:
    """Explicit port number (0..65535), else null."""
    digits = F.regexp_extract(_host_port(url), _PORT, 1)
    port = F.when(F.length(digits).between(1, 5), digits.cast("int"))
    return F.when(port <= 65535, port).cast("int")


def effective_port(url: Column) -> Column:
    """Explicit port, else 443 for https, else 80."""
    return F.coalesce(url_port(url), F.when(url_scheme(url) == "https", F.lit(443)).otherwise(F.lit(80))).cast("int")
