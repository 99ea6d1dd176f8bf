"""Host, path and query parameters of URIs, parsed with regular expressions.

Any scheme counts (``android-app://host`` has a host).  The host is taken as
written, without user info or port; the path stops at ``?`` or ``#`` and is
empty text when the URI has none.  Host and path are NULL when the value is
not an absolute URI with a non-empty host.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme "://" authority path — the authority ends at the first '/', '?' or '#'.
ABSOLUTE_URI = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)([^?#]*)"
# Inside the authority: optional user info up to the last '@', then a bracketed
# IPv6 literal or a name up to an optional ':port'.
AUTHORITY_HOST = r"^(?:.*@)?(\[[^\]]*\]|[^:]*)"
BROKEN_ESCAPE = "%(?![0-9A-Fa-f]{2})"
#: Decoding puts this character in place of bytes that are not UTF-8.
REPLACEMENT = "\ufffd"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def url_host(url) -> Column:
    url = _c(url)
    authority = F.regexp_extract(url, ABSOLUTE_URI, 1)
    host = F.regexp_extract(authority, AUTHORITY_HOST, 1)
    return F.when(url.rlike(ABSOLUTE_URI) & (host != ""), host)


def url_path(url) -> Column:
    url = _c(url)
    return F.when(url_host(url).isNotNull(), F.regexp_extract(url, ABSOLUTE_URI, 2))


def decode_component(text) -> Column:
    """Percent-decoded UTF-8 with ``+`` as a space; NULL for broken escapes and for bytes that are not UTF-8."""
    text = _c(text)
    # The text may hold the replacement character itself, which is masked to find those that decoding adds.
    masked = F.regexp_replace(text, f"(?i)%EF%BF%BD|{REPLACEMENT}", "-")
    valid = ~text.rlike(BROKEN_ESCAPE) & ~F.contains(F.try_url_decode(masked), F.lit(REPLACEMENT))
    return F.when(valid, F.try_url_decode(text))


def query_parameter(url, name: str) -> Column:
    """The decoded value of the first parameter ``name``; NULL if it is absent or cannot be decoded."""
    query = F.regexp_extract(_c(url), r"^[^?]*\?([^#]*)", 1)
    named = F.filter(F.split(query, "&"), lambda part: F.substring_index(part, "=", 1) == F.lit(name))
    return decode_component(F.regexp_replace(F.get(named, F.lit(0)), "^[^=]*=?", ""))
