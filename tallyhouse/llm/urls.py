"""Column expressions for URL canonicalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_URL = "about:blank"

# Captures the host, port, path and query, ignoring the scheme, user info and fragment.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"


def to_target_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters. A null or empty URL becomes `UNKNOWN_URL`."""

    def percent_encode(char: Column) -> Column:
        escape = F.format_string("%%%02X", F.ascii(char))
        return F.when(F.ascii(char) <= 0x20, escape).otherwise(char)

    chars = F.regexp_extract_all(url, F.lit("(?s)."), 0)
    encoded = F.when(
        url.rlike(r"[\x00-\x20]"), F.array_join(F.transform(chars, percent_encode), "")
    )
    return F.coalesce(encoded, F.nullif(url, F.lit("")), F.lit(UNKNOWN_URL))


def reversed_host(uri: Column) -> Column:
    """Return a URI's host labels in reverse order, without `www`, e.g. `org,example,blog`."""
    host = F.regexp_replace(_extract_uri_part(uri, 1), r"^www\d*\.|\.$", "")
    reversed_labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.when(host.rlike(_IP_ADDRESS_PATTERN), host).otherwise(reversed_labels)


def sort_key(uri: Column) -> Column:
    """A key under which a site's pages sort together: `org,example)/path?a=1&b=2`.

    It ignores case, scheme, user, the default ports, the order of parameters and the fragment.
    """
    port, path, query = (_extract_uri_part(uri, group) for group in (2, 3, 4))
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat_ws(
        "",
        reversed_host(uri),
        F.when(~port.isin(":", ":80", ":443"), port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query != "", F.concat(F.lit("?"), sorted_query)),
    )


def _extract_uri_part(uri: Column, group: int) -> Column:
    return F.regexp_extract(F.lower(uri), _URL_PATTERN, group)
