"""Column expressions for client addresses and hostnames."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d\d?)"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def client_address(forwarded_for: Column) -> Column:
    """Return the client address: the first entry in a forwarded-for chain. Later entries are proxies."""
    return F.trim(F.substring_index(forwarded_for, ",", 1))


def is_known_client(client: Column) -> Column:
    """Return false for the placeholders that proxies log when the client address is unavailable."""
    return ~client.isin("", "unknown")


def client_or_null(client: Column) -> Column:
    """Replace placeholder addresses with null so that client counts exclude them."""
    return F.when(is_known_client(client), client)


def domain_of(host: Column) -> Column:
    """Lowercase a ``Host`` header and strip its port to match the service's domain list."""
    return F.lower(F.substring_index(host, ":", 1))


def ipv4_number(address: Column) -> Column:
    """Convert a dotted IPv4 address to an integer below 2**32. Return null for any other input."""
    octets = [
        F.substring_index(F.substring_index(address, ".", n), ".", -1)
        for n in (1, 2, 3, 4)
    ]
    number = F.lit(0)
    for octet in octets:
        number = number * 256 + octet.try_cast("long")
    return F.when(address.rlike(_IPV4), number)
