"""Client address validation and canonical spelling, as Spark expressions.

Spark has no IP type, so an address is kept as text in one canonical spelling and
grouping on that text groups the address:

- IPv4: four decimal parts 0 to 255 without leading zeros and without a port; it is
  already canonical.
- IPv6: eight groups of one to four hex digits in either case, with ``::`` standing
  for one run of zero groups at most once. The canonical form (RFC 5952) is lower
  case, without leading zeros, with the leftmost longest run of two or more zero
  groups written as ``::``.

Anything else (ports, host names, ``-``, zone suffixes, dotted IPv6 tails) is
invalid and maps to NULL. IPv4 and IPv6 addresses stay distinct even where one
embeds the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"

_HEX = "[0-9A-Fa-f]"
_GROUP = f"{_HEX}{{1,4}}"
# Eight groups, or at most seven around one '::'.
IPV6_PATTERN = (
    rf"^(?:(?:{_GROUP}:){{7}}{_GROUP}"
    rf"|(?!(?::*{_HEX}+(?!{_HEX})){{8}})(?:{_GROUP}(?::{_GROUP})*)?::(?:{_GROUP}(?::{_GROUP})*)?)\z"
)


def _ipv6_groups(raw: Column) -> Column:
    """``:g1:...:g8:`` of a valid IPv6 address, in lower case and without leading zeros."""
    low = F.lower(raw)
    absent = F.lit(8) - F.regexp_count(low, F.lit("[0-9a-f]+"))
    # only '::' gives a run of colons here; it stands for the absent groups
    full = F.regexp_replace(F.concat(F.lit(":"), low, F.lit(":")), F.lit(":{2,4}"),
                            F.concat(F.lit(":"), F.repeat(F.lit("0:"), absent)))
    return F.regexp_replace(full, ":0+(?=[0-9a-f])", ":")


def _ipv6_compressed(groups: Column) -> Column:
    """The canonical spelling of eight framed groups."""
    # the first run of zero groups that no longer run follows
    short = F.regexp_replace(groups, r"^(.*?)(:0(?::0(?=:))++)(?!.*\2:0:)", "$1:")
    return F.regexp_replace(short, r"^:(?!:)|(?<!:):\z", "")


def canonical_ip(raw: Column) -> Column:
    """Canonical spelling of an IPv4 or IPv6 address, NULL when ``raw`` is not one."""
    return F.when(raw.rlike(IPV4_PATTERN), raw).when(raw.rlike(IPV6_PATTERN), _ipv6_compressed(_ipv6_groups(raw)))


def with_canonical_ip(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out``, the canonical address of column ``raw`` (NULL if invalid)."""
    return df.withColumn(out, canonical_ip(F.col(raw)))


def network(ip: Column) -> Column:
    """A canonical address without what tells apart the clients of a network.

    The last part of an IPv4 address and all but the first 48 bits of an IPv6 address
    become zero.
    """
    first = F.regexp_extract(_ipv6_groups(ip), r"^((?::[0-9a-f]+){3}):", 1)
    v6 = _ipv6_compressed(F.concat(first, F.lit(":0:0:0:0:0:")))
    return F.when(F.contains(ip, F.lit(":")), v6).otherwise(F.regexp_replace(ip, r"[0-9]+\z", "0"))


def address_bits(ip: Column) -> Column:
    """A canonical address as text: its family, ``4`` or ``6``, then its 32 or 128 bits.

    The first n + 1 characters stand for the address's network of n bits, so an address
    meets its networks in an equality join.
    """
    v4 = F.transform(F.split(ip, r"\."), lambda part: F.lpad(F.conv(part, 10, 2), 8, "0"))
    v6 = F.transform(F.split(F.trim(_ipv6_groups(ip), F.lit(":")), ":"), lambda part: F.lpad(F.conv(part, 16, 2), 16, "0"))
    return F.when(F.contains(ip, F.lit(":")), F.concat(F.lit("6"), F.array_join(v6, ""))).otherwise(F.concat(F.lit("4"), F.array_join(v4, "")))


def network_text(bits: Column) -> Column:
    """The network that a beginning of :func:`address_bits` stands for: its lowest address, ``/`` and its length."""
    own = F.substring(bits, 2, 128)

    def part(length: int, k: int, width: int, base: int) -> Column:
        return F.lower(F.conv(F.substring(F.rpad(own, length, "0"), k * width + 1, width), 2, base))

    v4 = F.concat_ws(".", *(part(32, k, 8, 10) for k in range(4)))
    v6 = _ipv6_compressed(F.concat(F.lit(":"), F.concat_ws(":", *(part(128, k, 16, 16) for k in range(8))), F.lit(":")))
    return F.concat(F.when(F.startswith(bits, F.lit("6")), v6).otherwise(v4), F.lit("/"), F.length(bits) - 1)
