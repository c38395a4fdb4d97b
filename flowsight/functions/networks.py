"""The network that an IP address belongs to, as column expressions.

IPv4 addresses are four decimal numbers from 0 to 255 without leading zeros.
IPv6 addresses may be written in any case, with or without leading zeros, with
``::`` for zero groups and with an IPv4 address at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUPS = "[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*"

# The leftmost run of k zero groups, with what stands before and after it, for the longest k that fits.
_ZERO_RUN = "^(?:" + "|".join(rf"(?:(.*?):)??0(?::0){{{k - 1}}}(?::(.*))?" for k in range(8, 1, -1)) + r")\z"
_AROUND_ZERO_RUN = "".join(f"${i}" for i in range(1, 15, 2)) + "::" + "".join(f"${i}" for i in range(2, 15, 2))


def _masks(length: int, width: int, parts: int) -> list[int]:
    """A prefix of ``length`` bits as one mask for each part of an address, ``width`` bits each."""
    kept = [min(max(length - width * i, 0), width) for i in range(parts)]
    return [((1 << k) - 1) << (width - k) for k in kept]


def _ipv4_parts(text: Column) -> Column:
    return F.split(text, r"\.").cast("array<int>")


def ipv4_network(text: Column, length: int = 24) -> Column:
    """'10.1.2.3' -> '10.1.2.0/24'; null for text that is no IPv4 address."""
    parts = _ipv4_parts(text)
    kept = [parts[i].bitwiseAND(F.lit(mask)).cast("string") for i, mask in enumerate(_masks(length, 8, 4))]
    return F.when(text.rlike(rf"^{_IPV4}\z"), F.concat(F.concat_ws(".", *kept), F.lit(f"/{length}")))


def ipv6_network(text: Column, length: int = 64) -> Column:
    """'FD00:0:0:1::5' -> 'fd00:0:0:1::/64', in canonical form; null for text that is no IPv6 address."""
    last = _ipv4_parts(F.substring_index(text, ":", -1))
    pairs = [F.lower(F.hex(last[i] * 256 + last[i + 1])) for i in (0, 2)]
    plain = F.when(text.rlike(rf"^.*:{_IPV4}\z"),
                   F.concat(F.regexp_replace(F.lower(text), r"[^:]*\z", ""), F.concat_ws(":", *pairs))).otherwise(F.lower(text))
    halves = F.split(plain, "::")
    before, after = [F.filter(F.split(F.coalesce(F.get(halves, F.lit(i)), F.lit("")), ":"), lambda g: g != "") for i in (0, 1)]
    given = F.size(before) + F.size(after)
    shortened = plain.contains("::")
    valid = plain.rlike(rf"^(?:{_GROUPS})?(?:::(?:{_GROUPS})?)?\z") & F.when(shortened, given <= 7).otherwise(given == 8)
    groups = F.concat(before, F.array_repeat(F.lit("0"), 8 - given), after)
    masks = F.array(*[F.lit(m) for m in _masks(length, 16, 8)])
    kept = F.zip_with(groups, masks, lambda g, m: F.lower(F.hex(F.conv(g, 16, 10).cast("int").bitwiseAND(m))))
    network = F.regexp_replace(F.concat_ws(":", kept), _ZERO_RUN, _AROUND_ZERO_RUN)
    return F.when(valid, F.concat(network, F.lit(f"/{length}")))


def network(address: Column | str, ipv4_length: int = 24, ipv6_length: int = 64) -> Column:
    """The network of an address: its first address, '/' and the prefix length; null for other text."""
    if not (0 <= ipv4_length <= 32 and 0 <= ipv6_length <= 128):
        raise ValueError("prefix lengths go up to 32 for IPv4 and 128 for IPv6")
    text = F.col(address) if isinstance(address, str) else address
    return F.when(text.contains(":"), ipv6_network(text, ipv6_length)).otherwise(ipv4_network(text, ipv4_length))
