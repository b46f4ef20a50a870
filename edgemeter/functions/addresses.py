"""Client addresses as columns: one form for every spelling, and their networks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"


def _hex_pair(high: Column, low: Column) -> Column:
    return F.lower(F.hex(high.cast("int") * 256 + low.cast("int")))


def _groups(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, ":", -1))


def address_parts(address: Column) -> Column:
    """The four numbers of an IPv4 address, the eight groups (four hex digits each) of an IPv6 one, else null.

    All spellings of an IPv6 address give the same groups, shortened ones and those
    that end in an IPv4 address included.
    """
    tail = rf"^(.*:){_IPV4}\z"
    numbers = [F.regexp_extract(address, tail, i) for i in range(2, 6)]
    in_hex = F.concat(
        F.regexp_extract(address, tail, 1), _hex_pair(numbers[0], numbers[1]), F.lit(":"), _hex_pair(numbers[2], numbers[3])
    )
    halves = F.split(F.lower(F.when(address.rlike(tail), in_hex).otherwise(address)), "::", -1)
    before, behind = _groups(F.get(halves, 0)), _groups(F.coalesce(F.get(halves, 1), F.lit("")))
    missing = 8 - F.size(before) - F.size(behind)
    filled = F.concat(before, F.array_repeat(F.lit("0"), missing), behind)
    complete = ((F.size(halves) == 1) & (missing == 0)) | ((F.size(halves) == 2) & (missing > 0))
    hex_groups = F.forall(filled, lambda g: g.rlike(r"^[0-9a-f]{1,4}\z"))
    return (
        F.when(address.rlike(rf"^{_IPV4}\z"), F.split(address, r"\.", -1))
        .when(address.contains(":") & complete & hex_groups, F.transform(filled, lambda g: F.lpad(g, 4, "0")))
    )


def network_text(parts: Column, is_ipv4: Column) -> Column:
    """The network of the given leading parts: its lowest address, '/' and prefix length."""
    v4 = F.concat(F.array_join(F.concat(parts, F.array_repeat(F.lit("0"), 4 - F.size(parts))), "."), F.lit("/"), F.size(parts) * 8)
    v6 = F.concat(F.array_join(F.concat(parts, F.array_repeat(F.lit("0000"), 8 - F.size(parts))), ":"), F.lit("/"), F.size(parts) * 16)
    return F.when(is_ipv4, v4).otherwise(v6)
