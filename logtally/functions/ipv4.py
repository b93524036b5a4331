"""IPv4 address arithmetic on text columns."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_DOTTED_QUAD = r"\A(\d+)\.(\d+)\.(\d+)\.(\d+)\z"
_CIDR = r"\A(\d+)\.(\d+)\.(\d+)\.(\d+)/(\d+)\z"


def _quad_number(text: Column, pattern: str) -> Column:
    pieces = F.split(text, "[./]")
    parts = [F.get(pieces, F.lit(i)).try_cast("bigint") for i in range(4)]
    ok = text.rlike(pattern)
    for p in parts:
        ok = ok & p.isNotNull() & (p <= 255)
    a, b, c, d = parts
    return F.when(ok, a * 16777216 + b * 65536 + c * 256 + d)


def ipv4_number(ip: Column) -> Column:
    """a·2^24 + b·2^16 + c·2^8 + d for exactly four dot-separated decimal parts each 0–255;
    NULL for anything else (IPv6, host names, ``999.1.2.3``, ``1.2.3``)."""
    return _quad_number(ip, _DOTTED_QUAD)


def cidr_start(network: Column) -> Column:
    """First address of an IPv4 network ``a.b.c.d/n`` (host bits cleared), or NULL."""
    prefix = F.regexp_extract(network, _CIDR, 5).try_cast("int")
    number = _quad_number(network, _CIDR)
    size = F.pow(F.lit(2), 32 - prefix).cast("bigint")
    return F.when(prefix.isNotNull() & (prefix <= 32), number - F.pmod(number, size))


def cidr_size(network: Column) -> Column:
    """Number of addresses of an IPv4 network ``a.b.c.d/n``: 2^(32 − n)."""
    prefix = F.regexp_extract(network, _CIDR, 5).try_cast("int")
    return F.when(prefix.isNotNull() & (prefix <= 32),
                  F.pow(F.lit(2), 32 - prefix).cast("bigint"))
