"""Expressions for IP addresses and vantage points. A vantage point (VP) is a probe and the address it queried."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loopback, private, unique-local and link-local addresses.
_LOCAL_ADDRESS_PATTERN = (
    r"\A(::1\z|10\.|127\.|172\.(1[6-9]|2[0-9]|3[01])\.|192\.168\.|fc|fd|fe80:)"
)


def vp_id(prb_id: Column, address: Column) -> Column:
    """Build the VP ID ``<probe>_<address>``. Returns null if the address is null."""
    return F.concat(prb_id.cast("string"), F.lit("_"), address)


def vp_probe(vp: Column) -> Column:
    """Extract the probe ID from a VP ID: the text before the first underscore."""
    return F.substring_index(vp, "_", 1)


def vp_address(vp: Column) -> Column:
    """Extract the address from a VP ID: the text after the first underscore, or an empty string if there is none."""
    return F.substr(vp, F.length(vp_probe(vp)) + 2)


def is_local(address: Column) -> Column:
    """Check whether the address is local, meaning it refers to a different host for each probe."""
    return address.rlike(_LOCAL_ADDRESS_PATTERN)


def ip_family(address: Column) -> Column:
    """Return the IP version: 6 if the address contains a colon, otherwise 4."""
    return F.when(address.contains(":"), 6).otherwise(4)


def split_addresses(address_list: Column) -> Column:
    """Split a manually entered address list on commas and whitespace."""
    return F.regexp_extract_all(address_list, F.lit(r"[^,\s]+"), 0)
