"""Expressions for DNSSEC key classes, roles, tags and digests (RFC 4034)."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyturn.functions.binary import to_big_endian_bytes
from keyturn.model import KEY_ROLES

# DNSSEC signing algorithms, keyed by IANA registry number.
ALGORITHMS = {
    1: "RSAMD5",
    3: "DSA",
    5: "RSASHA1",
    6: "DSA-NSEC3-SHA1",
    7: "RSASHA1-NSEC3-SHA1",
    8: "RSASHA256",
    10: "RSASHA512",
    12: "ECC-GOST",
    13: "ECDSAP256SHA256",
    14: "ECDSAP384SHA384",
    15: "ED25519",
    16: "ED448",
}

# Hash function for each DS digest type. Each returns lowercase hex.
DIGEST_TYPES = {
    1: F.sha1,
    2: lambda data: F.sha2(data, 256),
    4: lambda data: F.sha2(data, 384),
}


def algorithm_name(algorithm: Column) -> Column:
    """Return the mnemonic for a signing algorithm number, or null if it is not in ``ALGORITHMS``."""
    return F.coalesce(
        *(F.when(algorithm == number, name) for number, name in ALGORITHMS.items())
    )


def key_role(class_name: Column) -> Column:
    """Map a key class to ``ZSK``, ``KSK`` or ``DS``. Returns null for classes excluded from reports."""
    return F.coalesce(
        *(F.when(class_name == name, role) for name, role in KEY_ROLES.items())
    )


def key_name(class_name: Column, tag: Column) -> Column:
    """Build the ``<class>:<tag>`` identifier used in key sets."""
    return F.concat(class_name, F.lit(":"), tag.cast("string"))


def dnskey_rdata(
    flags: Column, protocol: Column, algorithm: Column, key: Column
) -> Column:
    """Encode DNSKEY RDATA in wire format. Returns null if any field is missing or out of range."""
    return F.concat(
        to_big_endian_bytes(flags, 2),
        to_big_endian_bytes(protocol, 1),
        to_big_endian_bytes(algorithm, 1),
        key,
    )


def key_tag(record_data: Column) -> Column:
    """Compute the key tag (RFC 4034, Appendix B): the sum of all 16-bit words, with the carry added back."""
    words = F.regexp_extract_all(
        F.concat(F.hex(record_data), F.lit("00")), F.lit(".{4}"), 0
    )
    return F.aggregate(
        words,
        F.lit(0).cast("long"),
        lambda acc, word: acc + F.conv(word, 16, 10).cast("long"),
        lambda acc: ((acc + F.shiftright(acc, 16)) % 65536).cast("int"),
    )


def canonical_name(name: Column) -> Column:
    """Encode a domain name in uncompressed wire format with ASCII letters lowercased."""
    lowercased = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    labels = F.regexp_extract_all(lowercased, F.lit("[^.]+"), 0)
    length_prefixed = F.array_join(
        F.transform(labels, lambda label: F.concat(F.char(F.length(label)), label)), ""
    )
    return F.concat(F.encode(length_prefixed, "ISO-8859-1"), F.lit(b"\x00"))


def ds_digest(digest_type: Column, owner: Column, record_data: Column) -> Column:
    """Compute the expected DS digest for a key. Returns null for unsupported digest types."""
    digest_input = F.concat(canonical_name(owner), record_data)
    return F.coalesce(
        *(
            F.when(digest_type == code, hash_fn(digest_input))
            for code, hash_fn in DIGEST_TYPES.items()
        )
    )
