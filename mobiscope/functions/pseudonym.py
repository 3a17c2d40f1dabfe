"""Pseudonyms: a keyed hash (HMAC with SHA-256) of an id, from built-in functions.

The secret enters a plan only as a subquery over a one-row table, whose value
no plan text, log or table shows.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLOCK = 64


class Pseudonyms:
    """Pseudonyms under one ``secret``: equal ids get equal ones, and nobody without the secret can test a guess."""

    def __init__(self, spark: SparkSession, secret: bytes):
        if not secret:
            raise ValueError("the secret is empty")
        key = (sha256(secret).digest() if len(secret) > _BLOCK else secret).ljust(_BLOCK, b"\0")
        # The two paddings are those of the HMAC standard.
        self._keys = spark.createDataFrame([tuple(bytearray(b ^ pad for b in key) for pad in (0x36, 0x5C))], "inner_key binary, outer_key binary")

    def of(self, value: Column) -> Column:
        """The pseudonym of a text as 64 lowercase hexadecimal digits; null stays null."""
        inner, outer = (self._keys.select(name).scalar() for name in ("inner_key", "outer_key"))
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)
