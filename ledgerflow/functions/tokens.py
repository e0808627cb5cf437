"""Keyed tokens that stand for values without revealing them."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes that SHA-256 takes in at once.
BLOCK = 64


def hmac_sha256(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of the text's UTF-8 bytes as 64 hexadecimal digits; null stays null.

    The padded key is part of the query's plan, so treat plans and event logs
    of such jobs as secrets too.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)
