"""Made-up names that only the holder of a secret can trace back."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_LENGTH = 15  # fits the old ledger's text columns; 90 bits keep names apart


def pseudonym(text: Column, secret: str, kind: str) -> Column:
    """The made-up name for a text, the same in every run with this secret: the
    start of its HMAC-SHA256. Texts of different kinds get different names.
    Null stays null and '' stays ''."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.concat(F.lit(f"{kind}:"), text).cast("binary")), 256))
    name = F.base64(F.unhex(F.sha2(F.concat(outer, digest), 256)))
    return F.when(text == "", text).otherwise(F.substring(name, 1, NAME_LENGTH))
