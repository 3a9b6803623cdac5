"""Pseudonyms for personal data, which keep joins and counts as they are."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns whose values name a person, an account or a place on the network.
PERSONAL = ("user_id", "card_number", "ip_address", "user_name", "email")
# Free text, in which anything may stand.
FREE_TEXT = ("note",)


def pseudonym(value: Column, name: str, secret: str) -> Column:
    """A keyed digest (HMAC with SHA-256) of a text value, as 64 hex digits; NULL stays NULL.

    Each column ``name`` has its own key, made from ``secret``.  Equal values of one column get
    equal pseudonyms in every table and run with that secret.
    """
    key = hmac.new(secret.encode(), name.encode(), hashlib.sha256).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def pseudonymized(table: DataFrame, secret: str) -> DataFrame:
    """All rows and columns of ``table``, with personal data replaced and free text emptied to NULL.

    The keys are part of the query plan, so plans and event logs need the same care as the secret.
    """
    if not secret:
        raise ValueError("a pseudonym needs a secret that is not empty")
    new = {c: pseudonym(F.col(c), c, secret) for c in PERSONAL} | {c: F.lit(None).cast("string") for c in FREE_TEXT}
    return table.select(*[new.get(c, F.col(c)).alias(c) for c in table.columns])
