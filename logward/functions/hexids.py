"""Hexadecimal Windows ids (``0x3e7``) to unsigned decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1 to 16 hex digits with an optional 0x/0X prefix: at most 64 bits.
HEX_ID = r"^(0[xX])?[0-9A-Fa-f]{1,16}\z"
# The same with a mandatory prefix, used to detect which fields hold ids.
PREFIXED_HEX_ID = r"^0[xX][0-9A-Fa-f]{1,16}\z"


def hex_to_decimal(text: Column) -> Column:
    """``0x3e7`` -> ``999``; ``''`` stays ``''``; anything else gives null.

    ``conv`` alone silently misreads a prefix or stray digits and throws past
    64 bits, so the text is validated first.
    """
    digits = F.regexp_replace(text, "^0[xX]", "")
    return (F.when(text == "", F.lit(""))
             .when(text.rlike(HEX_ID), F.conv(digits, 16, 10)))
