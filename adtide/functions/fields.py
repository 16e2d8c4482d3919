"""Positions inside nested delimited log lines.

Log lines nest three levels: records are separated by ``\\x03``, groups by
``\\x01`` and fields by ``\\x02``.  Positions are zero-based and trailing
empty pieces count.  There is no quoting or escaping.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_SEP = "\x03"
GROUP_SEP = "\x01"
FIELD_SEP = "\x02"

# Where the values the jobs read sit in each line: (separator, index) steps.
EVENT_BID_ID = ((GROUP_SEP, 1), (FIELD_SEP, 13))
EVENT_ID = ((GROUP_SEP, 0), (FIELD_SEP, 0))
EVENT_TYPE = ((GROUP_SEP, 0), (FIELD_SEP, 1))
EVENT_TIME_MS = ((GROUP_SEP, 0), (FIELD_SEP, 2))
EVENT_PARTNER = ((GROUP_SEP, 1), (FIELD_SEP, 0))
EVENT_USER = ((GROUP_SEP, 2), (FIELD_SEP, 0))
BID_RECORD = ((RECORD_SEP, 1),)
BID_ID_IN_BID = ((GROUP_SEP, 1), (FIELD_SEP, 0))
EXCHANGE_IN_BID = ((GROUP_SEP, 0), (FIELD_SEP, 1))
PRICE_IN_BID = ((GROUP_SEP, 1), (FIELD_SEP, 1))
SLOT_SIZE_IN_BID = ((GROUP_SEP, 7), (FIELD_SEP, 2))
USER_IN_BID = ((GROUP_SEP, 8), (FIELD_SEP, 0))
WIN_FLAG = ((RECORD_SEP, 2), (GROUP_SEP, 0), (FIELD_SEP, 0))
SETTLE_PRICE = ((RECORD_SEP, 2), (GROUP_SEP, 0), (FIELD_SEP, 1))
SLOT_GROUP_IN_BID = ((GROUP_SEP, 7),)
SLOT_TYPE_IN_SLOT = ((FIELD_SEP, 1),)

# Bid ids that say nothing about who was shown the ad: many viewers share them.
SHARED_BID_IDS = ("", "00000000-0000-0000-0000-000000000000")


def split_keep(col: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping trailing empty pieces."""
    return F.split(_col(col), re.escape(sep) if sep not in "\x01\x02\x03" else sep, -1)


def field_at(col: Column | str, *steps: tuple[str, int]) -> Column:
    """Take one position out of nested delimited text.

    Each step splits the current piece on a separator and takes the
    zero-based index.  A missing piece gives NULL (``get`` does not raise
    under ANSI mode, unlike ``split(...)[i]``), and NULL stays NULL.
    """
    out = _col(col)
    for sep, index in steps:
        out = F.get(split_keep(out, sep), index)
    return out


def whole_number(col: Column) -> Column:
    """Text of 1 to 18 digits as a number, anything else as NULL."""
    return F.when(col.rlike(r"\A[0-9]{1,18}\z"), col).cast("bigint")


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
