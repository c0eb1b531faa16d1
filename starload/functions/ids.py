"""Parsing of user ids that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = " \t\n\r\f\u000b"


def parse_user_id(col: Column | str) -> Column:
    """Text id, surrounding white space removed, read as a 32-bit integer; null if it is not one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(_WHITESPACE)).try_cast("int")


def valid_user_id(col: Column | str) -> Column:
    """The parsed id when it is a non-zero integer, else null."""
    uid = parse_user_id(col)
    return F.when(uid != 0, uid)


