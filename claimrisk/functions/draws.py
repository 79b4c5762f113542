"""Reproducible pseudo-random draws derived from a row key.

``rand()`` depends on partitioning and row order, so the same seed gives
different values on another cluster layout. Here a draw is a pure function of
``(seed, salt, key)``: the first 13 hex digits (52 bits) of
``md5('<seed>:<salt>:<key>')`` read as an integer and divided by 2^52, which
gives a double in [0, 1). Each independent draw uses its own salt; rows that
share a key share every draw. The expression is plain SQL, so it stays inside
whole-stage code generation and is easy to restate in any SQL engine.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_52 = float(2**52)


def digest(key: Column | str, salt: Column | str, seed: int = 42) -> Column:
    """The hex digits that a draw is made of; a salt given as a column differs by row."""
    key_col = F.col(key) if isinstance(key, str) else key
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    return F.md5(F.concat(F.lit(f"{seed}:"), salt_col, F.lit(":"), key_col.cast("string")))


def uniform(key: Column | str, salt: Column | str, seed: int = 42) -> Column:
    """Uniform draw in [0, 1) from ``md5('<seed>:<salt>:<key>')``; a salt given as a column differs by row."""
    hex13 = F.substring(digest(key, salt, seed), 1, 13)
    return F.conv(hex13, 16, 10).cast("bigint") / F.lit(_TWO_POW_52)


def steps_reached(digits: Column, steps: Sequence[float]) -> Column:
    """How many of ``steps`` the draw made of ``digits`` (see :func:`digest`) is equal to or above.

    Hex digits sort as the numbers they stand for, so they are compared as they
    are, which is much faster than making the draw itself.
    """
    return sum(((digits >= f"{ceil(step * _TWO_POW_52):013x}").cast("int") for step in steps), F.lit(0))
