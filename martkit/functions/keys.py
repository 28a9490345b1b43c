"""Deterministic 64-bit surrogate keys.

A key is the first 60 bits of the MD5 digest of an unambiguous encoding of
its parts: each part is written as ``N`` when null, else ``V<length>:<text>``.
The encoding separates (a, null) from (null, a) and ("ab", "c") from
("a", "bc"), and the key depends only on the values, so a rebuild or an
incremental merge yields the same key for the same business version.  The
result is a non-negative BIGINT, so it never collides with the ``-1`` of an
unknown member.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode(c: Column) -> Column:
    s = c.cast("string")
    return F.when(c.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("V"), F.length(s).cast("string"), F.lit(":"), s))


def key_text(c: Column, kind: str = "string") -> Column:
    """Canonical text of a key part; a timestamp is its epoch second."""
    if kind == "timestamp":
        return F.unix_timestamp(c).cast("string")
    if kind == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def encoded_parts(cols: list[Column], kinds: tuple[str, ...]) -> Column:
    """One text for several values: equal only if all of them are, nulls included."""
    return F.concat(*[_encode(key_text(c, k)) for c, k in zip(cols, kinds, strict=True)])


def surrogate_key(*parts: Column | str, kinds: tuple[str, ...] | None = None) -> Column:
    """64-bit key determined by ``parts`` alone (non-negative, 60 bits)."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    kinds = kinds or tuple("string" for _ in cols)
    digest = F.md5(encoded_parts(cols, kinds))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
