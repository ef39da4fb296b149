"""Parsing helpers for the text-typed fields of the raw tables.

Every helper returns a Column and never raises on bad input: malformed text
becomes null, so a dirty row is dropped by a later filter instead of failing
the job (Spark runs with ANSI mode on, where a plain cast would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+$"

MS_PER_DAY = 86_400_000
S_PER_DAY = 86_400


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_int(c) -> Column:
    """A text of decimal digits only, as bigint; anything else (sign, blanks,
    letters, overflow) is null."""
    c = _c(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def trimmed_int(c) -> Column:
    """decimal_int after trimming surrounding spaces."""
    return decimal_int(F.trim(_c(c)))


def positive_int(c) -> Column:
    """trimmed_int kept only when above zero."""
    v = trimmed_int(c)
    return F.when(v > 0, v)


def before_colon(c) -> Column:
    """Text before the first ':' (the whole text when there is none)."""
    return F.substring_index(_c(c), ":", 1)


def after_colon(c) -> Column:
    """Text after the first ':'; null when there is no ':'."""
    c = _c(c)
    at = F.instr(c, ":")
    return F.when(at > 0, c.substr(at + 1, F.length(c)))


def number(c) -> Column:
    """A numeric text as double, else null."""
    return _c(c).try_cast("double")


def day_of_ms(c) -> Column:
    """UTC calendar date of an epoch-millisecond stamp, independent of the
    session time zone."""
    return F.date_from_unix_date(F.floor(_c(c) / F.lit(MS_PER_DAY)).cast("int"))


def day_of_s(c) -> Column:
    """UTC calendar date of an epoch-second stamp."""
    return F.date_from_unix_date(F.floor(_c(c) / F.lit(S_PER_DAY)).cast("int"))


def whole_days(later, earlier, unit_per_day: int) -> Column:
    """floor((later - earlier) / unit_per_day): elapsed whole days."""
    return F.floor((_c(later) - _c(earlier)) / F.lit(unit_per_day)).cast("bigint")


def prop(key: str, props: str = "props") -> Column:
    """Value of a key of the log's string map; null when the key is missing."""
    return F.col(props)[key]


def has_prop(key: str, props: str = "props") -> Column:
    return F.map_contains_key(F.col(props), key)


def one_hot(slot, size: int) -> Column:
    """array<double> of `size` zeros with 1.0 at `slot`; all zeros when the
    slot is null or out of range."""
    slot = _c(slot)
    return F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda i: F.when(i == slot, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def zeros(size: int) -> Column:
    return F.array_repeat(F.lit(0.0), size)


def unit_hash(*cols, seed: int = 0) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the given columns:
    the same key gives the same value whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), *[_c(c) for c in cols])
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


# A JSON string literal that holds a raw control character (JSON requires
# those to be escaped): whole literals are consumed from the start so that
# whitespace between tokens is never mistaken for string content.
_RAW_CONTROL_IN_STRING = r'^(?:[^"]|"(?:[^"\\\x00-\x1f]|\\.)*")*"(?:[^"\\\x00-\x1f]|\\.)*[\x00-\x1f]'


def strict_json_text(c) -> Column:
    """False for text whose string literals hold unescaped control characters,
    which lenient JSON readers accept but strict JSON forbids."""
    return ~_c(c).rlike(_RAW_CONTROL_IN_STRING)
