"""Scalar column expressions.

All are built-in Spark expressions so they stay inside whole-stage code
generation; none reads the clock: the evaluation time is always a literal.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.config import MOUNT_PREFIX, SCORE_WEIGHT

# Longest file name the capture keeps, in bytes.
NAME_LIMIT_BYTES = 255


def lit_ts(ts: _dt.datetime) -> Column:
    """A timestamp literal for an aware or UTC-naive datetime."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def epoch_us(col) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def age_us(now: _dt.datetime, col) -> Column:
    """Exact age ``now - col`` in microseconds (null for null)."""
    return F.lit(_micros(now)) - epoch_us(col)


def _micros(ts: _dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    delta = ts - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def minutes_between(now: _dt.datetime, col) -> Column:
    """``now - col`` in minutes as a double."""
    return age_us(now, col).cast("double") / F.lit(60_000_000.0)


def due_by_age(now: _dt.datetime, col, window_us: int) -> Column:
    """True when ``col`` lies at least ``window_us`` before ``now``."""
    return age_us(now, col) >= F.lit(window_us)


def score_of(freq, weight: float = SCORE_WEIGHT) -> Column:
    """Access score: weight times the access frequency, as a double.

    The weight is a double literal, so 0.9 * 10 is exactly 9.0 and
    0.9 * 5 exactly 4.5, which keeps the policy thresholds sharp.
    """
    c = F.col(freq) if isinstance(freq, str) else freq
    return F.lit(float(weight)) * c.cast("double")


def tier_of(pool) -> Column:
    """Tier label of a pool name: the text after its last '.'."""
    c = F.col(pool) if isinstance(pool, str) else pool
    return F.substring_index(c, ".", -1)


def base_name(path) -> Column:
    """Text after the last '/' of a path (the whole path if it has none)."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def is_hidden_path(path) -> Column:
    """A path whose base name starts with '.'."""
    return base_name(path).startswith(".")


def strip_mount(path, prefix: str = MOUNT_PREFIX) -> Column:
    """Remove one leading mount prefix; other paths are kept whole."""
    c = F.col(path) if isinstance(path, str) else path
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def decode_name(raw) -> Column:
    """Decode raw name bytes as the tracker stores them.

    The first 255 bytes are kept and read as UTF-8; every invalid byte
    sequence is dropped, so a multi-byte character cut by the limit
    disappears. Valid names are returned unchanged, byte for byte.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    head = F.substring(c, 1, NAME_LIMIT_BYTES)
    # Spark puts U+FFFD for invalid bytes. A U+FFFD that the name has itself is spelled with two
    # noncharacters meanwhile, and so is the first of these.
    spelled = ((b"\xef\xb7\x90", b"\xef\xb7\x90\xef\xb7\x91"), (b"\xef\xbf\xbd", b"\xef\xb7\x90\xef\xb7\x92"))
    name = F.decode(head, "ISO-8859-1")
    for plain, safe in spelled:
        name = F.replace(name, F.lit(plain.decode("latin-1")), F.lit(safe.decode("latin-1")))
    name = F.replace(F.make_valid_utf8(F.encode(name, "ISO-8859-1")), F.lit("\ufffd"), F.lit(""))
    for plain, safe in reversed(spelled):
        name = F.replace(name, F.lit(safe.decode()), F.lit(plain.decode()))
    return F.when(F.is_valid_utf8(head), F.decode(head, "UTF-8")).otherwise(name)


_KEY_TYPE = "DECIMAL(38,0)"


def _key_lit(n: int) -> Column:
    return F.expr(f"CAST('{n}' AS {_KEY_TYPE})")


def time_long_key(ts, value) -> Column:
    """One DECIMAL(38,0) ordered like ``struct(ts, value)`` for a non-null long ``value``.

    The high part is the timestamp in microseconds shifted above zero (a
    null timestamp maps to 0, below every real one, as nulls sort first in
    a struct); the low 64 bits hold ``value`` shifted to be non-negative.
    Every timestamp Spark can hold keeps the key below 10^38, so ``max``
    over it runs as a hash aggregate, where ``max`` over a struct falls
    back to sorting.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    v = F.col(value) if isinstance(value, str) else value
    high = F.coalesce(F.unix_micros(t).cast(_KEY_TYPE) + _key_lit(1 << 62), F.lit(0).cast(_KEY_TYPE))
    return high * _key_lit(1 << 64) + (v.cast(_KEY_TYPE) + _key_lit(1 << 63))


def long_of_key(key) -> Column:
    """The long ``value`` packed into a :func:`time_long_key`."""
    k = F.col(key) if isinstance(key, str) else key
    return (F.pmod(k, _key_lit(1 << 64)) - _key_lit(1 << 63)).cast("long")
