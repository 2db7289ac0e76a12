"""Epoch-millisecond time arithmetic for tumbling and sliding windows.

Windows are half-open, aligned to the epoch and labelled either by their last
millisecond (the leaderboards) or by their end (the sliding credential view).
All arithmetic stays in integers, so no rounding can move a row to the
neighbouring window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TUMBLE_MS = 15_000
SLIDE_WINDOW_MS = 300_000


def epoch_ms(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds, sub-millisecond digits truncated."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def window_start_ms(ms: Column | str, size_ms: int = TUMBLE_MS) -> Column:
    col = F.col(ms) if isinstance(ms, str) else ms
    return col - F.pmod(col, F.lit(size_ms))


def window_last_ms(ms: Column | str, size_ms: int = TUMBLE_MS) -> Column:
    """Last millisecond of the tumbling window holding ``ms`` (end minus 1 ms)."""
    return window_start_ms(ms, size_ms) + F.lit(size_ms - 1)


def sliding_window_ends(ms: Column | str, size_ms: int = SLIDE_WINDOW_MS,
                        slide_ms: int = TUMBLE_MS) -> Column:
    """Array of the ends E (multiples of ``slide_ms``) with E - size <= ms < E."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    start = window_start_ms(ms, slide_ms)
    return F.sequence(start + F.lit(slide_ms), start + F.lit(size_ms), F.lit(slide_ms))


def to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; null outside the years 1 to 9999."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(ms))
