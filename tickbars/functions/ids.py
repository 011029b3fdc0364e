"""Deterministic row ids and account-id checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
# Characters stripped around uids and names that callers supply.
BLANKS = " \t\r\n\f\u000b"


def uuid_from_text(text: Column) -> Column:
    """A lower-case 8-4-4-4-12 id from the MD5 of ``text``.

    The same text always gives the same id, whatever the row order or partitioning.
    """
    h = F.md5(text)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def tick_ref(source: Column, seq: Column) -> Column:
    """The reference text of a tick: source, '#' and seq."""
    return F.concat(source, F.lit("#"), seq.cast("string"))


def bar_ref(ticker: Column, currency: Column, window_start: Column) -> Column:
    """The reference text of a bar: ticker, currency and window start time, joined by '@'."""
    return F.concat_ws("@", ticker, currency, F.date_format(window_start, "yyyy-MM-dd HH:mm:ss"))


def tick_id(source: Column, seq: Column) -> Column:
    return uuid_from_text(F.concat(F.lit("tick|"), tick_ref(source, seq)))


def bar_id(ticker: Column, currency: Column, window_start: Column) -> Column:
    return uuid_from_text(F.concat(F.lit("bar|"), bar_ref(ticker, currency, window_start)))


def normalize_uid(raw: Column) -> Column:
    """The canonical lower-case uid when ``raw`` is UUID text after stripping blanks, else null."""
    stripped = F.btrim(raw, F.lit(BLANKS))
    return F.when(stripped.rlike(UUID_TEXT), F.lower(stripped))
