"""Decoding and encoding JSON tick messages with built-in JSON functions.

A tick message is ``{"tickerType":..,"time":"yyyy-MM-dd HH:mm:ss",
"last":{"value":<number>,"currency":..},"volume":<int>}``. Decoding parses each
value twice: with every field as text, which tells an absent or null field from
one that is present but unusable, and as VARIANT, which keeps every digit of the
price and tells whether the value is one object. Messages of the usual compact
form are cut at their quotation marks instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.functions.json_bodies import JSON_NUMBER, is_one_object
from tickbars.functions.render import price_text, time_text

TEXT_TICK = "tickerType string, time string, last struct<value string, currency string>, volume string"

MESSAGE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# The usual forms of JSON numbers, which need no closer look.
SHORT_PRICE = r"^-?(0|[1-9][0-9]*)(\.[0-9]{1,3})?\z"
SHORT_VOLUME = r"^-?(0|[1-9][0-9]{0,8})\z"
# Text that JSON writes as it is.
PLAIN_TEXT = r"^[ !#-\[\]-~]*\z"
# A tick as feeds usually write it: no blanks, no escapes, and numbers in their usual forms.
PLAIN_TICK = (r'^\{"tickerType":"[ !#-\[\]-~]*","time":"[ !#-\[\]-~]*","last":\{"value":-?(0|[1-9][0-9]*)(\.[0-9]{1,3})?,'
              r'"currency":"[ !#-\[\]-~]*"\},"volume":-?(0|[1-9][0-9]{0,8})\}\z')


def plain_pieces(value: Column) -> Column:
    """A tick of the usual form cut at its quotation marks, which is much faster than parsing it; null for others."""
    return F.when(value.rlike(PLAIN_TICK), F.split(value, '"'))


def plain_tick(pieces: Column) -> Column:
    """The fields of a tick cut by :func:`plain_pieces`, shaped like ``TEXT_TICK``."""
    text = lambda k, around="": F.btrim(F.get(pieces, F.lit(k)), F.lit(around)) if around else F.get(pieces, F.lit(k))
    return F.struct(text(3).alias("tickerType"), text(7).alias("time"),
                    F.struct(text(12, ":,").alias("value"), text(15).alias("currency")).alias("last"),
                    text(18, ":}").alias("volume"))


def is_json_object(value: Column) -> Column:
    """True when ``value`` is one complete JSON object (white space around it allowed)."""
    return is_one_object(value)


def parse_message_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (24-hour, a real date and time) as a UTC timestamp, else null."""
    return F.when(text.rlike(MESSAGE_TIME), text.try_cast("timestamp"))


def decimals(number: Column) -> Column:
    """How many decimals the text of a JSON number needs; negative for numbers that end in zeros."""
    digits = F.regexp_replace(number, r"[eE].*$|[-.]", "")
    zeros = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    exponent = F.coalesce(F.regexp_extract(number, r"[eE](.*)$", 1).try_cast("int"), F.lit(0))
    return F.length(F.regexp_extract(number, r"\.([0-9]+)", 1)) - zeros - exponent


def price_as_written(outer: Column) -> Column:
    """The text of the price, with every digit, in a JSON tick parsed by ``json_bodies.enclosed``."""
    message = F.try_variant_get(outer, "$.__only_value", "variant")
    return F.try_variant_get(message, "$.last.value", "string")


def exact_price(text: Column) -> Column:
    """The price written as ``text``, if it is a JSON number with at most three decimals.

    Null for others and for prices beyond decimal(19,3). The number is taken as it is written: nothing is rounded.
    ``text`` is looked at several times, so it should be a column of its own, not a parse of the message.
    """
    fits = text.rlike(SHORT_PRICE) | (text.rlike(JSON_NUMBER) & (decimals(text) <= 3))
    return F.when(fits, text.try_cast("decimal(19,3)"))


def whole_volume(text: Column) -> Column:
    """A whole number (JSON number or a text holding one) within the 32-bit range, else null."""
    v = F.when(text.rlike(JSON_NUMBER), text.try_cast("decimal(38,18)"))
    ok = (v == F.floor(v)) & (v >= F.lit(INT_MIN)) & (v <= F.lit(INT_MAX))
    return F.when(text.rlike(SHORT_VOLUME), text.try_cast("int")).when(ok, v.cast("int"))


def encode_tick(ticker: Column, ts: Column, price: Column, currency: Column, volume: Column) -> Column:
    """Compact JSON text with keys tickerType, time, last{value,currency}, volume in that order.

    The price is written from its decimal text, so it keeps exactly three decimals.
    """
    or_null = lambda text: F.coalesce(text, F.lit("null"))
    return F.concat(
        F.lit('{"tickerType":'), json_string(ticker), F.lit(',"time":"'), or_null(time_text(ts)),
        F.lit('","last":{"value":'), or_null(price_text(price)), F.lit(',"currency":'), json_string(currency),
        F.lit('},"volume":'), or_null(volume.cast("string")), F.lit("}"))


def json_string(text: Column) -> Column:
    """``text`` as a quoted JSON string, escaped the way ``to_json`` escapes it."""
    wrapped = F.to_json(F.struct(text.alias("s")))
    # to_json writes {"s":"..."}; keep the quoted value.
    escaped = F.regexp_extract(wrapped, r'^\{"s":(.*)\}$', 1)
    return F.when(text.rlike(PLAIN_TEXT), F.concat(F.lit('"'), text, F.lit('"'))).otherwise(escaped)
