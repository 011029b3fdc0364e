"""Decoding the JSON bodies of account requests.

Bodies are parsed once into Spark's VARIANT type, which keeps each value's JSON
type (string, integer, exact decimal, double) so that a name must be a JSON
string while an amount may be a number or a string holding one.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def enclosed(text: Column) -> Column:
    """``text`` parsed as the member ``__only_value`` of a larger object; null when that can't be parsed.

    Anything before or after the text changes the larger object. A field that an object repeats doesn't make it
    unreadable; this is a setting of the session, which is made here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit('{"__only_value":'), text, F.lit(',"__after_value":1}')))


def is_one_object(text: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else."""
    return encloses_object(enclosed(text))


def encloses_object(outer: Column) -> Column:
    """Whether the text that :func:`enclosed` parsed is one JSON object and nothing else.

    ``outer`` is looked at twice, so over many rows it should be a column of its own, not a parse.
    """
    members = F.size(outer.cast("map<string,variant>"))
    return F.coalesce((members == 2) & F.schema_of_variant(F.try_variant_get(outer, "$.__only_value", "variant"))
                      .startswith("OBJECT"), F.lit(False))


def parse_body(body: Column) -> Column:
    """The body as VARIANT when it is one JSON object, else null."""
    return F.when(is_one_object(body), F.try_parse_json(body))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(v: Column, name: str) -> Column:
    """The JSON type of field ``name`` (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``VOID`` ...)."""
    return F.schema_of_variant(_field(v, name))


def string_field(v: Column, name: str) -> Column:
    """Field ``name`` when it is a JSON string, else null."""
    return F.when(json_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def number_field(v: Column, name: str) -> Column:
    """Field ``name`` as decimal(38,18) when it is a JSON number or a string holding one."""
    t = json_type(v, name)
    as_number = F.try_variant_get(v, f"$.{name}", "decimal(38,18)")
    text = F.try_variant_get(v, f"$.{name}", "string")
    as_text = F.when(text.rlike(JSON_NUMBER), text.try_cast("decimal(38,18)"))
    return F.when(t.rlike(NUMERIC_TYPES), as_number).when(t == "STRING", as_text)


def int_field(v: Column, name: str) -> Column:
    """Field ``name`` as int when it is a whole number (or a string holding one) in the 32-bit range."""
    n = number_field(v, name)
    ok = (n == F.floor(n)) & (n >= F.lit(INT_MIN)) & (n <= F.lit(INT_MAX))
    return F.when(ok, n.cast("int"))
