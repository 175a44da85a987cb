"""Typed, lenient access to JSON fields of topic records.

A record value is parsed once into a VARIANT (``try_parse_json``, null for text
that is not JSON); fields are then read by exact name with the conversion rules
of a lenient JSON table format:

* integer fields take JSON integers, or text whose trimmed form is an integer
  of the target width; anything else is null;
* floating fields take any JSON number, or numeric text;
* text fields take JSON text; numbers and booleans are given as their text.

A strict reader uses :func:`integer_ok` / :func:`text_ok` to tell a field that
is missing or null from one that holds a value of the wrong kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# JSON whitespace that may precede the opening brace of an object.
_JSON_SPACE = " \t\n\r"
# Follows a text that is checked to be one whole JSON value.
_END = 982451653


def parse_value(text: Column) -> Column:
    """VARIANT of a JSON text, null when the text is null or not valid JSON.

    The parser stops at the end of the first value.  So the text is read as the
    first of two elements: what follows it would hide or move the second."""
    def first(pair: Column) -> Column:
        whole = F.try_variant_get(pair, "$[1]", "string").eqNullSafe(F.lit(str(_END))) & F.try_variant_get(pair, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))

    # as the element of an array, the pair has a name, so the text is parsed only once
    pairs = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{_END}]"))))
    return F.get(F.transform(pairs, first), F.lit(0))


def is_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is valid JSON whose top-level value is an object."""
    first = F.substr(F.ltrim(text, F.lit(_JSON_SPACE)), F.lit(1), F.lit(1))
    return parsed.isNotNull() & (first == "{")


def _field(parsed: Column, name: str) -> Column:
    return F.try_variant_get(parsed, f"$.{name}", "variant")


def kind(parsed: Column, name: str) -> Column:
    """Kind of a field: ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``VOID`` (JSON
    null), ``OBJECT<...>``, ...; null when the field is missing."""
    return F.schema_of_variant(_field(parsed, name))


def integer(parsed: Column, name: str, type_: str = "bigint") -> Column:
    k = kind(parsed, name)
    return (
        F.when(k.isin(*_INTEGER_KINDS), F.try_variant_get(parsed, f"$.{name}", type_))
        .when(k == "STRING", F.try_variant_get(parsed, f"$.{name}", "string").try_cast(type_))
    )


def floating(parsed: Column, name: str) -> Column:
    k = kind(parsed, name)
    number = k.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    return (
        F.when(number, F.try_variant_get(parsed, f"$.{name}", "double"))
        .when(k == "STRING", F.try_variant_get(parsed, f"$.{name}", "string").try_cast("double"))
    )


def text(parsed: Column, name: str, only_text: bool = False) -> Column:
    """A text field.  With ``only_text`` a non-text value gives null; otherwise a
    scalar or nested value is given as its JSON text."""
    k = kind(parsed, name)
    s = F.try_variant_get(parsed, f"$.{name}", "string")
    if only_text:
        return F.when(k == "STRING", s)
    return F.when(k.isNotNull() & (k != "VOID"), F.coalesce(s, F.to_json(_field(parsed, name))))


def integer_ok(parsed: Column, name: str, type_: str = "bigint") -> Column:
    """A strict reader accepts a missing or null field, or one that converts."""
    k = kind(parsed, name)
    return k.isNull() | (k == "VOID") | integer(parsed, name, type_).isNotNull()


def text_ok(parsed: Column, name: str) -> Column:
    k = kind(parsed, name)
    return k.isNull() | k.isin("VOID", "STRING")
