"""Column expressions over JSON messages held as Spark VARIANT values.

Messages arrive as bytes with loosely typed fields.  Parsing happens once per
message with ``try_parse_json``, which is strict: bare ``NaN``/``Infinity``
tokens, repeated object keys, truncated text, text after the first value and
anything else that is not JSON give null.  Fields are then inspected by their JSON type
(``schema_of_variant``) and coerced with the rules the book normalisers use,
which follow Python semantics: "falsy" values (null, false, 0, '', [], {})
count as missing, strings are trimmed, integers truncate toward zero.

Every function here returns a Column and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.functions.text import WHITE_SPACE_CLASS, strip, trim_to_null

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# A string holding an integer: optional sign and ASCII digits, white space
# around allowed.
INTEGER_TEXT = f"^[{WHITE_SPACE_CLASS}]*[+-]?[0-9]+[{WHITE_SPACE_CLASS}]*$"

# A string holding a plain decimal number: sign, digits, fraction, exponent,
# white space around allowed.  Words such as 'nan' or 'Infinity' and currency
# signs do not match.
DECIMAL_TEXT = (
    f"^[{WHITE_SPACE_CLASS}]*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    f"[{WHITE_SPACE_CLASS}]*$"
)


def decode_utf8(value: Column) -> Column:
    """Bytes to text when they are valid UTF-8, else null."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


# The string closing the wrapper array that ``parse`` builds around a message,
# as JSON text and as its decoded value.  It starts with an escaped NUL
# character, which no message written by a JSON writer carries at top level.
END_MARK_JSON = '"\\u0000end-of-message"'
END_MARK = "\u0000end-of-message"


def parse(text: Column) -> Column:
    """Strict JSON text to VARIANT; null when the text is not JSON.

    ``try_parse_json`` stops after the first complete value, so text such as
    ``{"a":1} {"b":2}`` or ``{"a":1}x`` would parse as ``{"a":1}``.  To reject
    text after the value in the same single parse, the message is wrapped as
    ``[text,"<END_MARK>"]``: it is one JSON value exactly when the wrapper
    parses to a two-element array whose last element is the mark.  Text after
    the value breaks the wrapper (a syntax error, a third element or an early
    close); only text that itself ends with ``,"<END_MARK>"]`` and more could
    pass, which no message produced by a JSON writer does.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{END_MARK_JSON}]")))
    one_value = F.coalesce(
        (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARK))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull(),
        F.lit(False),
    )
    return F.when(one_value, F.try_variant_get(wrapped, "$[0]", "variant"))


def type_name(v: Column) -> Column:
    """Spark's name for the JSON type of a VARIANT value; null if missing.

    'VOID' is JSON null, 'STRING', 'BOOLEAN', 'BIGINT' / 'DECIMAL(p,s)' /
    'DOUBLE' are numbers, and 'ARRAY<..>' / 'OBJECT<..>' the containers.
    A missing value gives 'MISSING', so that tests on the name are never null.
    """
    return F.coalesce(F.schema_of_variant(v), F.lit("MISSING"))


def kind(v: Column) -> Column:
    """JSON type of a VARIANT as a word: object, array, string, number,
    boolean or null; null when the value itself is missing."""
    t = type_name(v)
    return (
        F.when(t == "MISSING", F.lit(None).cast("string"))
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def field(v: Column, name: str) -> Column:
    """The member ``name`` of a JSON object as VARIANT (SQL null if absent)."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def is_object(v: Column) -> Column:
    return type_name(v).startswith("OBJECT")


def _as(v: Column, spark_type: str) -> Column:
    return F.try_variant_get(v, "$", spark_type)


def is_number(t: Column) -> Column:
    return (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "INT") | (
        t == "FLOAT"
    ) | (t == "SMALLINT") | (t == "TINYINT")


def is_falsy(v: Column, t: Column, s: Column) -> Column:
    """Python truthiness: missing, null, false, 0, '', [] and {} are falsy.

    ``t`` and ``s`` are ``type_name(v)`` and ``string_value(v)``, precomputed."""
    return F.coalesce(
        (t == "MISSING")
        | (t == "VOID")
        | ((t == "BOOLEAN") & ~_as(v, "boolean"))
        | (is_number(t) & (_as(v, "double") == 0))
        | ((t == "STRING") & (s == ""))
        | (t.startswith("ARRAY") & (F.size(_as(v, "array<variant>")) == 0))
        | (t == "OBJECT<>"),
        F.lit(False),
    )


def string_array(v: Column, t: Column | None = None) -> Column:
    """The value as array<string> when it is a JSON array whose elements are
    all strings (an empty array included); null otherwise."""
    t = type_name(v) if t is None else t
    arr = _as(v, "array<string>")
    ok = t.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(arr, lambda x: x.isNull())
    return F.when(ok, arr)


def string_value(v: Column, t: Column | None = None) -> Column:
    """The value when it is a JSON string, else null."""
    t = type_name(v) if t is None else t
    return F.when(t == "STRING", _as(v, "string"))


def integer_value(v: Column, t: Column | None = None) -> Column:
    """The value as a 32-bit int when it is a JSON integer that fits."""
    t = type_name(v) if t is None else t
    return F.when(t == "BIGINT", _as(v, "int"))


# -- coercions used by the normalisers ---------------------------------------
# Each takes what it needs of the field value ``v``, its type name ``t``, its string value
# ``s`` and whether it is ``falsy`` (columns computed once, in earlier projections, since
# reading a VARIANT is slow) and returns expressions over them.  Rules that can reject a
# record return a pair (value, ok).


def text_or_null(t: Column, s: Column, falsy: Column) -> tuple[Column, Column]:
    """Title/author rule: falsy -> null; a string is trimmed and blank gives
    null; any other value rejects."""
    return trim_to_null(s), falsy | (t == "STRING")


def text_or_unknown(t: Column, s: Column, falsy: Column) -> tuple[Column, Column]:
    """Availability/category rule: falsy, but not {} -> 'unknown'; a string is trimmed
    (blank gives ''); any other value rejects."""
    falsy = falsy & ~t.startswith("OBJECT")
    return F.when(falsy, F.lit("unknown")).otherwise(strip(s)), falsy | (t == "STRING")


def integer_text(s: Column) -> Column:
    """A string field holding an integer (sign, ASCII digits, white space
    around) as int; null when it is not such text or overflows 32 bits.  Use
    with ``is_integer_text`` to tell the two apart."""
    return F.when(is_integer_text(s), strip(s).try_cast("int"))


def is_integer_text(s: Column) -> Column:
    return F.coalesce(s.rlike(INTEGER_TEXT), F.lit(False))


def number_as_int(v: Column, t: Column) -> Column:
    """A JSON number truncated toward zero to int; null if it does not fit."""
    return F.when(is_number(t), _as(v, "int"))


def strict_year(t: Column, falsy: Column, as_int: Column, text_int: Column) -> tuple[Column, Column]:
    """Year rule: falsy -> null; integer as is; finite fraction truncated
    toward zero; true -> 1; integer text -> its value; anything else, or a
    result outside 32-bit range, rejects.

    ``as_int`` and ``text_int`` are ``number_as_int`` and ``integer_text``
    of the field, precomputed."""
    value = (
        F.when(falsy, F.lit(None).cast("int"))
        .when(t == "BOOLEAN", F.lit(1))
        .otherwise(F.coalesce(as_int, text_int))
    )
    ok = falsy | (t == "BOOLEAN") | as_int.isNotNull() | text_int.isNotNull()
    return value, ok


def lenient_rating(
    v: Column, t: Column, as_int: Column, int_text: Column, text_int: Column
) -> tuple[Column, Column]:
    """Rating rule: integer as is; finite fraction truncated toward zero;
    true 1, false 0; integer text its value; anything else 0; a result outside
    32-bit range (or a non-finite number) rejects.

    ``as_int``, ``int_text`` and ``text_int`` are ``number_as_int``,
    ``is_integer_text`` and ``integer_text`` of the field, precomputed."""
    num = is_number(t)
    value = (
        F.when(t == "BOOLEAN", F.when(_as(v, "boolean"), 1).otherwise(0))
        .when(num, as_int)
        .when(int_text, text_int)
        .otherwise(F.lit(0))
    )
    ok = ~(num & as_int.isNull()) & ~(int_text & text_int.isNull())
    return value, ok


def price_number(v: Column, t: Column, s: Column) -> Column:
    """Price before the finiteness check: number as double, booleans 1.0 /
    0.0, decimal text its value, else null."""
    return (
        F.when(t == "BOOLEAN", F.when(_as(v, "boolean"), 1.0).otherwise(0.0))
        .when(is_number(t), _as(v, "double"))
        .when(s.rlike(DECIMAL_TEXT), strip(s).try_cast("double"))
    )


def lenient_price(raw: Column) -> Column:
    """Price rule over ``price_number``: finite values as is (negatives
    kept); anything else (including 'nan', 'Infinity', '£5', arrays and
    non-finite results) 0.0."""
    finite = raw.isNotNull() & ~F.isnan(raw) & (F.abs(raw) != F.lit(float("inf")))
    return F.when(finite, raw).otherwise(F.lit(0.0))
