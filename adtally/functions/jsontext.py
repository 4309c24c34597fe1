"""Strict JSON decoding of event payloads with built-in functions.

A payload is parsed once by `from_json` into a struct whose fields are
VARIANT values, so every field keeps its JSON type (string, number,
boolean, null, array, object) without a second parse.  Single quotes and
bare NaN are refused by parser options; the parser stops after the first
complete value, so the outer braces are checked on the raw text too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "_corrupt_record"
_JSON_WS = " \t\n\r"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def object_schema(names) -> T.StructType:
    """A struct of VARIANT fields for the named top-level keys."""
    return T.StructType([T.StructField(n, T.VariantType()) for n in names]
                        + [T.StructField(_CORRUPT, T.StringType())])


def parse_object(text: Column, names) -> Column:
    """The named top-level keys of a JSON object as VARIANT fields."""
    return F.from_json(text, object_schema(names), STRICT_OPTIONS)


def _outer(text: Column, first: str, last: str) -> Column:
    inner = F.btrim(text, F.lit(_JSON_WS))
    return (F.substring(inner, 1, 1) == F.lit(first)) & (F.substring(inner, -1, 1) == F.lit(last))


# A closing brace followed by a comma or another brace: the only way text that
# starts with `{` and ends with `}` can hold more than one value.
_MORE_AFTER_CLOSE = r"\}[ \t\n\r]*[,{}]"


def _single_value(text: Column) -> Column:
    """True when the text is exactly one JSON value (it is the only element of `[text]`)."""
    options = {k: v for k, v in STRICT_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.VariantType()), options)
    return F.coalesce(F.size(wrapped) == F.lit(1), F.lit(False))


def is_object(text: Column, parsed: Column) -> Column:
    """True when the text is exactly one strict JSON object.

    The reader stops after the first complete object, so text with a closing
    brace followed by more values is parsed again as the only element of an
    array; flat payloads rarely take that second parse.
    """
    shaped = parsed.isNotNull() & parsed[_CORRUPT].isNull() & _outer(text, "{", "}")
    single = F.when(text.rlike(_MORE_AFTER_CLOSE), _single_value(text)).otherwise(F.lit(True))
    return F.coalesce(shaped & single, F.lit(False))


def is_array_text(text: Column) -> Column:
    """True when the text can only be one JSON array, and not several values in a row.

    The reader stops after the first complete array.  Text with a closing
    bracket before its last one must therefore also parse as the only element
    of an array and as the only field of an object.
    """
    as_field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    single = F.when(text.rlike(r"\][\s\S]*\]"), _single_value(text) & as_field).otherwise(F.lit(True))
    return F.coalesce(_outer(text, "[", "]") & single, F.lit(False))


def kind(value: Column) -> Column:
    """JSON type of a variant: STRING, BOOLEAN, VOID (null), OBJECT<..>, ARRAY<..> or a number type; NULL if absent."""
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    return F.coalesce(kind(value).rlike(_NUMBER_TYPES), F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(kind(value) == F.lit("STRING"), F.lit(False))


def is_null_or_absent(value: Column) -> Column:
    return value.isNull() | F.coalesce(kind(value) == F.lit("VOID"), F.lit(False))


def text_of(value: Column) -> Column:
    """A value as text: string content; numbers, booleans, arrays and objects as compact JSON."""
    return F.try_variant_get(value, "$", "string")


# Everything up to and with the next number outside a string.
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Encloses a number that is carried through the parser as a string; payloads don't hold it.
_MARK = "#b1f0c7d2-9e35-4a68-8c1d-7f52e6a90b34#"


def fields_as_written(text: Column, names) -> Column:
    """The named top-level keys of a strict JSON object as text, as a struct.

    Strings give their content.  Numbers come back exactly as written, and
    arrays and objects as compact JSON with their own key order and numbers:
    every number is turned into a marked string before the text is parsed, as
    the parser would write `1.50` as `1.5`.  Of a repeated key the last value
    counts.
    """
    marked = F.regexp_replace(text, F.lit(_UP_TO_NUMBER), F.lit(f'$1"{_MARK}$2{_MARK}"'))
    options = {k: v for k, v in STRICT_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    return F.from_json(marked, T.StructType([T.StructField(n, T.StringType()) for n in names]), options)


def written(value: Column) -> Column:
    """A field of `fields_as_written` without its marks."""
    bare = F.replace(F.replace(value, F.lit(f'"{_MARK}')), F.lit(f'{_MARK}"'))
    return F.when(value.contains(_MARK), F.replace(bare, F.lit(_MARK))).otherwise(value)
