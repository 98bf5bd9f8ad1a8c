"""JSON validation and top-level field extraction."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType

from tillhouse.functions.numbers import parse_plain_number, round_and_cast
from tillhouse.schemas import TEXT, record

# Disable the non-standard extensions that Spark's JSON reader accepts by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_valid_json(text: Column) -> Column:
    """Check whether `text` is exactly one standard JSON value in valid UTF-8.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash appended as a sentinel, which must be parsed as the second element.
    """
    sentinel = xxhash64(text).cast("string")
    elements = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return is_valid_utf8(text) & get(elements, 1).eqNullSafe(sentinel)


def extract_raw_fields(document: Column, field_names: Sequence[str]) -> Column:
    """Extract the given top-level fields into a struct, with strings unquoted and other values as JSON text.

    Names are case-sensitive. A field is null if absent or JSON null, or if the document is not exactly one object.
    The document is validated in the same parse, using the sentinel check from `is_valid_json`.
    """
    sentinel = xxhash64(document).cast("string")
    wrapped_json = concat(
        lit("["), document, lit(f',{{"{field_names[0]}":"'), sentinel, lit('"}]')
    )
    parsed = from_json(
        wrapped_json,
        ArrayType(record(**dict.fromkeys(field_names, TEXT))),
        _STRICT_JSON_OPTIONS,
    )
    return transform(
        array(parsed),
        lambda pair: when(get(pair, 1)[field_names[0]] == sentinel, pair[0]),
    )[0]


def extract_text_field(document: Column, field_name: str, raw_value: Column) -> Column:
    """Extract a field as text, preserving fractional number literals. `raw_value` comes from `extract_raw_fields`."""
    return coalesce(_extract_number_literal(document, field_name, raw_value), raw_value)


def extract_number_field(
    document: Column, field_name: str, raw_value: Column, data_type: DataType
) -> Column:
    """Extract a field as a number of type `data_type`, or null. `raw_value` comes from `extract_raw_fields`.

    Accepts JSON numbers and strings containing a plain decimal. The raw value of a fractional JSON number has
    been round-tripped through a double, so the few values that need rounding or have an exponent are reparsed
    exactly from the document, or from the original literal if duplicate keys prevent that.
    """
    fraction_regex = (
        rf"(\.[0-9]{{1,{data_type.scale}}})?"
        if isinstance(data_type, DecimalType) and data_type.scale
        else ""
    )
    exact_value = try_variant_get(
        try_parse_json(document), f"$['{field_name}']", "variant"
    )
    return (
        when(raw_value.isNull(), None)
        .when(
            raw_value.rlike(rf"\A-?[0-9]+{fraction_regex}\z"),
            raw_value.try_cast(data_type.simpleString()),
        )
        .when(
            schema_of_variant(exact_value).rlike(r"\A(DECIMAL|DOUBLE)"),
            round_and_cast(exact_value, data_type),
        )
        .otherwise(
            coalesce(
                round_and_cast(
                    _extract_number_literal(document, field_name, raw_value), data_type
                ),
                parse_plain_number(raw_value, data_type),
            )
        )
    )


def infer_field_types(document: Column) -> Column:
    """Return `(field_name, json_type)` for each top-level field in order, or null if the document is not an object.

    The string "7" and the number 7 are indistinguishable when parsed as text, so every string is first
    prefixed with `s`. A value's first character then identifies its type.
    """
    prefixed_json = regexp_replace(document, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    type_by_prefix = expr(
        "map('s', 'string', '{', 'object', '[', 'array', 't', 'boolean', 'f', 'boolean')"
    )

    def describe_field(entry: Column) -> Column:
        matched_type = try_element_at(type_by_prefix, substring(entry["value"], 1, 1))
        json_type = when(entry["value"].isNull(), "null").otherwise(
            coalesce(matched_type, lit("number"))
        )
        return struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    return transform(
        map_entries(
            from_json(prefixed_json, "map<string,string>", _STRICT_JSON_OPTIONS)
        ),
        describe_field,
    )


def _extract_number_literal(
    document: Column, field_name: str, raw_value: Column
) -> Column:
    """Return a field's original literal if it is a JSON number with a fraction or an exponent.

    The parser formats such numbers as doubles, so 12345678.50 becomes 1.23456785E7 and 1e400 becomes "Infinity".

    The lambda also keeps the projection out of whole-stage code generation, where a document's fields
    would produce a single method too large for the JVM to compile.
    """
    literals = regexp_extract_all(
        document, lit(rf'"\Q{field_name}\E"\s*:\s*(-?[0-9]+[.eE][0-9eE+-]+)'), 1
    )
    unquoted_value = btrim(raw_value, lit('"'))
    original_literal = get(
        F.filter(
            literals,
            lambda literal: literal.try_cast("double").cast("string") == unquoted_value,
        ),
        0,
    )
    return when(
        (raw_value < ":") & (raw_value.contains(".") | raw_value.endswith('Infinity"')),
        original_literal,
    )
