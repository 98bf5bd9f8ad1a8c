"""Extract typed columns from the top-level fields of JSON documents.

Every operator takes a DataFrame with a `payload` column and the schema of the fields to extract, parses each
document once, and passes the other columns through. String fields return strings unchanged and other values
as JSON text. Numbers are rounded half away from zero. Timestamps are parsed by `parse_event_time` and
never count as parse errors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions.json_text import (
    extract_raw_fields,
    extract_number_field,
    extract_text_field,
)
from tillhouse.functions.times import parse_event_time
from tillhouse.operators.frames import any_of, with_column_evaluated_once


def extract_lenient(documents: DataFrame, schema: StructType) -> DataFrame:
    """Return one typed row per document, with unparseable values set to null."""
    return _cast_fields(_parse_payload(documents, schema), schema)


def extract_strict(
    documents: DataFrame, schema: StructType, skip_unreadable: bool = False
) -> DataFrame:
    """Return one typed row per document, failing the job if a numeric field cannot be parsed.

    With `skip_unreadable`, those documents are dropped instead; `find_parse_errors` reports them.
    The check is a filter, so it applies even if the query never selects the field.
    """
    parsed = _parse_payload(documents, schema)
    for field in _numbers(schema):
        error = raise_error(
            concat(lit(f"unreadable {field.name}: "), _raw_value(field))
        )
        parsed = parsed.filter(
            when(_is_unparseable(field), False if skip_unreadable else error).otherwise(
                True
            )
        )
    return _cast_fields(parsed, schema)


def find_parse_errors(documents: DataFrame, schema: StructType) -> DataFrame:
    """Return a (`field_name`, `raw_value`) row per document and numeric field that is present but unparseable."""
    numeric_fields = _numbers(schema)
    invalid_df = _parse_payload(documents, StructType(numeric_fields)).filter(
        any_of(map(_is_unparseable, numeric_fields))
    )
    return invalid_df.select(
        *_passthrough_columns(invalid_df), inline(_parse_errors(numeric_fields))
    )


def extract_with_errors(documents: DataFrame, schema: StructType) -> DataFrame:
    """Return the `extract_lenient` result with each document's parse errors in a `findings` array."""
    return _cast_fields(
        _parse_payload(documents, schema).withColumn(
            "findings", _parse_errors(_numbers(schema))
        ),
        schema,
    )


def _parse_errors(numeric_fields: list[StructField]) -> Column:
    errors = [
        struct(
            lit(field.name).alias("field_name"),
            when(_is_unparseable(field), _raw_value(field)).alias("raw_value"),
        )
        for field in numeric_fields
    ]
    return F.filter(array(*errors), lambda error: error["raw_value"].isNotNull())


def _parse_payload(documents: DataFrame, schema: StructType) -> DataFrame:
    return with_column_evaluated_once(
        documents, "_texts", extract_raw_fields(col("payload"), schema.names)
    )


def _cast_fields(parsed: DataFrame, schema: StructType) -> DataFrame:
    return parsed.select(
        *(_typed_value(field).alias(field.name) for field in schema),
        *_passthrough_columns(parsed),
    )


def _passthrough_columns(parsed: DataFrame) -> list[str]:
    return [name for name in parsed.columns if name not in ("payload", "_texts")]


def _numbers(schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if isinstance(field.dataType, DecimalType | IntegralType)
    ]


def _field_text(field: StructField) -> Column:
    return col(f"_texts.`{field.name}`")


def _raw_value(field: StructField) -> Column:
    return extract_text_field(col("payload"), field.name, _field_text(field))


def _typed_value(field: StructField) -> Column:
    match field.dataType:
        case StringType():
            return _raw_value(field)
        case TimestampNTZType():
            return parse_event_time(_field_text(field))
        case DecimalType() | IntegralType():
            return extract_number_field(
                col("payload"), field.name, _field_text(field), field.dataType
            )
    raise TypeError(f"cannot read {field.name} as {field.dataType.simpleString()}")


def _is_unparseable(field: StructField) -> Column:
    return _field_text(field).isNotNull() & _typed_value(field).isNull()
