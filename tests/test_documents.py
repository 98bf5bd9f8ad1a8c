"""Tests for extracting typed fields from JSON documents. The malformed values are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.builders import create_dataframe, to_sorted_tuples
from tillhouse.operators.documents import (
    extract_lenient,
    extract_strict,
    find_parse_errors,
)
from tillhouse.quality.deliveries import field_profile
from tillhouse.schemas import DATE, INTEGER, PRICE, TEXT, TIME, record


def create_payloads_df(spark, payloads):
    return create_dataframe(
        spark, "payload string, id int", [(text, i) for i, text in enumerate(payloads)]
    ).repartition(2)


def read_values(spark, data_type, values):
    """Map each JSON literal in `values` to its parsed value as a field of type `data_type`."""
    parsed_df = extract_lenient(
        create_payloads_df(spark, [f'{{"v": {value}}}' for value in values]),
        record(v=data_type),
    )
    return dict(
        zip(
            values,
            (value for _, value in to_sorted_tuples(parsed_df, "id", "v")),
            strict=True,
        )
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_integers_round_half_away_from_zero_with_64_bit_precision(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    expected = {
        "7": 7,
        "7.0": 7,
        '"7"': 7,
        '"007"': 7,
        "2.5": 3,
        "-2.5": -3,
        '"2.5"': 3,
        "1e3": 1000,
        "1e10": 10**10,
    }
    expected |= {
        "2.4999999999999999999": 2,
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys(
        [str(2**63), "1e999", '"1e3"', '" 7"', '"7\\n"', '"two"', '""']
    )
    expected |= dict.fromkeys(["true", "[1]", "{}", "null"])
    assert read_values(spark, INTEGER, list(expected)) == expected


def test_prices_round_to_two_decimal_places(spark):
    valid_prices = {
        "19.99": "19.99",
        '"19.995"': "20",
        "1.005": "1.01",
        "-0.005": "-0.01",
        "99999999.99": "99999999.99",
    }
    expected = {
        text: Decimal(value) for text, value in valid_prices.items()
    } | dict.fromkeys(['"12,50"', "99999999.995"])
    assert read_values(spark, PRICE, list(expected)) == expected


def test_text_fields_decode_strings_and_preserve_other_values_as_raw_json(spark):
    expected = {'" a\\u00e9 "': " aé ", '""': "", '"1.0E7"': "1.0E7", "null": None}
    expected |= {
        text: text
        for text in (
            "216",
            "1.50",
            "12345678.5",
            "1e3",
            "true",
            '[1,"x"]',
            '{"b":1,"a":2}',
        )
    }
    assert read_values(spark, TEXT, list(expected)) == expected


def test_timestamps_preserve_wall_clock_time(spark):
    expected = {
        "2024-01-02": datetime(2024, 1, 2),
        "2024-01-02T23:04:05+02:00": datetime(2024, 1, 2, 23, 4, 5),
        "2024-01-02 23:04:05.1234569Z": datetime(2024, 1, 2, 23, 4, 5, 123456),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024": datetime(1970, 1, 1, 0, 33, 44),
        9999999999: datetime(2286, 11, 20, 17, 46, 39),
    }
    expected |= dict.fromkeys(
        [
            "n/a",
            "",
            "2024-02-30",
            "2024-1-2",
            "2024-01-02Z",
            "2024-01-02 10:00",
            "0000-01-01",
        ]
    )
    expected |= dict.fromkeys(
        ["2024-01-02 24:00:00", "2024-01-02 10:00:60", " 2024-01-02", 10**10, -1, 17.0]
    )
    expected = {
        json.dumps(raw_value): timestamp for raw_value, timestamp in expected.items()
    }
    assert read_values(spark, TIME, list(expected)) == expected


def test_extracts_only_top_level_object_fields_by_exact_name(spark):
    payloads = [
        '{"v":1,"v":2}',
        '{"V":1}',
        '{"inner":{"v":1}}',
        '[{"v":1}]',
        "5",
        "null",
        "{'v':1}",
        '{"v":1,',
        "",
    ]
    parsed_df = extract_lenient(create_payloads_df(spark, payloads), record(v=INTEGER))
    assert [value for _, value in to_sorted_tuples(parsed_df, "id", "v")] == [2] + [
        None
    ] * 8


def test_duplicate_keys_trailing_text_and_large_numbers(spark):
    expected = {
        '{"id_number":12345678901.0,"note":1,"note":2}': (12345678901, None),
        '{"id_number":1,"sku":"A"} junk': (None, None),
        '{"id_number":1},{"id_number":"2"}]': (None, None),
        ' {"id_number":1,"sku":1e400} ': (1, "1e400"),
        '{"sku":-1E400}': (None, "-1E400"),
    }
    parsed_df = extract_lenient(
        create_payloads_df(spark, list(expected)), record(id_number=INTEGER, sku=TEXT)
    )
    assert [
        row[1:] for row in to_sorted_tuples(parsed_df, "id", "id_number", "sku")
    ] == list(expected.values())


def test_extract_strict_raises_on_invalid_number_even_if_column_is_pruned(spark):
    schema = record(n=INTEGER, price=PRICE, at=TIME)
    payloads_df = create_payloads_df(
        spark, ['{"n":"7","at":"n/a"}', '{"n":"two","price":123456789012.5}', "[]"]
    )
    with pytest.raises(PySparkException, match="unreadable n: two"):
        extract_strict(payloads_df, schema).count()
    assert to_sorted_tuples(
        extract_strict(payloads_df, schema, skip_unreadable=True), "id", "n"
    ) == [(0, 7), (2, None)]
    assert to_sorted_tuples(find_parse_errors(payloads_df, schema)) == [
        (1, "n", "two"),
        (1, "price", "123456789012.5"),
    ]


def test_rejects_unsupported_field_type(spark):
    with pytest.raises(TypeError, match="cannot read v as date"):
        extract_lenient(create_payloads_df(spark, ["{}"]), record(v=DATE))


def test_field_profile_counts_duplicate_key_once_using_last_value(spark):
    payloads = [
        '{"a":1,"a":"x","b.c":{"k":1,"k":2}}',
        '{"a":"7","":[1e400]}',
        "{}",
        "{oops",
    ]
    payloads_df = create_dataframe(
        spark,
        "payload string, _loaded_at timestamp_ntz",
        [(text, None) for text in payloads],
    )
    assert to_sorted_tuples(
        field_profile(payloads_df), "field_name", "json_type", "documents"
    ) == [
        (None, "not_an_object", 1),
        ("", "array", 1),
        ("a", "string", 2),
        ("b.c", "object", 1),
    ]
