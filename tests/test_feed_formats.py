"""Fuzz tests comparing the feed parsers with Python's standard library on thousands of corrupted synthetic lines."""

import csv
import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from tests.builders import create_dataframe
from tillhouse.operators.documents import extract_lenient
from tillhouse.schemas import INTEGER, PRICE, TEXT, TIME, TRANSACTION, record
from tillhouse.sources.feeds import json_lines, transaction_csv


def corrupt_lines(lines, alphabet, count=4000):
    """Yield `count` lines sampled from `lines`, each with up to three characters inserted, replaced or removed."""
    rng = random.Random(0)
    for _ in range(count):
        line = rng.choice(lines)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice([*alphabet, ""])
                + line[pos + rng.randrange(2) :]
            )
        yield line


def parse_lines(spark, parser, lines):
    rows = parser(
        create_dataframe(
            spark,
            "line string, line_bytes binary",
            [(line, line.encode()) for line in lines],
        )
    ).collect()
    assert 0.1 < sum(row.problem is None for row in rows) / len(rows) < 0.9
    return rows


def fitted(number, kind):
    """Round a decimal to the scale of data type `kind`, returning None on overflow."""
    if abs(number) > 10**20:
        return None
    rounded = number.quantize(
        Decimal("0.01" if kind == PRICE else 1), context=Context(50, ROUND_HALF_UP)
    )
    in_range = abs(rounded) < 10**8 if kind == PRICE else -(2**63) <= rounded < 2**63
    return rounded if in_range else None


def read(text, kind):
    """Parse `text` as data type `kind`, returning None if it is invalid."""
    if kind == TEXT:
        return text
    if kind != TIME:
        return (
            fitted(Decimal(text), kind)
            if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text)
            else None
        )
    try:
        is_local_timestamp = re.fullmatch(
            r"\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(\.\d+)?", text
        )
        return datetime.fromisoformat(text) if is_local_timestamp else None
    except ValueError:
        return None


def is_json(text):
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_transaction_csv_matches_reference_parser(spark):
    lines = [
        "9223372036854775807,2024-02-29 23:59:59.5,7.5,a@example.test,FR,99999999.99,EUR,CARD",
        '"1","2025-07-01T00:00:00","","""A, B"" <é>",,-0.005,"","CARD, VOUCHER"',
    ]
    for row in parse_lines(
        spark, transaction_csv, corrupt_lines(lines, '",.-+ 0159eT:\\')
    ):
        try:
            (fields,) = csv.reader([row.line], strict=True)
        except csv.Error:
            fields = []
        if len(fields) != len(TRANSACTION):
            assert row.problem == ("bad_layout", None), row.line
            continue
        values = [
            read(text, column.dataType) if text else None
            for text, column in zip(fields, TRANSACTION)
        ]
        invalid_columns = [
            name
            for name, text, value in zip(TRANSACTION.names, fields, values)
            if text and value is None
        ]
        assert row.problem == (
            ("bad_value", invalid_columns[0]) if invalid_columns else None
        ), row.line
        assert list(row.record) == values, row.line


def test_json_lines_validation_matches_reference_parser(spark):
    lines = [
        '{"a":[1,-2.5e3,true,null],"b":{"c":"\\u00e9\\n"}}',
        '[{"a":0},"x"]',
        '"text"',
        "10.5",
        "null",
    ]
    for row in parse_lines(
        spark, json_lines, corrupt_lines(lines, "{}[],:\"'\\ \t01.-+eu/#\x00\x0c\xa0")
    ):
        assert (row.problem is None) == is_json(row.line), row.line


def test_json_numbers_match_reference_parser(spark):
    values = [
        "9223372036854775807.4",
        "99999999.994",
        "-12.5",
        "1.005e2",
        '"10.505"',
        '"9223372036854775807"',
    ]
    payloads = [
        f'{{"n":{value},"price":{value}}}'
        for value in corrupt_lines(values, "0459.-e, ")
        if is_json(value)
    ]
    payloads_df = create_dataframe(
        spark, "payload string, sent string", zip(payloads, payloads)
    )
    for row in extract_lenient(payloads_df, record(n=INTEGER, price=PRICE)).collect():
        value = json.loads(
            row.sent,
            parse_int=Decimal,
            parse_float=Context(50, traps=[]).create_decimal,
        )["n"]
        convert = read if isinstance(value, str) else fitted
        assert (row.n, row.price) == (
            convert(value, INTEGER),
            convert(value, PRICE),
        ), row.sent
