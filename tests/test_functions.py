"""Test column expressions on explicit edge cases, and against the standard library on generated inputs."""

import re
import sys
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfprice.functions import (
    barcodes,
    display,
    parsing,
    paths,
    text,
    times,
    wildcards,
)


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_maps_values(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_trimming_matches_python_strip_for_all_whitespace(spark):
    chars = [
        *filter(str.isspace, map(chr, range(sys.maxunicode))),
        "\u200b",
        "\ufeff",
        "\0",
        "~",
        "\x7f",
        "é",
    ]
    values = [
        value
        for char in chars
        for value in (char, f"{char}a b", f"a b{char}", f" {char}a{char} ")
    ]
    assert apply_column_function(spark, parsing.trimmed, values) == [
        value.strip() or None for value in values
    ]


def test_parse_id(spark):
    valid = {
        "9": 9,
        "+9": 9,
        "009": 9,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = dict.fromkeys(
        ["2147483648", "9.0", "1_0", "", "+", "9\n", "\x019", "\u0669", None]
    )
    assert_maps_values(spark, parsing.parse_id, valid | invalid)


def test_parse_price(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "15e-2": "0.15",
        ".5": "0.5",
        "5.": "5",
        "1e-400": "0",
    }
    # The first value parses to the same double as 1.005, so it rounds up.
    valid |= {
        "1.00499999999999999999": "1.01",
        "1.00499999999": "1",
        "99999999.994": "99999999.99",
    }
    invalid = dict.fromkeys(
        [
            "99999999.995",
            "1e8",
            "inf",
            "nan",
            "12,50",
            "$9",
            "1.5f",
            "0x1p3",
            ".",
            "1e",
            None,
        ]
    )
    assert_maps_values(
        spark,
        parsing.parse_price,
        {raw: Decimal(parsed) for raw, parsed in valid.items()} | invalid,
    )


def test_parse_local_price(spark):
    valid = {
        "$99": "99",
        "$ 99.9": "99.9",
        "12,50": "12.5",
        "1.234,50": "1234.5",
        "$1.234": "1234",
        "$1.23": "1.23",
    }
    valid |= {"-1,50": "-1.5", "-$3": "-3", "$ +3.5": "3.5"}
    invalid = dict.fromkeys(
        ["1.6162,00", "1,234", "$", "$$9", "9$", "-$-1,50", "100.000.000,00", None]
    )
    assert_maps_values(
        spark,
        parsing.parse_local_price,
        {raw: Decimal(parsed) for raw, parsed in valid.items()} | invalid,
    )


def test_display_price_rounds_half_to_even(spark):
    cases = {
        "1200.50": "$1200",
        "101.50": "$102",
        "-3.20": "$-3",
        "-0.40": "$0",
        "99999999.99": "$100000000",
    }
    cases = {Decimal(price): formatted for price, formatted in cases.items()}
    assert_maps_values(spark, display.display_price, cases, "decimal(10,2)")


def test_display_name_prefixes_are_configurable(spark):
    def format_name(name):
        return display.format_display_name(
            F.lit(9), name, {9: ("Nueve ", ["Mini"]), 10: ("Diez ", ["Express"])}
        )

    assert_maps_values(
        spark, format_name, {"Mini": "Nueve Mini", "Express": "Express", None: None}
    )


def test_tokenization_matches_unicode_nfd_normalization(spark):
    def tokenize(value):
        base_chars = (
            char
            for char in unicodedata.normalize("NFD", value)
            if unicodedata.category(char)[0] != "M"
        )
        return re.findall("[a-z0-9]+", "".join(base_chars).lower())

    # Use only characters whose category is unchanged since Unicode 3.2, so the JVM version does not affect the result.
    old_category = unicodedata.ucd_3_2_0.category
    stable_chars = [
        char
        for char in map(chr, range(0xD800))
        if old_category(char) == unicodedata.category(char)
    ]
    values = [
        f"a{char}b" for char in stable_chars if unicodedata.category(char) != "Cn"
    ]
    assert apply_column_function(spark, text.words, values) == [
        tokenize(value) for value in values
    ]


def test_parse_pack_size(spark):
    cases = {
        "X500G": ("kg", 0.5),
        "2,25 Lt": ("l", 2.25),
        "6 u. de 330cc": ("l", 0.33),
        "x 12 un": ("un", 12.0),
    }
    cases |= dict.fromkeys(["1 kg o 0 g", "2 gatos", "1  kg", "5 lé", "3 g2", "kg", ""])
    assert_maps_values(
        spark,
        lambda description: text.parse_pack_size(text.extract_pack_size(description)),
        cases,
    )


def test_barcode_status(spark):
    cases = {
        "96385074": "valid",
        "02000000000176": "valid",
        "96385075": "bad_check_digit",
        "12": "bad_length",
    }
    assert_maps_values(
        spark,
        barcodes.barcode_status,
        cases | dict.fromkeys(["", "96385074\n", "9638507x"], "not_digits"),
    )


def test_archive_member_path_parsing(spark):
    assert_maps_values(
        spark,
        paths.dated_folder,
        {"2025-13-45/a": "2025-13-45", "2025-01-31": None, "x/2025-01-31/": None},
    )
    chain_cases = {
        "d/a_comercio-lista-09.zip": 9,
        "comercio-a-9/b.zip": None,
        f"comercio-a-{2**63}.zip": None,
    }
    assert_maps_values(spark, paths.zip_chain, chain_cases)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            times.local_weekday,
            {datetime(2024, 1, 1, 2, 59, 59): 6, datetime(2024, 1, 1, 3): 0},
        ),
        (times.serving_day, {datetime(2024, 1, 2, 13, 9, 59): date(2024, 1, 1)}),
        (times.serving_day, {datetime(2024, 1, 2, 13, 10): date(2024, 1, 2)}),
        (
            lambda ts: times.floor_time(ts, 30),
            {datetime(1969, 1, 1, 23, 59, 59, 9): datetime(1969, 1, 1, 23, 30)},
        ),
    ],
)
def test_time_boundaries(spark, function, cases):
    assert_maps_values(spark, function, cases, "timestamp_ntz")


def matches_like_pattern(description, term):
    tokens = re.findall(r"\\?.", f"%{term}%", re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token) or re.escape(token[-1]) for token in tokens
    )
    return re.fullmatch(regex, description, re.DOTALL) is not None


short_texts = st.lists(st.text("ab %_\\]$.\n🧉", max_size=5), min_size=30, max_size=30)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(descriptions=short_texts, terms=short_texts)
def test_wildcards_follow_sql_like_semantics(spark, descriptions, terms):
    def matches(pair):
        return wildcards.matches(
            pair[0],
            wildcards.extract_literal_text(pair[1]),
            wildcards.wildcard_to_regex(pair[1]),
        )

    pairs = list(product(descriptions + terms, terms))
    assert apply_column_function(spark, matches, pairs, "array<string>") == [
        matches_like_pattern(*pair) for pair in pairs
    ]
