"""Test the column functions on hand-picked edge cases and against plain Python on generated text."""

import re
import unicodedata
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import fields, numbers, places, text, times
from starloom.functions.fingerprint import fingerprint
from tests import support

INFINITY = float("inf")
NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
NUMBER_LIKE_PATTERN = r" ?[+-]?[019]{0,21}\.?[05]{0,21}(e-?[0-9]{0,2})?"

hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def apply(spark, func, values):
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), pa.string())}))
    return df.select(func(F.col("value"))).toArrow().column(0).to_pylist()


def assert_function_outputs(spark, func, cases):
    assert dict(zip(cases, apply(spark, func, cases))) == cases


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with support.settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_unit_name_requires_exact_event_match(spark):
    cases = {
        "dwell": "seconds",
        "scroll": "pixels",
        **dict.fromkeys(["click", "Dwell", "scroll ", None], "count"),
    }
    assert_function_outputs(spark, fields.unit_name, cases)


def test_banner_ids_split_into_name_and_size(spark):
    cases = {
        "a_300x600": ["a", "300x600"],
        "a": ["a", None],
        "a_300x600_v2": ["a_300x600_v2", "300x600"],
        "a_1x1_2x2": ["a_1x1", "1x1"],
        "300x600": ["300x600", "300x600"],
        "_3x6": ["", "3x6"],
        "a_3X6": ["a_3X6", None],
        "a_３００x٦٠": ["a", "３００x٦٠"],
        "a_3x6\n": ["a\n", "3x6"],
        "a_3x6\r": ["a_3x6\r", "3x6"],
        "a_3x6\n\n": ["a_3x6\n\n", "3x6"],
        "": ["", None],
        None: [None, None],
    }
    assert_function_outputs(
        spark,
        lambda value: F.array(fields.banner_name(value), fields.banner_size(value)),
        cases,
    )


def test_category_paths_keep_inner_empty_levels(spark):
    cases = {
        "/a/b/c/d": list("abcd"),
        "//a/": ["a"],
        "a//c": ["a", "", "c"],
        "/": [""],
        "": [""],
        " /a": [" ", "a"],
    }
    assert_function_outputs(spark, fields.category_path, cases | {None: None})


def test_entity_names_are_trimmed_lowercased_and_deduplicated(spark):
    cases = {
        " Ada ,ADA,, ,Bo  Cup ": ["ada", "bo  cup"],
        '"x,y"': ['"x', 'y"'],
        "\tÉ": ["\té"],
        "": [],
        None: None,
    }
    assert_function_outputs(spark, fields.entity_names, cases)


def test_countries_are_normalized_by_alias_or_title_case(spark):
    cases = {
        " USA ": "United States",
        "\tuk\n": "United Kingdom",
        "\x1fDEUTSCHLAND\xa0": "Germany",
        "ESPAÑA": "Spain",
        "UAE": "Uae",
        " fRANCE ": " France ",
        "south  korea": "South  Korea",
        "côte d'ivoire": "Côte D'Ivoire",
        "": "",
        None: None,
    }
    assert_function_outputs(spark, places.standard_country, cases)


def test_city_alias_lookup_ignores_spaces(spark):
    cases = {
        "N Y C": "New York",
        "sao paulo": "São Paulo",
        "SÃO PAULO": "São Paulo",
        "st petersburg": "Saint Petersburg",
        "st. petersburg": "St. Petersburg",
        "new\tyork": "New\tYork",
        "o'dell 2nd": "O'Dell 2Nd",
        None: None,
    }
    assert_function_outputs(spark, places.standard_city, cases)


def test_custom_aliases_replace_defaults(spark):
    assert_function_outputs(
        spark,
        lambda value: places.standard_city(value, {"bigapple": "NYC"}),
        {"Big Apple": "NYC", "nyc": "Nyc"},
    )
    assert_function_outputs(
        spark, lambda value: places.standard_country(value, {}), {"usa": "Usa"}
    )


def test_title_case_matches_python_on_unicode_3_2_letters(spark):
    letters = [
        chr(code)
        for code in range(0x2500)
        if unicodedata.ucd_3_2_0.category(chr(code)) in ("Lu", "Ll", "Lt")
    ]
    samples = [f"{letter}{letter}-a{letter} {letter}A" for letter in letters]
    # Spark uses Unicode 16, which added uppercase mappings for U+019B and U+0264 that older Python versions lack.
    unicode_16_overrides = {
        "ƛƛ-aƛ ƛA": "\ua7dcƛ-Aƛ \ua7dca",
        "ɤɤ-aɤ ɤA": "\ua7cbɤ-Aɤ \ua7cba",
    }
    assert_function_outputs(
        spark,
        text.title_case,
        {sample: sample.title() for sample in samples} | unicode_16_overrides,
    )


@hypothesis_settings
@given(samples=st.lists(st.text("aZ ßǆÉİŉﬁ\u02bc'-1\t서\u0301"), min_size=100))
def test_title_case_matches_python_on_mixed_characters(spark, samples):
    assert_function_outputs(
        spark, text.title_case, {sample: sample.title() for sample in samples}
    )


def test_fold_keeps_only_base_letters_and_digits(spark):
    cases = {
        "New-York 2": "newyork2",
        "SÃO": "sao",
        "İzmir": "izmir",
        "Ørsta": "ørsta",
        "—²": "",
        None: None,
    }
    assert_function_outputs(
        spark, text.fold, cases | {"서울": unicodedata.normalize("NFD", "서울")}
    )


def test_to_long_parses_only_exact_integers(spark, any_ansi_mode):
    cases = {
        **dict.fromkeys(
            [
                "12",
                " 12\n",
                "\v12\f",
                "+12",
                "0012",
                "12.",
                "12.0",
                "1.2e1",
                "1200E-2",
                ".12e2",
            ],
            12,
        ),
        **dict.fromkeys(["0", "-0.0", "0e999999999999", ".0"], 0),
        **dict.fromkeys(
            [
                "12.5",
                "12." + "0" * 40 + "1",
                "0." + "9" * 19,
                "1e-999999999",
                "1e999999999999",
            ],
            None,
        ),
        **dict.fromkeys(
            [
                "",
                ".",
                "e1",
                "1e",
                "inf",
                "NaN",
                "１２",
                "\x0012",
                "12\xa0",
                "1_2",
                str(2**63),
                None,
            ],
            None,
        ),
        "1" + "0" * 60 + "e-60": 1,
        "0" * 60 + "7": 7,
        "9007199254740993": 9007199254740993,
        "9007199254740993.0": 9007199254740993,
        f"{2**63 - 1}.0": 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(-(2**63) - 1): None,
    }
    assert_function_outputs(spark, numbers.to_long, cases)


def test_to_double_parses_only_decimals_and_infinities(spark, any_ansi_mode):
    cases = {
        **{"12.5": 12.5, " -5e-2\t": -0.05, ".5": 0.5, "6.": 6.0, "1e999": INFINITY},
        **{"INF": INFINITY, " +Infinity ": INFINITY, "-inf": -INFINITY},
        **dict.fromkeys(
            ["", "NaN", "12,5", "2d", "1.5f", "0x1p4", "infinit", "٣", None], None
        ),
    }
    assert_function_outputs(spark, numbers.to_double, cases)


@hypothesis_settings
@given(
    samples=st.lists(st.from_regex(NUMBER_LIKE_PATTERN, fullmatch=True), min_size=60)
)
def test_numeric_parsing_matches_python_decimal(spark, samples):
    decimals = {
        sample: Decimal(sample) if NUMBER_PATTERN.fullmatch(sample) else None
        for sample in samples
    }
    integers = {
        s: int(v)
        for s, v in decimals.items()
        if v is not None and v == int(v) and -(2**63) <= v < 2**63
    }
    assert_function_outputs(
        spark, numbers.to_long, {sample: integers.get(sample) for sample in samples}
    )
    assert_function_outputs(
        spark,
        numbers.to_double,
        {s: None if v is None else float(v) for s, v in decimals.items()},
    )


def test_event_times_are_parsed_strictly_as_utc(spark, any_ansi_mode):
    malformed = [
        "",
        "2025-08-01",
        "2025-08-01T10:00:00",
        "2025-08-01 10:00:00Z",
        "2025-08-01  10:00:00",
    ]
    malformed += [
        "2025-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2025-08-01 24:00:00",
        "2025-08-01 23:59:60",
    ]
    malformed += [
        "2025-08-01 10:00:00.",
        "2025-08-01 10:00:00.0123456789",
        "2025-08-01 10:00:00\n",
        "2025-0-1 0:0:0",
    ]
    valid = {
        " 2025-8-1 1:2:3.5 ": utc_datetime(2025, 8, 1, 1, 2, 3, 500_000),
        "2024-02-29 23:59:59.999999999": utc_datetime(2024, 2, 29, 23, 59, 59, 999_999),
        "1582-10-10 00:00:00": utc_datetime(1582, 10, 10),
        "0001-01-02 00:00:00": utc_datetime(1, 1, 2),
        None: None,
    }
    assert_function_outputs(
        spark, times.parse_event_time, valid | dict.fromkeys(malformed)
    )
    assert_function_outputs(
        spark,
        times.is_malformed_time,
        dict.fromkeys(valid, False) | dict.fromkeys(malformed, True),
    )


def test_iso_times_are_normalized_to_utc_or_null_if_invalid(spark):
    cases = {
        " 2025-08-01T10:00:00 ": "2025-08-01 10:00:00",
        "2025-08-01 01:00:00.25+03:00": "2025-07-31 22:00:00.25",
        "1969-12-31T23:59:59.9999999Z": "1969-12-31 23:59:59.999999",
        **dict.fromkeys(
            ["2025-08-01", "01/08/2025 10:00", "2025-02-30T00:00:00", "", None]
        ),
    }
    assert_function_outputs(
        spark, lambda value: times.format_event_time(times.parse_iso_time(value)), cases
    )


def test_day_boundary_is_utc_midnight_including_before_epoch(spark):
    cases = {
        "1969-12-31 23:59:59.999999": date(1969, 12, 31),
        "9999-12-31 23:59:59.999999": date(9999, 12, 31),
    }
    assert_function_outputs(
        spark, lambda value: times.utc_day(times.parse_event_time(value)), cases
    )
    assert_function_outputs(
        spark,
        lambda value: times.date_key(value.cast("date")),
        {"2024-02-29": 20240229, None: None},
    )


def test_fingerprints_match_known_values(spark):
    cases = {
        "": -7286425919675154353,
        "u1": 7313556432661986459,
        "São Paulo": -4330536682151386912,
        None: None,
    }
    assert_function_outputs(spark, fingerprint, cases)
    assert_function_outputs(spark, fingerprint, {None: None})


def test_fingerprints_match_guava_across_input_lengths(spark):
    base_text = "".join(chr(33 + position * position % 90) for position in range(5000))
    samples = [base_text[:length] for length in (*range(270), 1024, 1025, 5000)] + [
        "é\0😀" * n for n in range(30)
    ]
    assert_function_outputs(
        spark,
        fingerprint,
        {sample: support.guava_fingerprint(spark)(sample) for sample in samples},
    )
