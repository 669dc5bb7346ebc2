"""Test column expressions on hand-picked values. The malformed inputs are synthetic."""

import pytest
from pyspark.sql.functions import col, explode, lit, transform

from tests.support.build import NAN, month
from tunelake.functions import csv_text, dates, lists, missing, names
from tunelake.schemas import FLOAT, INTEGER, TEXT, build_schema


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column function maps each key of `expected` to its value."""

    def assert_maps(column_fn, expected, input_type="string"):
        input_df = spark.range(1).select(
            explode(lit(list(expected)).cast(f"array<{input_type}>")).alias("value")
        )
        assert [
            result for (result,) in input_df.select(column_fn(col("value"))).collect()
        ] == list(expected.values())

    return assert_maps


def test_id_tokens_preserves_empty_duplicate_and_double_quoted_tokens(check):
    expected = {
        "['a', 'a']": ["a", "a"],
        "[]": [""],
        '["a"]': ['"a"'],
        "[ 'a' , ]": ["a", ""],
    }
    check(lists.id_tokens, expected | {"a b": ["ab"], None: None})


def test_listed_ids_deduplicates_in_first_occurrence_order(check):
    check(lists.listed_ids, {"[, 'b', 'a', 'b']": ["b", "a"], "[]": [], None: None})


def test_listed_genres_preserves_case_commas_and_apostrophes(check):
    expected = {
        "['Pop', \"rock 'n' roll\", 'a, b', '', 'Pop']": [
            "Pop",
            "rock 'n' roll",
            "a, b",
        ]
    }
    check(lists.listed_genres, expected | {"['cut": [], "[]": []})


def test_listed_names_unescapes_backslash_sequences(check):
    long_name = "x\\'" * 20_000
    expected = {
        r"""['it\'s "it"', "a\\b", '']""": ['it\'s "it"', "a\\b", ""],
        f"['{long_name}']": ["x'" * 20_000],
    }
    check(lists.listed_names, expected)


def test_first_item_returns_null_for_empty_list(check):
    check(
        lambda text: lists.first_item(lists.listed_ids(text)),
        {"['b', 'a']": "b", "[]": None},
    )


def test_finite_replaces_nan_and_infinity_with_null(check):
    check(
        missing.finite, {1.5: 1.5, NAN: None, float("-inf"): None, None: None}, "double"
    )


def test_release_year_requires_only_four_leading_digits(check):
    check(
        dates.release_year,
        {
            "1999": 1999,
            "2020-99-99": 2020,
            "0000-01": None,
            "199": None,
            " 1999": None,
            "": None,
        },
    )


def test_release_month_requires_valid_month(check):
    check(
        dates.release_month,
        {
            "2020-02-31": month("2020-02"),
            "2020": None,
            "2020-13": None,
            "2020-1-01": None,
        },
    )


def test_is_release_date_requires_valid_date_in_strict_format(check):
    valid = dict.fromkeys(["0001", "2020-02", "2020-02-29", "1582-10-10"], True)
    check(
        dates.is_release_date,
        valid
        | dict.fromkeys(
            ["0000", "2021-02-29", "2020-2", "2020\n", "2020-00", ""], False
        ),
    )


def test_csv_records_are_split_strictly(check):
    def parse_text_fields(record):
        return transform(
            csv_text.try_split_fields(record, 2),
            lambda field: csv_text.try_cast_field(field, TEXT),
        )

    valid = {
        '"x ""q"", y", b ': ['x "q", y', " b "],
        '"",': [None, None],
        '"""",\\': ['"', "\\"],
    }
    valid |= {'"a\r\nb",c': ["a\r\nb", "c"]}
    long_field_case = {'"' + '""' * 50_000 + '",b': ['"' * 50_000, "b"]}
    check(
        parse_text_fields,
        valid
        | long_field_case
        | dict.fromkeys(
            ["a", "a,b,c", 'a,"b', '"a"x,b', 'a"b,c', r'"a\"b",c', "a,b\n"]
        ),
    )


def test_csv_integers_require_ascii_digits_within_int64_range(check):
    valid = {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(["", "7.0", " 7", "1e3", "٧", str(2**63)])
    check(lambda field: csv_text.try_cast_field(field, INTEGER), valid | invalid)


def test_integer_pattern_enforces_exact_int64_bounds(check):
    boundary_values = {
        sign * (2**63 + step * 10**power)
        for sign in (1, -1)
        for step in (-1, 0, 1)
        for power in range(19)
    }
    expected = {
        f"{number:+021d}": -(2**63) <= number < 2**63 for number in boundary_values
    }
    check(
        lambda record: csv_text.matches_schema(record, build_schema(number=INTEGER)),
        expected,
    )


def test_matches_schema_requires_every_field_to_be_valid(check):
    valid = dict.fromkeys(["1,x,2.5", ",,", '"-1","a,""b""","1e3"', '"","",""'], True)
    invalid = dict.fromkeys(
        [
            "1,x",
            "1,x,2,",
            "1.0,x,2",
            "1,x,NaN",
            '"1,x,2',
            '1",x,2',
            " 1,x,2",
            "1,x,2\n",
        ],
        False,
    )
    check(
        lambda record: csv_text.matches_schema(
            record, build_schema(a=INTEGER, b=TEXT, c=FLOAT)
        ),
        valid | invalid,
    )


def test_csv_floats_require_decimal_or_scientific_notation(check):
    valid = {"1": 1.0, "-.5": -0.5, "2.": 2.0, "1.5E-3": 0.0015}
    invalid = dict.fromkeys(["NaN", "inf", "1d", "0x1p3", ".", "1e", "-3 dB"])
    check(lambda field: csv_text.try_cast_field(field, FLOAT), valid | invalid)


def test_recording_title_normalizes_case_and_spaces_and_strips_one_remaster_suffix(
    check,
):
    expected = {
        " CAFÉ   Noir - Remastered ": "café noir",
        "a - remastered - remastered": "a - remastered",
    }
    check(names.recording_title, expected | {"a\tb": "a\tb"})


def test_performer_key_normalizes_spelling_variants(check):
    variants = dict.fromkeys(
        ["The Zoë & Ray Trio", "zoe and ray", " ZOË-RAY "], "zoeray"
    )
    check(
        names.performer_key,
        variants | {"Theo": "theo", "Ольга": "ольга", "!!!": "", None: None},
    )
