"""Edge-case tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import labels, measures, parsing
from tallyhouse.functions.currency import currency_code, to_usd_rounded
from tests.support import collect_as_dict, rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(column_fn, expected, input_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {input_type}"
        )
        assert (
            collect_as_dict(
                input_df.withColumn("result", column_fn("value")), "value", "result"
            )
            == expected
        )

    return assert_outputs


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parses_only_plain_decimals(check, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = ["12", "  -3.500 ", "007", "0.000001", "123456789012345678.5"]
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "1,250.00",
        "40.000-",
        "1e3",
        "NaN",
        "1 2",
        "12\n",
        "\t12",
        "١٢",
        "9" * 40,
    ]
    check(
        parsing.number, {text: Decimal(text) for text in valid} | dict.fromkeys(invalid)
    )


def test_whole_number_parses_only_integers_up_to_nine_digits(check):
    valid = {"007": 7, " -12  ": -12, "999999999": 999_999_999}
    check(
        parsing.whole_number,
        valid | dict.fromkeys([None, "", "1.0", "1234567890", "3-"]),
    )


def test_erp_dates_are_parsed_in_utc(check):
    valid = {
        "/Date(0)/": date(1970, 1, 1),
        "/Date(-1)/": date(1969, 12, 31),
        "/Date(86399999)/": date(1970, 1, 1),
        "/Date(1780561766000+0000)/": date(2026, 6, 4),
        "/Date(253402300799999)/": date(9999, 12, 31),
        "/Date(-62135596800000)/": date(1, 1, 1),
    }
    out_of_range = [
        "/Date(253402300800000)/",
        "/Date(-62135596800001)/",
        f"/Date({'9' * 30})/",
    ]
    malformed = [
        None,
        "",
        "/Date()/",
        "/Date(0+0100)/",
        " /Date(0)/",
        "/Date(0)/\n",
        "/date(0)/",
        "20250101",
    ]
    check(parsing.erp_date, valid | dict.fromkeys(out_of_range + malformed))


def test_erp_dates_parse_consistently_across_thirteen_digit_boundary(check):
    expected = {
        "/Date(9999999999999)/": date(2286, 11, 20),
        "/Date(10000000000000)/": date(2286, 11, 20),
        "/Date(-1+0000)/": date(1969, 12, 31),
        f"/Date({'0' * 30})/": date(1970, 1, 1),
        "/Date(253402300800000+0000)/": None,
    }
    check(parsing.erp_date, expected)


def test_currency_codes_are_upper_cased(check):
    check(currency_code, {"USD": "USD", "eur": "EUR", "Gbp": "GBP", "": "", None: None})


def test_iso_date_requires_strict_format_and_valid_date(check):
    invalid = [
        None,
        "",
        "2025-02-29",
        "2025-1-5",
        "2025-01",
        "2025-01-05 ",
        "2025-01-05T10:00",
        "0000-01-01",
    ]
    check(parsing.iso_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid))


def test_is_marked_and_is_filled_never_return_null(check):
    check(
        parsing.is_marked, {"X": True, "x": False, "X ": False, "": False, None: False}
    )
    check(parsing.is_filled, {"a": True, " ": True, "": False, None: False})


def test_cents_round_half_away_from_zero(check):
    expected = {
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        0.004: Decimal("0.00"),
        float("inf"): None,
    }
    check(measures.cents, expected, "double")


def test_rounding_tolerates_floating_point_error(check):
    check(
        lambda value: measures.round_half_up(value, 1),
        {84.94999999999999: 85.0, 84.9499: 84.9, -0.05: -0.1},
        "double",
    )


def test_multiply_decimals_preserves_precision_for_small_and_large_operands(check):
    squares = {
        "0.000001": Decimal("1e-12"),
        "1000000000000.5": Decimal("1000000000001000000000000.25"),
        "9" * 18: None,
    }
    check(
        lambda text: measures.multiply_decimals(
            parsing.number(text), parsing.number(text)
        ),
        squares,
    )


def test_multiply_decimals_uses_scale_twelve_regardless_of_magnitude(check):
    expected_strings = {
        "3": "-0.000000003",
        "1.2345": "-0.000000001235",
        "12345678901234567890.5": "-12345678901.2345678905",
    }
    expected = {text: Decimal(value) for text, value in expected_strings.items()}
    check(
        lambda text: measures.multiply_decimals(
            parsing.number(text), parsing.number("'-0.000000001'")
        ),
        expected,
    )


def test_is_unfit_number_flags_only_well_formed_numbers_exceeding_precision_or_scale(
    check,
):
    unflagged = [
        "9" * 20,
        "0" * 30 + "1",
        "1.123456789000000",
        "n/a" * 9,
        "1" * 30 + "x",
    ]
    flagged = ["1" + "0" * 20, " -0.0000000001 "]
    check(
        parsing.is_unfit_number,
        dict.fromkeys(unflagged, False) | dict.fromkeys(flagged, True),
    )


def test_percentages_handle_zero_negative_and_null_denominators(check):
    check(
        lambda denominator: measures.percent(F.lit(1), denominator),
        {4: 25.0, -4: -25.0, 0: None, None: None},
        "int",
    )
    check(
        lambda denominator: measures.percent_or_zero(F.lit(1), denominator),
        {4: 25.0, -4: 0.0, 0: 0.0, None: 0.0},
        "int",
    )


def test_buckets_apply_inclusive_or_exclusive_thresholds(check):
    check(
        lambda value: labels.bucket_at_most(value, {"in": 7}, "out"),
        {7: "in", 8: "out", None: "out"},
        "int",
    )
    check(
        lambda value: labels.bucket_at_least(value, {"in": 7}, "out"),
        {7: "in", 6: "out", None: "out"},
        "int",
    )
    check(
        lambda value: labels.bucket_above(value, {"in": 7}, "out"),
        {8: "in", 7: "out", None: "out"},
        "int",
    )


def test_describe_code_returns_unmapped_codes_unchanged(check):
    check(
        lambda code: labels.describe_code(code, {"1": "one"}),
        {"1": "one", "2": "2", "": "", None: "Unknown"},
    )


def test_highest_priority_label_uses_priority_not_alphabetical_order(spark):
    risks_df = spark.createDataFrame(
        [(1, "LOW"), (1, "MEDIUM"), (1, None), (2, None)], "id int, risk string"
    )
    highest_risk_df = risks_df.groupBy("id").agg(
        labels.highest_priority_label("risk", ["HIGH", "MEDIUM", "LOW"])
    )
    assert rows(highest_risk_df) == [(1, "MEDIUM"), (2, None)]


def test_unknown_currencies_convert_at_the_fallback_rate(spark, check):
    rates_df = spark.createDataFrame(
        [(80.0, 0.5, None)],
        "inr_per_usd double, eur_per_usd double, sar_per_usd double",
    )
    expected = {"USD": 160, "EUR": 320, "SAR": None} | dict.fromkeys(
        ["INR", "GBP", "usd", "", None], 2
    )
    check(lambda currency: to_usd_rounded(F.lit(160), currency, rates_df), expected)
