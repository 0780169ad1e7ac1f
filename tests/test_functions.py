"""Edge-case tests for the scalar functions."""

from datetime import date
from decimal import Decimal

import pytest

from heliovine.functions import numbers, periods, places, sphere, text
from heliovine.functions.keys import tuple_hash
from tests.helpers import collect_rows


def evaluate(spark, expression: str, schema: str, inputs) -> dict:
    """Map each input (a scalar or a tuple of column values) to the result of the SQL expression."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    results = collect_rows(spark.createDataFrame(rows, schema).selectExpr(expression))
    return {input_value: result for input_value, (result,) in zip(inputs, results)}


def assert_evaluates_to(spark, expression: str, schema: str, cases: dict) -> None:
    assert evaluate(spark, expression, schema, cases) == cases


def test_parse_int_truncates_decimals_and_returns_null_for_invalid_input(spark):
    valid = {"87": 87, "87.5": 87, " 87 ": 87, "+87": 87, "-0.9": 0, "0087": 87}
    boundary = {"87.99999999999999999999": 87, "2147483647": 2147483647}
    invalid = [
        "2147483648",
        "88-90",
        "87.",
        ".5",
        "8 7",
        "87\n",
        "\t87",
        "1e2",
        "٨٧",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        numbers.parse_int("v"),
        "v string",
        valid | boundary | dict.fromkeys(invalid),
    )


def test_parse_double_accepts_only_finite_plain_decimals(spark):
    invalid = [
        "$25",
        "12,50",
        "NaN",
        "Infinity",
        "1e3",
        "5d",
        "0x10",
        "9" * 400,
        "",
        None,
    ]
    cases = {"25": 25.0, " 19.99": 19.99, "-3": -3.0} | dict.fromkeys(invalid)
    assert_evaluates_to(spark, numbers.parse_double("v"), "v string", cases)


def test_parse_double_normalizes_negative_zero(spark):
    assert_evaluates_to(
        spark, f"string({numbers.parse_double('v')})", "v string", {"-0.0": "0.0"}
    )


def test_round_decimal_rounds_half_up_despite_floating_point_error(spark):
    rounded = {1.005: "1.01", 2.6749999999: "2.68", 2.674999: "2.67", -2.675: "-2.68"}
    cases = {value: Decimal(digits) for value, digits in rounded.items()}
    cases |= dict.fromkeys([1e8, 1e300, float("inf"), float("nan"), None])
    assert_evaluates_to(spark, numbers.round_decimal("v"), "v double", cases)


def test_pearson_is_clamped_and_null_for_zero_variance(spark):
    cases = {(3.0, 4.0, 9.0): 0.5, (-6.0000001, 4.0, 9.0): -1.0, (0.0, 0.0, 9.0): None}
    assert_evaluates_to(
        spark, numbers.pearson("c", "x", "y"), "c double, x double, y double", cases
    )


def test_region_search_text_normalizes_most_specific_level(spark):
    cases = {
        ("France", "Rhône", "Côte Brûlée", None): "Cote+Brolee,France",
        ("New Land", None, None, " L’Étang Ôř"): "+L'Etang+Ôř,New+Land",
        ("France", None, None, None): "France",
        (None, "Rhône", None, None): "Rhone",
        (None, None, None, None): "",
    }
    schema = "country string, province string, region_1 string, region_2 string"
    assert_evaluates_to(spark, places.region_search_text(), schema, cases)


def test_vintage_ignores_non_year_numbers_and_winery_prefix(spark):
    cases = {
        ("1912 Cellars 2010 Red", "1912 Cellars"): 2010,
        ("The 1912 Cellars 2010", "1912 Cellars"): 1912,
        ("Lot 72012", "Lot 7"): 2012,
        ("12010 1899 2100 1900", None): 1900,
        ("1912 Cellars NV", "1912 Cellars"): None,
        (None, "Cellars"): None,
    }
    assert_evaluates_to(
        spark, text.vintage("title", "winery"), "title string, winery string", cases
    )


@pytest.mark.parametrize(
    "expression", [f"hex({text.digest('a', 'b')})", tuple_hash("ab")]
)
def test_hash_keys_distinguish_field_boundaries(spark, expression):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("aÿ", None),
        ("a", "ÿ"),
    ]
    pairs += [("a\N{REPLACEMENT CHARACTER}", None), ("a", "\N{REPLACEMENT CHARACTER}")]
    assert len(
        set(evaluate(spark, expression, "a string, b string", pairs).values())
    ) == len(pairs)


def test_literal_escapes_special_characters(spark):
    raw_text = 'it\'s \\ "quoted" \\n\n\\u0041 ${x} ${spark.app.name} 🍷'
    assert collect_rows(spark.range(1).selectExpr(text.literal(raw_text))) == [
        (raw_text,)
    ]


def test_great_circle_distance_handles_date_line_pole_and_antipode(spark):
    km_per_degree = 111.19508023
    cases = {
        (0.0, 179.5, 0.0, -179.5): pytest.approx(km_per_degree),
        (89.0, 0.0, 89.0, 180.0): pytest.approx(2 * km_per_degree),
        (10.0, 20.0, -10.0, -160.0): pytest.approx(180 * km_per_degree),
    }
    assert_evaluates_to(
        spark,
        sphere.great_circle_km(*"abcd"),
        "a double, b double, c double, d double",
        cases,
    )


def test_utc_period_start_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    cases = {
        "2018-03-31T23:59:59.999999Z": date(2018, 1, 1),
        "2018-04-01T00:00:00Z": date(2018, 4, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 10, 1),
    }
    assert_evaluates_to(
        session, periods.utc_period_start("timestamp(v)", "quarter"), "v string", cases
    )
