from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions import arrays, numeric, text
from tallyhouse.session import literal_table


def evaluate(spark, expression, schema: str, inputs) -> list:
    columns = [field.split()[0] for field in schema.split(", ")]
    df = literal_table(spark, (dict(zip(columns, row)) for row in inputs), schema)
    return [value for (value,) in df.select(expression).collect()]


def test_ratio_preserves_precision_and_is_null_for_zero_denominator(spark):
    schema = "a decimal(38,2), b decimal(38,2)"
    actual = evaluate(
        spark, numeric.ratio("a", "b"), schema, [(1, 3), (1, 0), (None, 2)]
    )
    assert actual == [1 / 3, None, None]


def test_accuracy_is_floored_at_zero_and_null_without_forecast(spark):
    cases = [(75, 100), (-75, -100), (500, 100), (5, 0)]
    actual = evaluate(spark, numeric.accuracy("a", "f"), "a int, f int", cases)
    assert actual == [0.75, 0.75, 0.0, None]


def test_fast_money_sums_are_exact_to_the_cent(spark):
    amounts = ["9999999999999999.99"] * 50 + ["-0.99", "0.01", "-1234.56", None]
    df = literal_table(spark, ({"a": amount} for amount in amounts), "a decimal(18,2)")
    assert df.agg(*numeric.fast_money_sums("a")).first().a == sum(
        map(Decimal, amounts[:-1])
    )
    assert df.limit(0).agg(*numeric.fast_money_sums("a")).first().a == 0


def test_formats_display_values_by_unit(spark):
    cases = {
        ("999.5", "currency"): "$1,000",
        ("999950", "currency"): "$1000.0K",
        ("-1250", "currency"): "-$1.2K",
        ("1350000", "currency"): "$1.4M",
        ("1250000.000001", "currency"): "$1.3M",
        ("-0.0004", "percentage"): "-0.0%",
        ("-1572.5", "basis_points"): "-1,572 bps",
        ("0.125", "ratio"): "0.12x",
        ("2.5", "Count"): "2",
        ("1234", None): "1,234",
        (None, "ratio"): None,
    }
    actual = evaluate(
        spark, text.display_value("v", "u"), "v decimal(18,6), u string", cases
    )
    assert actual == list(cases.values())


def test_plain_numbers_round_half_away_from_zero_without_exponent(spark):
    cases = {0.1225 * 100: "12.3", -2.25: "-2.3", -0.04: "0.0", 1.54e7: "15400000.0"}
    actual = evaluate(spark, text.format_plain_number("v", 1), "v double", zip(cases))
    assert actual == list(cases.values())


def test_to_identifier_normalizes_text(spark):
    cases = {" Weiß & Co. ": "WEISS_CO", "a--b_c": "A_B_C", "日本": ""}
    assert evaluate(spark, text.to_identifier("t"), "t string", zip(cases)) == list(
        cases.values()
    )


def test_find_duplicates_ignores_nulls(spark):
    inputs = [["b", None, "a", "b", None, "b"], [], None]
    actual = evaluate(
        spark, arrays.find_duplicates(F.col("a")), "a array<string>", zip(inputs)
    )
    assert actual == [["b"], [], []]


def test_last_per_key_follows_array_order(spark):
    items = [
        {"k": "a", "v": 9},
        None,
        {"k": "b", "v": 2},
        {"k": "a", "v": None},
        {"k": None},
    ]
    schema = "a array<struct<k:string,v:int>>"
    actual = evaluate(spark, arrays.last_per_key("a", "k"), schema, [(items,)])
    assert actual == [[("a", None), ("b", 2)]]
