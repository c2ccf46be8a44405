import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from formbook.functions import probabilities, results, text, times


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.range(1).select(
        F.explode(F.array(*(F.lit(v).cast(data_type) for v in values))).alias("value")
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.team_key,
            {
                "Ash FC": "ash_fc",
                " São-Elm ": "_são-elm_",
                "ФК": "фк",
                "": "",
                None: None,
            },
        ),
        (
            text.trimmed_or_null,
            {" H\t": "H", "a b": "a b", " \t": None, "\u00a0D": "D", None: None},
        ),
        (
            text.parse_integer,
            {" 3 ": 3, "0\t": 0, "+4": 4, "-2147483648": -(2**31)}
            | dict.fromkeys(["3.0", "2012/13", "2147483648", "1 2", "", None]),
        ),
        (
            text.parse_number,
            {" 2.5\n": 2.5, "3.": 3.0, "-.5": -0.5, "1.2e1": 12.0, "0": 0.0}
            | dict.fromkeys(
                [
                    "NaN",
                    "Infinity",
                    "2,10",
                    "5/2",
                    "1.5d",
                    "0x1p3",
                    "1e999",
                    ".",
                    "",
                    None,
                ]
            ),
        ),
        (
            text.parse_day_first_date,
            {"14/05/2023": date(2023, 5, 14), "29/02/2024": date(2024, 2, 29)}
            | dict.fromkeys(
                ["31/02/2023", "1/5/2023", "14/05/23", " 14/05/2023", "2023-05-14"]
            )
            | {"01/01/0000": None},
        ),
        (
            text.parse_iso_date,
            {"2023-05-14": date(2023, 5, 14)}
            | dict.fromkeys(
                ["2023-5-14", "2023-05-14T10", "2023-05-14\n", "2023", "2023-02-29"]
            ),
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases), strict=True))
        == cases
    )


def test_dates_and_timestamps_use_utc_regardless_of_session_timezone(spark):
    midnight_millis = apply_column_function(
        spark,
        lambda day: F.unix_millis(times.utc_midnight(day)),
        ["2023-05-14"],
        "date",
    )
    assert midnight_millis == [1_684_022_400_000]
    timestamps = [
        "2021-03-09 00:00:00Z",
        "2018-11-04 00:30:09.9Z",
        "1969-12-31 23:59:59.5Z",
    ]
    assert apply_column_function(spark, times.utc_text, timestamps, "timestamp") == [
        "2021-03-09T00:00:00Z",
        "2018-11-04T00:30:09Z",
        "1969-12-31T23:59:59Z",
    ]


def test_outcomes_are_inverted_for_away_team(spark):
    result_codes = ["H", "D", "A", "h", None]
    assert apply_column_function(
        spark, lambda r: results.side_outcome(r, F.lit(True)), result_codes
    ) == [*"WDL", None, None]
    assert apply_column_function(
        spark, lambda r: results.side_outcome(r, F.lit(False)), result_codes
    ) == [*"LDW", None, None]
    assert apply_column_function(spark, results.result_index, result_codes) == [
        0,
        1,
        2,
        None,
        None,
    ]
    assert apply_column_function(spark, results.league_points, [*"WDL", None]) == [
        3,
        1,
        0,
        None,
    ]


def test_implied_probabilities_are_null_if_any_odds_are_invalid(spark):
    home_odds = [1.5, None, math.nan, math.inf, 0.0, -2.0]
    odds_df = spark.createDataFrame(
        [(home, 4.0, 6.0) for home in home_odds], "h double, d double, a double"
    )
    valid_row, *invalid_rows = odds_df.select(
        probabilities.implied_probabilities(odds_df.columns)
    ).collect()
    assert tuple(valid_row) == pytest.approx((8 / 13, 3 / 13, 2 / 13))
    assert invalid_rows == [(None, None, None)] * 5


def test_most_probable_result_breaks_ties_in_home_draw_away_order(spark):
    probs = [(0.4, 0.4, 0.2), (0.2, 0.4, 0.4), (0.1, 0.2, 0.7), (None, None, None)]
    df = spark.createDataFrame(probs, "p_home double, p_draw double, p_away double")
    assert [
        row[0] for row in df.select(probabilities.most_probable_result()).collect()
    ] == [*"HDA", None]


def test_log_loss_is_finite_and_propagates_nulls(spark):
    losses = apply_column_function(
        spark, probabilities.log_loss, [8 / 13, 0.0, None], "double"
    )
    assert losses == [pytest.approx(0.485508), pytest.approx(-math.log(1e-15)), None]
