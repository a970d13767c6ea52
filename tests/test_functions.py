"""Tests for column expressions, covering edge cases and parity with plain Python.

The malformed strings in these tests are synthetic.
"""

import math
import random
from datetime import date

from pyspark.sql import functions as F

from pitwall.functions import cleaning, dates, labels, statistics
from pitwall.functions.json_text import is_json
from tests.support import make_df, rows_of


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate the expression on a `value` column and return a dict of input to result."""
    df = make_df(
        spark, f"value {data_type}", [(value,) for value in values]
    ).repartition(2)
    return dict(df.select("value", expression).collect())


def generate_random_texts(alphabet, count=3000):
    rng = random.Random(7)
    return {"".join(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(count)}


def test_clean_text_matches_python_strip(spark):
    padded = [f"{chr(code)}a b{chr(code)}" for code in range(0x3100)]
    texts = [*padded, *generate_random_texts(" \t\n\x85\u00a0\u200b\ufeffé🏁a")]
    expected = {text: text.strip() or None for text in texts}
    assert evaluate(spark, cleaning.clean_text("value"), texts) == expected


def test_clean_number_matches_python_float_for_decimals(spark):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    texts = generate_random_texts("0159..eE+- \u2003df")
    expected = {text: parse_finite_float(text) for text in texts}
    assert evaluate(spark, cleaning.clean_number("value"), texts) == expected


def test_unsupported_number_formats_return_null(spark):
    invalid = [
        "nan",
        "inf",
        "-Infinity",
        "1e999",
        "0x1p3",
        "1_0",
        "１２",
        "\x001",
        "1,5",
        "",
        None,
    ]
    assert set(evaluate(spark, cleaning.clean_number("value"), invalid).values()) == {
        None
    }
    assert set(evaluate(spark, cleaning.clean_integer("value"), invalid).values()) == {
        None
    }


def test_clean_integer_truncates_toward_zero_within_int64_range(spark):
    expected = {
        "-2.9": -2,
        "1.0": 1,
        " 1e3\n": 1000,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    assert evaluate(spark, cleaning.clean_integer("value"), expected) == expected


def test_seconds_to_milliseconds_truncates_floating_point_product(spark):
    expected = {64.002: 64001, 90.5: 90500, -0.0015: -1, 1e300: None, None: None}
    assert (
        evaluate(spark, cleaning.seconds_to_milliseconds("value"), expected, "double")
        == expected
    )


def test_clean_date_requires_supported_format_and_valid_date(spark):
    valid = ["2024-03-05", "2024/3/5", "05-03-2024", "5/3/2024", "\u00a02024-03-05\n"]
    invalid = [
        "2023-02-29",
        "03/25/2024",
        "24-03-05",
        "2024-003-05",
        "2024-03-05T15:00",
        "2024-03/05",
    ]
    expected = {
        **dict.fromkeys(valid, date(2024, 3, 5)),
        **dict.fromkeys([*invalid, "0000-01-01", "1-1-0000", "2024", "", None]),
        "1582-10-10": date(1582, 10, 10),
    }
    assert evaluate(spark, cleaning.clean_date("value"), expected) == expected


def test_weekend_window_crosses_month_boundaries_and_requires_valid_date(spark):
    window = dates.weekend_window("value")
    date_and_bounds = F.array(
        dates.format_date_key("value"), window["start_date"], window["end_date"]
    )
    expected = {
        20240301: ["2024-03-01", "2024-02-27", "2024-03-02"],
        20231231: ["2023-12-31", "2023-12-28", "2024-01-01"],
        20230431: ["2023-04-31", None, None],
        -1230405: ["-123-04-05", None, None],
        9990101: [None, None, None],
        None: [None, None, None],
    }
    assert evaluate(spark, date_and_bounds, expected, "bigint") == expected


def test_is_json_requires_exactly_one_strict_json_value(spark):
    valid = [
        "[]",
        ' {"a": 1, "a": 2}\n',
        "null",
        "1.5e3",
        '"text"',
        '[{"closed": false}]',
    ]
    invalid = [
        *(
            None,
            "",
            " ",
            "[1,]",
            "[01]",
            "[NaN]",
            "{'a': 1}",
            '["a\tb"]',
            "\ufeff[]",
            '{"a": 1',
        ),
        *(
            "[1] x",
            "[1][2]",
            "[1],[2]",
            "[1]]",
            "{}}",
            '[1],"a":2',
            '[1],"closed":true} x',
        ),
    ]
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert evaluate(spark, is_json("value"), expected) == expected


def test_session_codes_match_names_exactly(spark):
    expected = {
        "Race": "R",
        "Qualifying": "Q",
        "Sprint": "SPR",
        "Race ": "RAC",
        None: None,
    }
    assert evaluate(spark, labels.session_code(F.col("value")), expected) == expected


def test_position_changes_over_five_places_are_major(spark):
    expected = {6: "major_gain", 5: "minor_gain", 1: "minor_gain", 0: "no_change"}
    expected |= {-1: "minor_loss", -5: "minor_loss", -6: "major_loss"}
    assert (
        evaluate(spark, labels.classify_position_change("value"), expected, "bigint")
        == expected
    )


def test_chart_labels_shorten_names_and_sign_only_nonzero_changes(spark):
    df = make_df(
        spark,
        "code string, team string, race string, grid bigint, position bigint, gained bigint",
        [
            ("ABC", "🏁 Long Team Name", "Saudi Arabian Grand Prix", 9, 2, 7),
            ("ABC", "Team", "A Very Long Name Indeed Grand Prix", 1, 4, -3),
            (None, "Team", "Cup", 6, 6, 0),
        ],
    )
    labels_df = df.select(
        labels.value_label("gained", "grid", "position"),
        labels.axis_label("code", "team", "race"),
    )
    assert rows_of(labels_df) == [
        ("+7 (P9 → P2)", "ABC (🏁 Long Team )\nSaudi GP"),
        ("-3 (P1 → P4)", "ABC (Team)\nA Very Long Name Ind"),
        ("0 (P6 → P6)", None),
    ]


def test_constant_column_across_partitions_has_exact_mean_and_null_fit(spark):
    points_df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "20.1D AS x", "double(id) AS y"
    )
    stats_df = points_df.agg(
        statistics.clamped_mean("x"),
        statistics.correlation("x", "y"),
        *statistics.fit_linear_regression("y", "x"),
    )
    assert rows_of(stats_df) == [(20.1, None, None, None)]
