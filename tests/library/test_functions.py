import hashlib
import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from statloom.functions import (
    conditions,
    dates,
    draws,
    numeric,
    probability,
    text,
    vectors,
)
from tests.support import assert_close, table


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression for each given value of column ``x``."""

    def evaluate(expression, data_type, *values):
        return [
            row[0]
            for row in table(spark, f"x {data_type}", *zip(values))
            .select(expression)
            .collect()
        ]

    return evaluate


def test_trim_handles_unicode_whitespace(apply):
    assert apply(text.trim("x"), "string", "\t a b 　\n", "​a", None) == [
        "a b",
        "​a",
        None,
    ]
    assert apply(text.trim_to_null("x"), "string", " \t", " a") == [None, "a"]
    assert apply(text.is_blank("x"), "string", None, " ", "a") == [True, True, False]


def test_string_concatenation_skips_nulls(apply):
    assert apply(text.paste("x", lit(1), sep="-"), "string", "a", None) == ["a-1", "1"]
    assert apply(
        text.format_template("{x} is {n}%", n=lit(5)), "string", "a", None
    ) == ["a is 5%", " is 5%"]


def test_regex_distinguishes_no_match_from_empty_match(apply):
    assert apply(text.detect("x", "b+"), "string", "abc", "c", None) == [
        True,
        False,
        None,
    ]
    assert apply(text.extract("x", "a([0-9]*)", 1), "string", "a12", "ab", "b") == [
        "12",
        "",
        None,
    ]


def test_words_tokenizes_on_non_letters(apply):
    assert apply(text.words("x"), "string", "Été x2y, don't", None) == [
        ["été", "x", "y", "don", "t"],
        None,
    ]


def test_pseudonymize_uses_salted_hash_and_preserves_nulls(apply):
    assert apply(text.pseudonymize("x", "s"), "string", "é", None) == [
        hashlib.sha1("sé".encode()).hexdigest(),
        None,
    ]


def test_integers_are_parsed_leniently(apply):
    expected = {
        " 3.7\t": 3,
        "-3.7": -3,
        "007": 7,
        "1e3": 1000,
        "2147483647.9": 2147483647,
    }
    expected |= dict.fromkeys(["2147483648", "1e999", "1d", "0x1p3", "NaN", "", None])
    assert apply(numeric.parse_int("x"), "string", *expected) == list(expected.values())


@pytest.mark.parametrize(
    ("build", "expected"),
    [
        (lambda: numeric.truncate("x"), [-2, 0, 3, None]),
        (lambda: numeric.zap_small("x", 1), [-2.5, 0, 3.5, None]),
        (lambda: numeric.clamp("x", 0.0, 1.0), [0, 0.5, 1, None]),
        (lambda: numeric.positive_part("x"), [0, 0.5, 3.5, None]),
        (lambda: numeric.soft_threshold("x", 1.0), [-1.5, 0, 2.5, None]),
        (lambda: numeric.ridge_shrink("x", 1.0), [-1.25, 0.25, 1.75, None]),
    ],
)
def test_numeric_functions_preserve_nulls(apply, build, expected):
    assert apply(build(), "double", -2.5, 0.5, 3.5, None) == expected


def test_non_finite_values_become_null(apply):
    assert apply(
        numeric.finite_or_null("x"), "double", math.nan, math.inf, -math.inf, 1e308
    ) == [None, None, None, 1e308]


def test_conditions_follow_three_valued_logic(apply):
    x = col("x")
    assert apply(conditions.if_else(x > 1, "yes", "no"), "int", 2, 1, None) == [
        "yes",
        "no",
        None,
    ]
    assert apply(
        conditions.case_when([(x > 1, "a"), (x > 0, "b")]), "int", 2, 1, 0
    ) == ["a", "b", None]
    assert apply(
        conditions.recode(x, {1: "one", None: "none"}, "?"), "int", 1, None, 2
    ) == ["one", "none", "?"]
    assert apply(
        conditions.recode_by_substring(x, {"b": 1, "a": 2}, 0),
        "string",
        "ab",
        "a",
        None,
    ) == [1, 2, 0]
    assert apply(conditions.null_if(x, 0, -1), "int", 0, -1, 3) == [None, None, 3]


def test_naive_timestamps_ignore_session_time_zone(spark, apply):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        dst_gap_time = datetime(2024, 3, 10, 2, 30)
        inputs = (
            "2024-03-10T02:30",
            "2024-02-30T00:00",
            "2024-03-10T02:30:00",
            "2024-03-10T24:00",
            "2024-03-10T02:30\n",
        )
        assert apply(dates.parse_datetime("x"), "string", *inputs) == [
            dst_gap_time,
            None,
            None,
            None,
            None,
        ]
        assert apply(dates.format_datetime("x"), "timestamp_ntz", dst_gap_time) == [
            inputs[0]
        ]
        assert apply(dates.to_minutes("x"), "timestamp_ntz", dst_gap_time) == [
            28_500_630
        ]
        assert apply(dates.from_minutes("x"), "bigint", 28_500_630) == [dst_gap_time]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dates_combine_with_time_strings(apply):
    combined = dates.combine_date_time(lit(date(2024, 5, 19)), "x")
    times = apply(combined, "string", "18:05", " 6:05pm", "12:00 AM", "13:00pm", "noon")
    assert [time and time.strftime("%H:%M") for time in times] == [
        "18:05",
        "18:05",
        "00:00",
        None,
        None,
    ]
    assert apply(dates.format_date("x"), "date", date(2024, 5, 9)) == [
        "Thursday, May 9, 2024"
    ]


def test_vector_algebra_and_kernels(spark):
    a, b = lit([3, 0, -4]), lit([1.0, 2.0, 2.0])
    cases = [
        *(
            (vectors.norm(a, p), norm)
            for p, norm in [(0, 2), (1, 7), (2, 5), (3, 91 ** (1 / 3)), (math.inf, 4)]
        ),
        (vectors.add(a, b), [4, 2, -2]),
        (vectors.scale(a, 2), [6, 0, -8]),
        (vectors.normalize(a), [0.6, 0, -0.8]),
        (vectors.dot(a, b), -5),
        (vectors.distance(a, b, 1), 10),
        (vectors.cosine(a, b), -1 / 3),
        (vectors.cosine(a, lit([0, 0, 0])), None),
        (vectors.polynomial_kernel(2)(a, b), 16),
        (vectors.kernel_distance(a, b, vectors.dot), 44),
        (
            vectors.kernel_distance(a, b, vectors.rbf_kernel(0.1)),
            2 - 2 * math.exp(-4.4),
        ),
    ]
    for actual, (_, expected) in zip(
        spark.range(1).select(*(column for column, _ in cases)).first(), cases
    ):
        assert_close(actual, expected)


def test_link_functions_are_accurate_in_the_tails(apply):
    scores = [-800.0, -30.0, -9.0, -1.5, 0.0, 0.3, 8.9, 800.0]
    expected_cdf = [math.erfc(-score / math.sqrt(2)) / 2 for score in scores]
    assert_close(
        apply(probability.normal_cdf("x"), "double", *scores, None),
        [*expected_cdf, None],
        rtol=1e-12,
        atol=0,
    )
    assert_close(
        apply(probability.cauchy_cdf("x"), "double", *scores),
        0.5 + np.arctan(scores) / np.pi,
    )
    assert_close(
        apply(probability.softplus("x"), "double", *scores),
        np.logaddexp(0, scores),
        atol=0,
    )
    assert_close(
        apply(probability.sigmoid("x"), "double", *scores),
        np.exp(scores - np.logaddexp(0, scores)),
    )
    assert_close(
        apply(probability.softmax("x"), "array<double>", [1000.0, 1000 + math.log(3)]),
        [[0.25, 0.75]],
    )


def test_log_likelihoods(apply):
    counts = [0, 1, 20, 21, 10**6]
    assert_close(
        apply(probability.log_factorial("x"), "int", *counts),
        [math.lgamma(n + 1) for n in counts],
        1e-14,
    )
    assert_close(
        apply(probability.log_poisson_pmf("x", 3.0), "int", 2), math.log(4.5) - 3
    )
    assert apply(probability.log_poisson_pmf("x", 0.0), "int", 0, 1) == [0, -math.inf]
    assert_close(
        apply(probability.log_normal_pdf("x", 1.0, 4.0), "double", 3.0),
        -0.5 - math.log(8 * math.pi) / 2,
    )
    probs = lit([0.5, 0.25, 0.25])
    assert_close(
        apply(probability.log_multinomial_pmf("x", probs), "array<int>", [3, 1, 1]),
        math.log(0.15625),
    )


def test_bootstrap_weights_have_unit_mean_and_variance(spark):
    weights_df = spark.range(100_000).select(
        draws.poisson_weight(draws.uniform(1, "id")).alias("n")
    )
    assert_close(
        weights_df.selectExpr("avg(n)", "var_pop(n)", "avg(int(n = 0))").first(),
        [1, 1, 1 / math.e],
        rtol=0.02,
    )
