import math
import random
from decimal import Decimal
from fractions import Fraction
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from shelfmargin.functions import numbers, student_t, text
from shelfmargin.functions.aggregates import sum_money
from shelfmargin.functions.parsing import parse, parse_measurement
from shelfmargin.schemas import BIGINT, DATE, MONEY
from shelfmargin.session import create_small_df

A, B = "a", "b"


def evaluate(spark, expression, rows, schema):
    return [
        value
        for (value,) in create_small_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_sum_money_is_exact_across_full_decimal_range(spark):
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randint(1 - 10**digits, 10**digits - 1)).scaleb(-4)
        for digits in range(1, 16)
        for _ in range(300)
    ]
    amounts += [Decimal("99999999999.9999")] * 20_000
    rows = [(index % 500, amount) for index, amount in enumerate(amounts)] + [
        (500, None)
    ]
    df = create_small_df(spark, rows, "group int, amount decimal(15,4)")
    sums_df = df.rollup("group").agg(sum_money("amount"), F.sum("amount"))
    assert sums_df.dtypes[1][1] == "decimal(25,4)"
    assert all(actual == expected for _, actual, expected in sums_df.collect())


@pytest.mark.parametrize(
    ("on_zero", "expected"),
    [
        ("zero", ["0.0"] * 3),
        ("null", ["None"] * 3),
        ("infinity", ["inf", "-inf", "nan"]),
    ],
)
def test_ratio_with_zero_divisor(spark, on_zero, expected):
    rows = [(3, 0), (-3, 0), (0, 0), (0, -2), (3, 2)]
    actual = evaluate(
        spark, numbers.ratio(F.col(A), F.col(B), on_zero), rows, "a long, b long"
    )
    assert list(map(str, actual)) == [*expected, "0.0", "1.5"]


def test_equivalent_fractions_give_same_ratio(spark):
    rows = [(Decimal("0.1"), 1), (Decimal("0.3"), 3), (Decimal("0.7"), 7)]
    actual = evaluate(
        spark, numbers.ratio(F.col(A), F.col(B)), rows, "a decimal(25,4), b long"
    )
    assert actual == [0.1] * 3


def test_rounded_percent_rounds_exact_quotient_half_to_even(spark):
    pairs = [
        (1, 800),
        (3, 800),
        (-1, 800),
        (3, -800),
        (1, 3),
        (0, 5),
        (10**18 + 1, 8 * 10**20),
    ]
    rows = [(Decimal(part), Decimal(total)) for part, total in [*pairs, (1, 0)]]
    actual = evaluate(
        spark,
        numbers.rounded_percent(F.col(A), F.col(B)),
        rows,
        "a decimal(25,4), b decimal(38,4)",
    )
    assert actual == [
        *(round(Fraction(100 * part, total), 2) for part, total in pairs),
        None,
    ]


@pytest.mark.parametrize("kind", ["decimal(25,4)", "decimal(38,4)"])
def test_format_compact_amount(spark, kind):
    expected = {
        "1234567": " 1.23 M",
        "1225000": " 1.22 M",
        "1225000.0001": " 1.23 M",
        "1235000": " 1.24 M",
        "123456789012345678": " 123456789012.35 M",
        "999999": " 1000.00 K",
        "1000": " 1.00 K",
        "999.995": "1000.00",
        "2.675": "2.68",
        "0": "0.00",
        "-2500000": "-2500000.00",
    }
    rows = [(Decimal(amount),) for amount in expected]
    assert evaluate(
        spark, numbers.format_compact_amount(F.col(A)), rows, f"a {kind}"
    ) == list(expected.values())


def test_strip_and_collapse_use_same_whitespace_definition(spark):
    characters = [chr(code_point) for code_point in range(1, 0x3100)]
    rows = [(f"{char}a{char}{char}b{char}",) for char in characters]
    actual = evaluate(
        spark, F.struct(text.strip(F.col(A)), text.collapse(F.col(A))), rows, "a string"
    )
    for char, (raw,), normalized in zip(characters, rows, actual):
        is_space = char.isspace() and char not in "\x1c\x1d\x1e\x1f"
        assert tuple(normalized) == ((raw[1:-1], "a b") if is_space else (raw, raw))


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (
            BIGINT,
            ["+7", "-007", "9223372036854775807"],
            [" 7", "7\n", "7.0", "٧", "9223372036854775808"],
        ),
        (
            MONEY,
            ["-1", "+99999999999.9999"],
            [".5", "5.", "1.23456", "100000000000", "1e3"],
        ),
        (
            DATE,
            ["2024-02-29", "1582-10-10", "0001-01-01"],
            ["2025-02-29", "2025-1-1", "2025", "0000-01-01"],
        ),
        (BooleanType(), ["TRUE", "fAlse"], ["t", "1", "yes", " true", "true false"]),
    ],
)
def test_parsing_is_strict(spark, kind, fitting, unfit):
    rows = [(value,) for value in fitting + unfit]
    actual = evaluate(spark, parse(F.col(A), kind).isNotNull(), rows, "a string")
    assert actual == [True] * len(fitting) + [False] * len(unfit)


def test_parse_measurement(spark):
    expected = {"\u00a0750\t": 750, ".5": 0.5, "5.": 5, "-1E+3": -1000}
    expected.update(
        dict.fromkeys(
            ["750mL", "7 50", "NaN", "Infinity", "1e999", "1d", "0x10", ".", ""]
        )
    )
    actual = evaluate(
        spark, parse_measurement(F.col(A)), [(value,) for value in expected], "a string"
    )
    assert actual == list(expected.values())


def series_p_value(t: float, dof: int) -> float:
    """Return the two-sided Student's t p-value, in closed form for even degrees of freedom."""
    cos_squared = dof / (dof + t * t)
    total, term = 0.0, 1.0
    for k in range(dof // 2):
        total += term
        term *= cos_squared * (2 * k + 1) / (2 * k + 2)
    return 1 - abs(t) / math.sqrt(dof + t * t) * total


def test_p_values(spark):
    rows = [(t, dof) for t in (0.0, -0.3, 2.0, 4.0) for dof in (2, 10, 500, 2_000_000)]
    actual = evaluate(
        spark,
        student_t.two_sided_p(F.col(A), F.col(B)),
        [*rows, (None, 3), (1.0, 0)],
        "a double, b long",
    )
    assert actual[:-2] == pytest.approx(
        [series_p_value(*row) for row in rows], abs=1e-9
    )
    assert actual[-2:] == [None, None]


def test_critical_values(spark):
    rows = [(1,), (4,), (10,), (10**12,), (0,)]
    actual = evaluate(spark, student_t.critical_value(0.95, F.col(A)), rows, "a long")
    assert actual[:-1] == pytest.approx(
        [12.706205, 2.776445, 2.228139, NormalDist().inv_cdf(0.975)], abs=1e-6
    )
    assert actual[-1] is None
