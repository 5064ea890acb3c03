"""Test column expressions against Python's standard library on fixed and fuzzed inputs."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext
from xml.parsers import expat

import pytest
from pyspark.sql.functions import col, lit, struct

from fundloom.functions import amounts, dates, markup, text
from fundloom.functions.growth import solve_daily_growth
from tests.support.by_hand import WHITESPACE, money, number, shape_and_day
from tests.support.compare import assert_rows_equal
from tests.support.mutate import generate_mutations


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression matches a Python reference function."""

    def assert_matches_reference(values, column_fn, reference_fn, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        actual_df = df.select("value", column_fn(col("value")).alias("result"))
        assert_rows_equal(actual_df, [(value, reference_fn(value)) for value in values])

    return assert_matches_reference


def test_dates_are_normalised_without_timezone_conversion(check):
    cases = {
        "2023-01-24T23:30:00-0500": "20230124",
        "2023-01-24T23:30:00.1234567": "20230124",
        "2023-01-24T23:30:00.12+0500": None,
        "2023-01-24T24:00:00": None,
        "2023111": "20231101",
        "2023110": "20230110",
        "202311": "20230101",
        "12/31/68": "20681231",
        "1/1/69": "19690101",
        "2/29/2023": None,
        "01/01/1900": "19000101",
        "1900 or so": "00000000",
        "0000-01-01": None,
        "1582-10-10": "15821010",
        "20230124\n": None,
        "": None,
        None: None,
    }
    check(cases, lambda value: dates.normalised_date(dates.read_date(value)), cases.get)


def test_fuzzed_dates_match_strptime(check):
    seeds = ["20231130", "2/28/2024", "12/1/99", "2024-2-29", "2023-10-31T9:05:59"]
    seeds += [
        seeds[-1] + suffix
        for suffix in ("Z", "+05:30", ".5-0800", ".12345678", ".123Z")
    ]
    # Exclude UTC offsets with seconds: strptime accepts them, but no source format uses them.
    values = [
        value
        for value in generate_mutations(seeds, "0123456789-/:.TZ+", 20_000)
        if not re.search(r"T.*[+-]\d\d:?\d\d:?\d\d", value)
    ]

    def parse_format_and_date(value):
        return struct(
            dates.classify_date_format(dates.read_date(value)), dates.parse_date(value)
        )

    check(values, parse_format_and_date, shape_and_day)


def test_amounts_and_numbers_are_parsed_strictly(check):
    values = generate_mutations(
        ["-12.50", "+7", "999999999999.99", "1.5E3", "NaN"], "0.,+-eEd $\n٣", 3000
    )
    check(values, amounts.read_amount, money)
    check(
        values, lambda v: amounts.read_number(v).isNull(), lambda v: number(v) is None
    )


def test_double_formatting_matches_python_repr(check):
    rng = random.Random(5)
    values = [
        0.0,
        1e7,
        1e16,
        9999999999999998.0,
        1e-4,
        9.9e-5,
        2e23,
        0.1 + 0.2,
        float("-inf"),
    ]
    values += [
        float(f"{rng.uniform(-10, 10):.{rng.randrange(18)}f}e{rng.randrange(-7, 16)}")
        for _ in range(20_000)
    ]
    check(values, amounts.shortest_spelling, repr, "double")


def test_division_avoids_double_rounding(check):
    divisor = Decimal("999.999999999")
    # The first two quotients are just below a rounding midpoint in absolute value.
    boundary_cents = -pow(2 * 10**13, -1, 999_999_999_999) % 999_999_999_999
    values = [
        Decimal(cents).scaleb(-2)
        for cents in (boundary_cents, -boundary_cents, 0, 1, 10**14 - 1)
    ]

    def divide_in_python(value):
        with localcontext() as context:
            context.prec = 60
            return (value / divisor).quantize(Decimal("0.000001"), ROUND_HALF_UP)

    def divide_in_spark(value):
        return amounts.divide_and_round(value, lit(divisor), 6)

    check(values, divide_in_spark, divide_in_python, "decimal(14,2)")


@pytest.mark.parametrize("days", [[1], [1, 2, 180], [3, 40_000]])
def test_solver_recovers_growth_factor(spark, days):
    factors = [1.0, 1.0003, 0.98, 1.01, *([0.001, 1000.0] if len(days) == 1 else [])]
    rows = [
        (g, [(d, 7.0 * d) for d in days], sum(7.0 * d * g**d for d in days))
        for g in factors
    ]
    schema = (
        "factor double, payments array<struct<days:int,amount:double>>, closing double"
    )
    growth_col = solve_daily_growth(col("payments"), col("closing"))
    for expected, actual in (
        spark.createDataFrame(rows, schema).select("factor", growth_col).collect()
    ):
        assert actual == pytest.approx(expected, rel=1e-12)


def test_padding_does_not_truncate(check):
    values = ["", "7", "12345678", "123456789", "成長"]
    check(
        values,
        lambda value: text.pad_left(value, 8, "0"),
        lambda value: value.rjust(8, "0"),
    )


MARKUP_TOKENS = [
    *"<>/&;\"'= -!?[]x\x01",
    "<E>",
    "</E>",
    "<a/>",
    "<!---->",
    "]]>",
    "&#0;",
    "<?xml?>",
]
SAMPLE_ELEMENT = """<E id="1"><a k='&lt;'>x&amp;y<!-- c --></a><b><![CDATA[<]]><?p q?>&#65;</b><c/></E>"""


def root_by_expat(xml):
    tags, parser = [], expat.ParserCreate()
    parser.StartElementHandler = lambda tag, _attributes: tags.append(tag)
    try:
        parser.Parse(xml, True)
    except expat.ExpatError:
        return None
    return tags[0]


def test_element_well_formedness_matches_expat(check):
    def is_well_formed(xml):
        element_match = re.fullmatch(r"<E.*(</E *>|/>)", xml.strip(WHITESPACE))
        return bool(element_match) and root_by_expat(xml) == "E"

    schema = markup.build_element_schema(
        [("a", markup.TEXT_FIELD), ("a", "@k")], repeating=()
    )
    values = generate_mutations(
        [SAMPLE_ELEMENT, " <E/> ", "<E></E>"], MARKUP_TOKENS, 20_000
    )
    check(
        values,
        lambda xml: markup.parse_element(xml, "E", schema).isNotNull(),
        is_well_formed,
    )


def test_document_well_formedness_matches_expat(check):
    bodies = generate_mutations(
        [SAMPLE_ELEMENT, "<!-- a --> <E/> <?p?>", "<F><a>x</a></F>"],
        MARKUP_TOKENS,
        5000,
    )
    prologs = [
        "",
        '<?xml version="1.0"?>\n',
        "\ufeff<?xml version='1.0' encoding='UTF-8' ?>",
    ]
    prologs += ["<!DOCTYPE E>", ' <?xml version="1.0"?>', "<?xml?>"]
    values = [prologs[i % len(prologs)] + body for i, body in enumerate(bodies)]
    check(
        values,
        lambda xml: markup.inspect_document(xml, "E", "a")["root"],
        root_by_expat,
    )
