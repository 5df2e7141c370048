"""Column expressions against plain Python. The broken texts are made up for the tests."""

import csv
import io
import itertools
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import functions as F

from starmart.functions.csv_fields import split_fields
from starmart.functions.dates import (
    KNOWN_DATE_FORMATS,
    month_index,
    format_month_index,
    format_year_month,
    try_date,
)
from starmart.functions.money import growth_pct
from starmart.functions.numbers import (
    try_decimal,
    try_truncated_number,
    try_whole_number,
)
from starmart.functions.text import null_if_missing, standard_spelling
from starmart.schemas import PRICE
from tests.comparison import assert_same_rows
from tests.frames import make_df

NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")

NUMBER_TEXTS = [
    *map(
        "".join,
        itertools.product(
            ["", "-", " +"],
            ["", "0", "007", "12", "9" * 14, str(2**63 - 1), str(2**63), "0" * 50],
            [
                "",
                ".",
                ".0",
                ".5",
                ".00005",
                ".99995",
                "." + "9" * 45,
                "." + "0" * 44 + "1",
            ],
            ["", " ", "e0", "E+2", "e-1", "e45", "e-45", "e100", "e"],
        ),
    ),
    *[
        "inf",
        "NaN",
        "12f",
        "2d",
        "1,5",
        "1 2",
        "\t1",
        "1\n",
        "0x10",
        "--1",
        "٣",
        "1_000",
    ],
]


def evaluate_expression(spark, column_fn, texts):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def parse_exact_number(text):
    return Fraction(Decimal(text)) if NUMBER.fullmatch(text) else None


def as_long(number):
    return (
        int(number) if number is not None and -(2**63) <= int(number) < 2**63 else None
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


@pytest.mark.usefixtures("either_mode")
class TestNumbers:
    def test_whole_numbers(self, spark):
        def compute_expected(text):
            number = parse_exact_number(text)
            return (
                as_long(number)
                if number is not None and number.denominator == 1
                else None
            )

        assert evaluate_expression(spark, try_whole_number, NUMBER_TEXTS) == {
            text: compute_expected(text) for text in NUMBER_TEXTS
        }

    def test_truncation(self, spark):
        assert evaluate_expression(spark, try_truncated_number, NUMBER_TEXTS) == {
            text: as_long(parse_exact_number(text)) for text in NUMBER_TEXTS
        }

    def test_prices_round_half_away_from_zero(self, spark):
        def compute_expected(text):
            if parse_exact_number(text) is None or abs(
                parse_exact_number(text)
            ) >= 10**14 - Fraction(1, 20_000):
                return None
            return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)

        assert evaluate_expression(
            spark, lambda col: try_decimal(col, PRICE), NUMBER_TEXTS
        ) == {text: compute_expected(text) for text in NUMBER_TEXTS}

    def test_extreme_exponents_parse_without_hanging(self, spark):
        expected = {
            "1e999999999": None,
            "1e-999999999": 0,
            "0e99999999999999999999": 0,
            None: None,
        }
        assert (
            evaluate_expression(spark, lambda col: try_decimal(col, PRICE), expected)
            == expected
        )
        assert evaluate_expression(spark, try_truncated_number, expected) == expected


def test_null_if_missing_requires_exact_token_match(spark):
    expected = {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        " NA": " NA",
        "na": "na",
        None: None,
    }
    assert evaluate_expression(spark, null_if_missing, expected) == expected
    assert evaluate_expression(
        spark, lambda col: null_if_missing(col, ["?"]), ["NA", "?"]
    ) == {
        "NA": "NA",
        "?": None,
    }


def test_standard_spelling_matches_python_strip_and_title(spark):
    rng = random.Random(1)
    alphabet = "aZéÉтТ '-9\t\n\xa0\u3000\U0001f642\U00010428"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(500)]
    texts += ["North", "North-East", "D'Arvel Reach", "North\n", "\to'neil\n"]
    assert evaluate_expression(spark, standard_spelling, texts) == {
        t: t.strip().title() for t in texts
    }


@pytest.mark.usefixtures("unusual_session")
class TestDates:
    def test_default_format_is_strict(self, spark):
        invalid = [
            "2023-02-29",
            "2024-3-4",
            "2024",
            "2024-03-04 ",
            "2024-03-04\n",
            "0000-01-01",
        ]
        valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
        assert evaluate_expression(spark, try_date, invalid + valid) == dict.fromkeys(
            invalid
        ) | {text: date.fromisoformat(text) for text in valid}

    def test_known_formats(self, spark):
        valid = ["2024-03-04 23:59:59", "04/03/2024", "20240304", "2024-3-4"]
        invalid = ["2024-03-04 24:00:00", "2024-03-04 10:00:60", "4/3/2024", "20241304"]
        parsed = evaluate_expression(
            spark, partial(try_date, formats=KNOWN_DATE_FORMATS), valid + invalid
        )
        assert parsed == dict.fromkeys(valid, date(2024, 3, 4)) | dict.fromkeys(invalid)

    def test_uses_first_format_that_yields_valid_date(self, spark):
        expected = {"04.03.2024": date(2024, 3, 4), "04.13.2024": date(2024, 4, 13)}
        expected["04x03x2024"] = None
        formats = ["dd.MM.yyyy", "MM.dd.yyyy"]
        assert (
            evaluate_expression(spark, lambda col: try_date(col, formats), expected)
            == expected
        )

    @pytest.mark.parametrize(
        "formats", [[], ["yy-MM-dd"], ["yyyy-MM"], ["yyyy-MM-dd-dd"]]
    )
    def test_rejects_invalid_formats(self, formats):
        with pytest.raises(ValueError):
            try_date(F.col("text"), formats)

    def test_month_labels(self, spark):
        expected = {"2023-12-31": "2023-12", "2024-01-01": "2024-01", None: None}
        assert (
            evaluate_expression(
                spark, lambda col: format_year_month(try_date(col)), expected
            )
            == expected
        )
        labels = evaluate_expression(
            spark, lambda col: format_month_index(month_index(try_date(col))), expected
        )
        assert labels == expected


@pytest.mark.usefixtures("either_mode")
def test_growth_pct(spark):
    cases = [
        (124, 120, 3.3),
        (10, -10, -200.0),
        ("100.05", 100, 0.1),
        ("99.95", 100, -0.1),
        ("1000499999.9999", 10**9, 0.0),
        (10**20, "0.0001", 1e26),
        (5, 0, None),
        (5, None, None),
        (None, 5, None),
    ]
    df = make_df(
        spark, [case[:2] for case in cases], "now decimal(38,4), before decimal(38,4)"
    )
    actual = df.select(growth_pct(F.col("now"), F.col("before"))).collect()
    assert_same_rows(actual, [case[2:] for case in cases], ordered=True)


def test_split_fields_parses_csv_writer_output(spark):
    rng = random.Random(2)
    expected = {}
    for _ in range(500):
        lengths = rng.choices(range(4), k=rng.randint(1, 4))
        fields = ["".join(rng.choices('a ,"\\#', k=length)) for length in lengths]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    expected['"' + 'x""' * 20_000 + '",y'] = ['x"' * 20_000, "y"]
    assert evaluate_expression(spark, split_fields, expected) == expected
