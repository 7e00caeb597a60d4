import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import array, col, lit

from fornada.functions import codes, money, parsing, periods, text
from fornada.model import DateRange
from fornada.session import settings
from tests.support import create_df


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function and maps each input value to its result."""

    def evaluate(column_fn, values, data_type="string"):
        df = create_df(spark, f"value {data_type}", [(value,) for value in values])
        return dict(df.select("value", column_fn(col("value"))).collect())

    return evaluate


def test_iso_day_parses_only_valid_iso_dates(apply):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2023-02-29",
        "2024-2-29",
        "2024-02-29\n",
        " 2024-02-29",
        "2024-02-2T",
        "0000-01-01",
    ]
    expected = valid | dict.fromkeys([*invalid, "2024-02", "", None])
    assert apply(parsing.iso_day, expected) == expected


def test_leading_integer(apply):
    valid = {
        "3.7": 3,
        "2 un": 2,
        " \t+4": 4,
        "-2": -2,
        "0" * 30 + "5": 5,
        str(-(2**63)): -(2**63),
    }
    expected = valid | dict.fromkeys(["PT1", "\n1", "- 1", "٣", str(2**63), "", None])
    assert apply(parsing.leading_integer, expected) == expected


def test_leading_decimal(apply):
    valid = {
        "2,50": 2.0,
        ".5 EUR": 0.5,
        "5.": 5.0,
        "1e2x": 100.0,
        "2e": 2.0,
        "1.5d": 1.5,
    }
    expected = valid | dict.fromkeys(
        ["NaN", "Infinity", "1e999", "€1.20", ".", "", None]
    )
    assert apply(parsing.leading_decimal, expected) == expected


def test_tag_and_mask_email(apply):
    tagged = {"a@b": "a+7@b", "a@b@c": "a+7@b@c", "😀": "😀+7", "@": "+7@", None: None}
    assert apply(lambda email: text.tag_email(email, lit(7)), tagged) == tagged
    masked = {
        "a😀cde@x": "a😀c***@x",
        "a@b@c": "a***@b",
        "@": "***@",
        "none": None,
        None: None,
    }
    assert apply(text.mask_email, masked) == masked


def test_text_normalization(apply):
    keys = {" ÉIİ ": "éii̇", "ΟΔΟΣ": "οδος", "\tA": "\ta", "  ": None, None: None}
    assert apply(text.match_key, keys) == keys
    words = {"PÃO d'Água 1,5": ["pao", "d", "agua", "1", "5"], None: []}
    assert apply(text.plain_words, words) == words


def test_document_type_codes(apply):
    ids = {"fatura": 1, "recibo": 2, "fatura_simplificada": 3, "Fatura": None}
    assert apply(codes.document_type_id, ids) == ids
    assert apply(codes.document_type_code, [2, 4], "bigint") == {2: "recibo", 4: None}


def test_period_labels_handle_date_skipped_by_session_time_zone(spark, apply):
    day = date(2011, 12, 30)
    expected = {
        "year": "2011",
        "quarter": "2011-Q4",
        "month": "12/2011",
        "day": "30/12/2011",
    }

    def build_labels(column):
        return array(*(periods.period_label(column, grain) for grain in expected))

    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert apply(build_labels, [day], "date") == {day: list(expected.values())}


def test_two_decimals_rounds_the_exact_binary_value(apply):
    rng = random.Random(0)
    values = [hundredths / 100 / 10 for hundredths in range(-2_000, 20_000)]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-5, 35) for _ in range(5_000)]
    values += [2.0**power + 0.125 for power in range(50)]
    values += [rng.uniform(-1, 1) * 10.0**power for power in range(34, 309)]
    values += [
        math.nextafter(2.0**power, toward)
        for power in range(115, 1024)
        for toward in (0, 1e308)
    ]
    values += [1e35, 1.7976931348623157e308]
    decimal_context = Context(prec=320, rounding=ROUND_HALF_UP)
    expected = {
        value: str(decimal_context.quantize(Decimal(value), Decimal("0.01")))
        for value in values
    }
    assert apply(money.two_decimals, values, "double") == expected


def test_date_format_must_match_entire_string(apply):
    valid = ["29/02/2024", "29/02/2024T23:59", "29/02/2024T00:00:59"]
    invalid = [
        "29/02/2023",
        "29/02/2024T24:00",
        "29/02/2024\n",
        " 29/02/2024",
        "9/02/2024",
        "",
        None,
    ]
    expected = {**dict.fromkeys(valid, date(2024, 2, 29)), **dict.fromkeys(invalid)}
    date_format = "dd/MM/yyyy['T'HH:mm[:ss]]"
    assert (
        apply(
            lambda column: parsing.parse_date_with_format(column, date_format), expected
        )
        == expected
    )
    for invalid_format in ("MM/yyyy", "dd MMM yyyy-MM"):
        with pytest.raises(ValueError, match="date format"):
            apply(
                lambda column: parsing.parse_date_with_format(column, invalid_format),
                valid,
            )


def test_money_sums_are_exact_in_any_order(spark):
    amounts = [(1e12,)] + [(0.07,)] * 5_000 + [(-1e12,)]
    df = create_df(spark, "total_amount double", amounts)
    for partitioned_df in (df.coalesce(1), df.repartition(7)):
        assert (
            partitioned_df.agg(money.sum_sales_cents())
            .select(money.cents_to_euros("cents"))
            .first()[0]
            == 350.0
        )


def test_rounding_to_cents(apply):
    expected = {1.005: 1.01, -1.005: -1.01, 0.004: 0.0, -0.004: 0.0, 1e300: 1e300}
    rounded = apply(
        lambda amount: money.cents_to_euros(money.cents(amount)), expected, "double"
    )
    assert rounded == expected
    assert math.copysign(1, rounded[-0.004]) == 1


def test_date_ranges():
    assert DateRange.trailing_year(date(2025, 5, 31)).start == date(2024, 5, 31)
    overlap = DateRange(date(2024, 3, 1)) & DateRange.calendar_year(2024)
    assert overlap == DateRange(date(2024, 3, 1), date(2024, 12, 31))
