from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fibreledger.functions.dates import parse_compact_date, minutes_since, to_utc_date
from fibreledger.functions.text import parse_integer_id, concat_key, is_in
from tests.feed_rows import at, day


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, data_type, inputs):
        df = session.range(1).select(
            F.explode(F.lit(list(inputs)).cast(f"array<{data_type}>")).alias("value")
        )
        return dict(zip(inputs, (row[0] for row in df.select(expression).collect())))

    return evaluate_expression


def calendar_day(compact_date: int) -> date | None:
    try:
        return datetime.strptime(str(compact_date), "%Y%m%d").date()
    except ValueError:
        return None


def test_parse_compact_date_matches_strptime(spark):
    rows = (
        spark.range(20_230_000, 20_250_000)
        .select("id", parse_compact_date("id"))
        .collect()
    )
    assert all(parsed == calendar_day(compact_date) for compact_date, parsed in rows)


def test_parse_compact_date_returns_null_for_malformed_input(evaluate):
    malformed = [0, -20240901, 241105, 9991231, 100000101, 202409011, 2**63 - 1, None]
    assert set(evaluate(parse_compact_date("value"), "bigint", malformed).values()) == {
        None
    }


def test_parse_compact_date_accepts_strings(evaluate):
    expected = {"20240229": day("02-29"), "2024-02-29": None, "soon": None, "": None}
    assert evaluate(parse_compact_date("value"), "string", expected) == expected


def test_parse_integer_id_accepts_only_ascii_digits(evaluate):
    invalid_ids = dict.fromkeys(
        ["9" * 19, "", " 5", "5\n", "+5", "-5", "1.0", "L-5", "٥", None]
    )
    expected = {"007": 7, "9" * 18: 10**18 - 1, **invalid_ids}
    assert evaluate(parse_integer_id("value"), "string", expected) == expected


def test_concat_key_propagates_nulls(evaluate):
    assert evaluate(concat_key("value", "value"), "int", [12, None]) == {
        12: "1212",
        None: None,
    }


def test_is_in_treats_strings_as_literals(evaluate):
    literals = ["it's", "back\\slash", "') or true or ('", "${spark.app.name}", "Ñ"]
    expected = {**dict.fromkeys(literals, True), "its": False, "ñ": False, None: None}
    assert evaluate(is_in("value", literals), "string", expected) == expected
    assert evaluate(is_in("value", []), "string", ["a"]) == {"a": False}


def test_dates_and_delays_are_computed_in_utc(evaluate):
    timestamps = [at("09-30T23:59:59"), at("10-01T00:00:00")]
    assert list(evaluate(to_utc_date("value"), "timestamp", timestamps).values()) == [
        day("09-30"),
        day("10-01"),
    ]
    assert list(
        evaluate(
            minutes_since(F.lit(day("10-01")), "value"), "timestamp", timestamps
        ).values()
    ) == [-1, 0]
