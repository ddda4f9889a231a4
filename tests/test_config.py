from __future__ import annotations

from datetime import date

import pytest

from fibreledger import GMM, KRTV, Period, Scope
from fibreledger.config import utc_today
from tests.feed_rows import day


def test_default_period_spans_history_start_to_today():
    before = utc_today()
    period = Period()
    after = utc_today()
    assert period.start == day("09-01")
    assert before <= period.end <= after


def test_months_lists_month_starts_within_period():
    assert Period(day("09-15"), day("11-01")).months == [day("10-01"), day("11-01")]
    assert Period(day("09-02"), day("09-30")).months == []
    assert Period.parse("2024-12-01", "2025-01-31").months == [
        day("12-01"),
        date(2025, 1, 1),
    ]


def test_month_to_date_never_starts_before_the_period():
    assert Period(day("09-01"), day("12-15")).month_to_date == Period(
        day("12-01"), day("12-15")
    )
    assert Period(day("12-10"), day("12-15")).month_to_date == Period(
        day("12-10"), day("12-15")
    )


def test_rejects_period_with_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(day("10-02"), day("10-01"))


def test_rejects_brand_in_multiple_groups():
    with pytest.raises(ValueError, match="ALBORA"):
        Scope(groups=(GMM, KRTV.with_brands(["ALBORA"])))
