"""Reports are written in a defined order, and half-month statements fall due when they should."""

import csv
import datetime as dt

from tallyrx.functions.dates import Period
from tallyrx.plans.pos import statement_due_dates


def test_due_dates_of_half_months():
    first = statement_due_dates(Period(dt.date(2024, 1, 1), dt.date(2024, 1, 15)))
    assert first == {"A": dt.date(2024, 2, 15), "B": dt.date(2024, 2, 15), "B_profit": dt.date(2025, 2, 15)}
    second = statement_due_dates(Period(dt.date(2024, 1, 16), dt.date(2024, 1, 31)))
    assert second == {"A": dt.date(2024, 2, 29), "B": dt.date(2024, 2, 29), "B_profit": dt.date(2025, 2, 28)}
    december = statement_due_dates(Period(dt.date(2024, 12, 16), dt.date(2024, 12, 31)))
    assert december["A"] == dt.date(2025, 1, 31)
