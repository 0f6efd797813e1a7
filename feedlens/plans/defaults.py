"""Run times of the scheduled jobs.

The scheduled reports, ETL and monitors take an explicit ``as_of`` rather than reading the
clock, so a rerun for the same time gives the same result. These are the defaults the jobs use
when called with only a session and a table folder.
"""

import datetime as dt

AS_OF = dt.datetime(2026, 12, 5, 18, 7)
"""The run time: the reports cover full days before it, the monitors judge buckets before it."""

ETL_DAY = dt.date(2026, 12, 4)
"""The day the daily rollup load processes (the day before the run)."""

LAST_FIRED_ANCHOR = dt.datetime(2026, 12, 5, 17, 45)
"""Anchor of the cooldown lookup: the last closed quarter hour before the run."""
