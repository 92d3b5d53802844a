"""A corrected day reaches every report and leaves all other stored days alone."""

import datetime as dt
import os

from lendscope.config import REPORT_OUTPUTS
from lendscope.plans import reports
from lendscope.plans.backfill import Publication, correct_day, publish
from lendscope.session import work_folder
from lendscope.sources.tables import Tables

LAST = dt.date(2025, 6, 30)


def files(folder, skipped):
    """Every data file with its time of change, but for those of one day and the CSV outputs."""
    found = {}
    for path, _, names in os.walk(folder):
        if f"day={skipped}" not in path and "/reports" not in path:
            found |= {os.path.join(path, n): os.stat(os.path.join(path, n)).st_mtime_ns for n in names if n.startswith("part-")}
    return found


def test_an_earlier_day_leaves_the_decile_reports_alone(spark, data_dir):
    t = Tables.at(spark, os.path.join(data_dir, "sf0.001"))
    pub = Publication(work_folder(spark, "test_backfill"), start=dt.date(2025, 6, 29))
    publish(pub, t, t.balances)
    before = files(pub.folder, pub.start)
    changes = correct_day(pub, t, pub.start, t.balances.limit(0)).collect()
    assert files(pub.folder, pub.start) == before
    assert {r["report"] for r in changes} == set(REPORT_OUTPUTS[:4])
    assert sum(r["value_after"] for r in changes) == 0 < sum(r["value_before"] for r in changes)
