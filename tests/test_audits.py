import datetime as dt

import numpy as np
import pytest

from quarterline.operators.audits import landing_inventory
from quarterline.plans import audit_jobs
from quarterline.sources.tables import LANDED_FILES
from tests.compare import duck
from tests.workbooks_util import make_xlsx, quarter_sheet


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_delivery_delay(spark, request, which):
    tables = request.getfixturevalue(which)
    got = audit_jobs.revision_delivery_delay(spark, tables).toPandas()
    chosen = duck(tables).sql("""
        SELECT dataset, strftime(published_at, '%Y-%m') AS month,
               (epoch_us(received_at) - epoch_us(published_at)) / 86400000000.0 AS d
        FROM (SELECT *, row_number() OVER (PARTITION BY revision_id ORDER BY received_at, quantity NULLS FIRST) rn
              FROM value_revisions) t WHERE rn = 1""").df()
    assert len(got) == chosen.groupby(["dataset", "month"]).ngroups
    for r in got.itertuples(index=False):
        d = np.sort(chosen[(chosen.dataset == r.dataset) & (chosen.month == r.month)]["d"].to_numpy())
        assert r.n_revisions == len(d)
        assert r.max_delay_days == pytest.approx(d.max())
        assert r.late_share == pytest.approx(float((d > 30).mean()))
        k = int(np.searchsorted(d, r.p50_delay_days, side="right"))
        assert abs(k - np.ceil(0.5 * len(d))) <= max(1, 0.01 * len(d))


def test_landing_inventory_on_built_files(spark):
    good = make_xlsx({"Quarter": quarter_sheet(["2001 1st quarter", "2001 2nd quarter"], [("Flow", [1, 2])])})
    t = dt.datetime(2024, 1, 1)
    # Made-up files for the test; y.xlsx is deliberately cut off.
    rows = [(1, "a", "/l/a/x.xlsx", t, len(good), good), (2, "a", "/l/a/y.xlsx", t + dt.timedelta(1), 9, good[:9]),
            (3, "a", "/l/a/z.csv", t + dt.timedelta(2), 3, b"a,b"), (4, "b", "/l/b/w.XLSX", t, len(good), good)]
    got = {r["file_id"]: (r["extension"], r["reason"], r["latest_quarter"], r["is_current"])
           for r in landing_inventory(spark.createDataFrame(rows, LANDED_FILES)).collect()}
    assert got == {1: ("xlsx", None, "200102", False), 2: ("xlsx", "unreadable", None, True),
                   3: ("csv", "not_workbook", None, False), 4: ("xlsx", None, "200102", True)}
