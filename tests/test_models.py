import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarterline.operators import forecast as Fc
from quarterline.operators import learning as Lg
from quarterline.sources.tables import SERIES_STORE, pub_pages, series_store
from tests.compare import duck


def _latest_points(odd_or_sf):
    sql = """
      SELECT dataset, category, sub_category, quarter, quantity FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset, category, sub_category, quarter
          ORDER BY try_strptime(processed_date, '%d/%m/%Y') DESC NULLS LAST, file_name DESC NULLS LAST,
                   quantity DESC NULLS LAST) rn
        FROM series_store WHERE sub_category IS NOT NULL) t
      WHERE rn = 1 AND quantity IS NOT NULL"""
    return duck(odd_or_sf).sql(sql).df()


def _next_quarters(last):
    y, q = int(last[:4]), int(last[4:])
    out = []
    for _ in range(4):
        q += 1
        if q == 5:
            y, q = y + 1, 1
        out.append((y, q))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trend_forecast_matches_least_squares(spark, request, which):
    tables = request.getfixturevalue(which)
    got = Fc.trend_forecast(series_store(spark, tables)).toPandas()
    pts = _latest_points(tables)
    expected = {}
    for key, g in pts.groupby(["dataset", "category", "sub_category"]):
        y = g["quarter"].str[:4].astype(int).to_numpy()
        q = g["quarter"].str[4:].astype(int).to_numpy()
        if len(g) < 8 or len(set(q)) < 4:
            continue
        t = 4 * y + q
        X = np.column_stack([np.ones(len(t)), t, q == 2, q == 3, q == 4]).astype(float)
        coef, *_ = np.linalg.lstsq(X, g["quantity"].to_numpy(float), rcond=None)
        for step, (fy, fq) in enumerate(_next_quarters(g["quarter"].max()), start=1):
            x = np.array([1, 4 * fy + fq, fq == 2, fq == 3, fq == 4], dtype=float)
            expected[key + (step,)] = (f"{fy:04d}{fq:02d}", float(x @ coef))
    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        quarter, value = expected[(r.dataset, r.category, r.sub_category, r.step)]
        assert r.quarter == quarter
        assert math.isclose(r.forecast, value, rel_tol=1e-6, abs_tol=1e-4)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_holt_forecast_matches_recursion(spark, request, which):
    tables = request.getfixturevalue(which)
    got = Fc.holt_forecast(series_store(spark, tables)).toPandas()
    pts = _latest_points(tables)
    n = 0
    for key, g in pts.groupby(["dataset", "category", "sub_category"]):
        g = g.sort_values("quarter")
        x = g["quantity"].to_numpy(float)
        if len(x) < 2:
            continue
        level, trend = x[0], x[1] - x[0]
        for v in x[1:]:
            nl = 0.5 * v + 0.5 * (level + trend)
            trend = 0.3 * (nl - level) + 0.7 * trend
            level = nl
        rows = got[(got.dataset == key[0]) & (got.category == key[1]) & (got.sub_category == key[2])]
        for step, (fy, fq) in enumerate(_next_quarters(g["quarter"].max()), start=1):
            r = rows[rows.step == step].iloc[0]
            assert r.quarter == f"{fy:04d}{fq:02d}"
            assert math.isclose(r.forecast, level + step * trend, rel_tol=1e-9, abs_tol=1e-6)
            n += 1
    assert n == len(got)


def test_changepoint_finds_a_step(spark):
    rows = [("d", "c", "c", f"{2000 + i // 4}{i % 4 + 1:02d}", (100.0 if i < 12 else 200.0) + (i % 3),
             "f.xlsx", "01/01/2020") for i in range(24)]
    rows += [("d", "c", "flat", f"{2000 + i // 4}{i % 4 + 1:02d}", 100.0 + (i % 3), "f.xlsx", "01/01/2020")
             for i in range(24)]
    found = Fc.changepoints(spark.createDataFrame(rows, SERIES_STORE)).collect()
    assert [(r["sub_category"], r["quarter"]) for r in found] == [("c", "200301")]
    assert found[0]["shift"] == pytest.approx(100.0, abs=2)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_allowance(spark, request, which):
    tables = request.getfixturevalue(which)
    got = Fc.approx_quantiles_by_category(series_store(spark, tables)).toPandas()
    pts = _latest_points(tables)
    tot = pts[pts.category == pts.sub_category]
    for r in got.itertuples(index=False):
        v = np.sort(tot[(tot.dataset == r.dataset) & (tot.category == r.category)]["quantity"].to_numpy())
        assert r.n == len(v)
        allow = max(1, 0.01 * len(v))
        for p, val in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert ranks and min(abs(k - target) for k in ranks) <= allow


def _auc(y, s):
    y, s = np.asarray(y), np.asarray(s)
    pos, neg = s[y == 1], s[y == 0]
    return float(np.mean([[1.0 if a > b else 0.5 if a == b else 0.0 for b in neg] for a in pos]))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_page_classifier_on_holdout(spark, scale):
    import os
    from tests.conftest import data_root
    pages = pub_pages(spark, os.path.join(data_root(), scale))
    scored = Lg.page_relevance(pages)
    again = Lg.page_relevance(pages)
    a = scored.toPandas().sort_values("page_id").reset_index(drop=True)
    b = again.toPandas().sort_values("page_id").reset_index(drop=True)
    assert np.allclose(a.score, b.score)
    assert a.score.between(0, 1).all()
    hold = (scored.join(pages.select("page_id", "is_publication"), "page_id")
            .filter(F.col("is_publication").isNotNull() & (F.col("page_id") % 5 == 0)).toPandas())
    if hold.is_publication.nunique() == 2:
        assert _auc(hold.is_publication, hold.score) >= 0.75
        assert (hold.predicted == (hold.is_publication == 1)).mean() >= 0.7


def test_clustering_separates_shapes(spark):
    rows = []
    for s in range(6):
        for i in range(16):
            q = i % 4 + 1
            season = [1.5, 0.5, 1.5, 0.5][q - 1] if s < 3 else [0.5, 1.5, 0.5, 1.5][q - 1]
            rows.append(("d", "c", f"s{s}", f"{2000 + i // 4}{q:02d}", 100.0 * season + s, "f.xlsx", "01/01/2020"))
    out = Lg.series_clusters(spark.createDataFrame(rows, SERIES_STORE), k=2).toPandas()
    assert len(out) == 6
    first = set(out[out.sub_category.isin(["s0", "s1", "s2"])].cluster)
    second = set(out[out.sub_category.isin(["s3", "s4", "s5"])].cluster)
    assert len(first) == 1 and len(second) == 1 and first != second
