"""Backtests, best forecasts, seasonal adjustment, headlines and stale values, each against a plain loop."""

import math
from collections import defaultdict

import numpy as np
import pytest

from quarterline.operators import backtest, bulletin
from quarterline.operators.asof import latest_before
from quarterline.operators.revisions import chosen_deliveries
from quarterline.plans import release_jobs, revision_jobs
from quarterline.operators import releases as R
from quarterline.operators.store import dedup_series
from quarterline.operators.trends import gap_fill_interpolate
from quarterline.sources.tables import series_store, sheet_cells, value_revisions


def index(quarter):
    return int(quarter[:4]) * 4 + int(quarter[4:]) - 1


def name(idx):
    return f"{idx // 4:04d}{idx % 4 + 1:02d}"


def close(a, b):
    return a == b or a is not None and b is not None and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-4)


def series_of(spark, tables):
    """The non-null values of every series in quarter order."""
    out = defaultdict(list)
    for r in dedup_series(series_store(spark, tables)).collect():
        if r.sub_category is not None and r.quantity is not None:
            out[r.dataset, r.category, r.sub_category].append((index(r.quarter), r.quantity))
    return {k: sorted(v) for k, v in out.items()}


def refitted(points):
    """The three methods' forecasts for the next four quarters, fitted from scratch."""
    idx, y = np.array([p[0] for p in points]), np.array([p[1] for p in points])
    row = lambda i: np.column_stack([np.ones(len(i)), i, i % 4 == 1, i % 4 == 2, i % 4 == 3]).astype(float)
    coef = np.linalg.lstsq(row(idx), y, rcond=None)[0]
    level, trend = y[0], y[1] - y[0]
    for x in y[1:]:
        new = 0.5 * x + 0.5 * (level + trend)
        level, trend = new, 0.3 * (new - level) + 0.7 * trend
    for step in range(1, 5):
        ahead = np.array([idx[-1] + step])
        yield step, {"trend": (row(ahead) @ coef)[0], "holt": level + step * trend,
                     "seasonal_naive": next(v for i, v in reversed(points) if i % 4 == ahead[0] % 4)}


@pytest.fixture(scope="module")
def errors(spark, odd):
    """Errors of every counted forecast, and the forecasts from the whole series, refitted at every origin."""
    past, now = defaultdict(list), {}
    for key, points in series_of(spark, odd).items():
        actual = dict(points)
        for n in range(8, len(points) + 1):
            if len({i % 4 for i, _ in points[:n]}) == 4:
                for step, found in refitted(points[:n]):
                    for method, f in found.items():
                        if points[n - 1][0] + step in actual:
                            past[(*key, method, step)].append(actual[points[n - 1][0] + step] - f)
                        now[(*key, method, step)] = points[-1][0] + step, f
    return past, now


def best_of(past, key, step):
    mae = {m: np.mean(np.abs(past[(*key, m, step)])) for m in backtest.METHODS if (*key, m, step) in past}
    return mae, [m for m in backtest.METHODS if m in mae and mae[m] <= min(mae.values()) + 0.001]


def test_backtest_equals_refitting_at_every_origin(spark, odd, errors):
    past, _ = errors
    found = backtest.forecast_backtest(series_store(spark, odd)).collect()
    assert len(found) == len(past) > 0
    for r in found:
        key = (r.dataset, r.category, r.sub_category)
        mae, best = best_of(past, key, r.step)
        assert r.n_forecasts == len(past[(*key, r.method, r.step)]) and close(r.mae, mae[r.method])
        assert r.is_best == (r.method in best)


def test_best_forecast_has_the_range_of_past_errors(spark, odd, errors):
    past, now = errors
    found = backtest.best_forecast(series_store(spark, odd)).collect()
    assert len(found) == len({(*k[:3], k[4]) for k in past})
    for r in found:
        key = (r.dataset, r.category, r.sub_category)
        of = (*key, r.method, r.step)
        assert r.method == best_of(past, key, r.step)[1][0] and r.n_errors == len(past[of])
        assert r.quarter == name(now[of][0]) and close(r.forecast, now[of][1])
        assert close(r.low, r.forecast + np.percentile(past[of], 10)) and close(r.high, r.forecast + np.percentile(past[of], 90))


def test_seasonal_effects_cancel_out_over_a_year(spark, odd):
    filled = defaultdict(dict)
    for r in gap_fill_interpolate(series_store(spark, odd)).collect():
        filled[r.dataset, r.category, r.sub_category][index(r.quarter)] = r.quantity
    found = bulletin.seasonally_adjusted(series_store(spark, odd)).collect()
    assert len(found) == sum(len(s) for s in filled.values() if len(s) >= 8) > 0
    for r in found:
        s = filled[r.dataset, r.category, r.sub_category]
        trend = {i: (s[i - 2] / 2 + s[i - 1] + s[i] + s[i + 1] + s[i + 2] / 2) / 4 for i in s if i - 2 in s and i + 2 in s}
        raw = [np.mean([s[i] - t for i, t in trend.items() if i % 4 == k]) for k in range(4)]
        seasonal = raw[index(r.quarter) % 4] - np.mean(raw)
        assert close(r.trend, trend.get(index(r.quarter))) and close(r.seasonal, seasonal) and close(r.adjusted, r.quantity - seasonal)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_headlines_equal_a_plain_search(spark, request, which):
    tables = request.getfixturevalue(which)
    all_series = {k: dict(v) for k, v in series_of(spark, tables).items()}
    now = defaultdict(int)
    for (d, c, s), values in all_series.items():
        if s == c:
            now[d] = max(now[d], *values)
    expected = {}
    for (d, c, s), values in all_series.items():
        if s != c or now[d] not in values:
            continue
        change = lambda v: round(v[now[d]] - v[now[d] - 4], 1) if now[d] in v and now[d] - 4 in v else None
        qty, ago = values[now[d]], values.get(now[d] - 4)
        drivers = [(-abs(change(v)), x, change(v)) for (a, b, x), v in all_series.items() if (a, b) == (d, c) and x != c and change(v) is not None]
        high, low = ([i for i, v in values.items() if i < now[d] and (v >= qty if up else v <= qty)] for up in (True, False))
        expected[d, c] = (name(now[d]), qty, ago, change(values), 100 * change(values) / ago if ago else None,
                          name(max(high)) if high else None, name(max(low)) if low else None, *(min(drivers)[1:] if drivers else (None, None)))
    found = bulletin.release_headlines(series_store(spark, tables)).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        for got, want in zip(tuple(r)[2:], expected[r.dataset, r.category]):
            assert got == want if isinstance(want, str) or want is None else close(got, want)


def test_stale_values_equal_a_plain_loop(spark, odd):
    known = defaultdict(list)
    for r in chosen_deliveries(value_revisions(spark, odd)).collect():
        known[r.dataset, r.category, r.sub_category, r.quarter].append((r.published_at, r.revision_id, r.quantity))
    released = {r.path: r.modified_at for r in R.releases(sheet_cells(spark, odd)).collect()}
    expected = {}
    for r in release_jobs.tidy_all(spark, odd).collect():
        before = [k for k in known[r.dataset, r.Category, r.Sub_Category, r.Quarter] if k[0] <= released[r.path]]
        if before:
            at, revision, quantity = max(before, key=lambda k: k[:2])
            both = r.Quantity is not None and quantity is not None
            gap = r.Quantity - quantity if both else None
            stale = abs(gap) >= 0.05 if both else r.Quantity is not quantity
            expected[r.path, r.Category, r.Sub_Category, r.Quarter] = r.Quantity, quantity, revision, at, gap, stale
    found = revision_jobs.stale_release_values(spark, odd).collect()
    assert len(found) == len(expected) > 0
    for r in found:
        quantity, fed, revision, at, gap, stale = expected[r.path, r.Category, r.Sub_Category, r.Quarter]
        assert (r.release_quantity, r.feed_quantity, r.revision_id, r.published_at, r.stale) == (quantity, fed, revision, at, stale)
        assert r.difference is gap or abs(r.difference - gap) < 0.051


def test_as_of_join_breaks_ties_and_keeps_rows_without_an_event(spark):
    rows = spark.createDataFrame([("a", 5, "x"), ("a", 5, "x"), ("a", 1, "early"), (None, 9, "null key"), ("b", 9, "none")], "k string, at int, v string")
    events = spark.createDataFrame([("a", 5, 1), ("a", 5, 3), ("a", 5, 2), ("a", 6, 9), (None, 2, 7)], "k string, t int, id int")
    found = sorted((r.v, r.event.id if r.event else None) for r in latest_before(rows, events, ["k"], "at", "t", "id").collect())
    assert found == [("early", None), ("none", None), ("null key", 7), ("x", 3), ("x", 3)]


def test_released_values_meet_their_release_unsorted(spark, odd):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with lists too long to broadcast
    try:
        plan = revision_jobs.stale_release_values(spark, odd)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_release = [l for l in plan.split("\n") if "Join [path#" in l]
    assert by_release and not any("SortMergeJoin" in l for l in by_release), by_release
