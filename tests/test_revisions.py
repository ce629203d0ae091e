import pytest
from pyspark.sql import functions as F

from quarterline.plans import revision_jobs
from quarterline.sql import sql_for
from tests.compare import assert_same, duck

NAMES = ["revision_history", "latest_value_as_of", "duplicate_deliveries", "revision_size_by_age",
         "out_of_order_revisions"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    df = getattr(revision_jobs, name)(spark, tables)
    expected = duck(tables).sql(sql_for(name)).df()
    assert_same(df, expected)


def test_approx_distinct_within_allowance(spark, sf001):
    df = revision_jobs.approx_distinct_series(spark, sf001).toPandas().set_index("dataset")
    exact = duck(sf001).sql(
        "SELECT dataset, count(DISTINCT (category, sub_category, quarter)) AS k, count(*) AS n "
        "FROM value_revisions GROUP BY dataset").df().set_index("dataset")
    assert set(df.index) == set(exact.index)
    for d, row in exact.iterrows():
        assert abs(df.loc[d, "approx_keys"] - row["k"]) <= 0.05 * row["k"]
        assert df.loc[d, "n_rows"] == row["n"]


def test_heavy_keys_within_allowance(spark, sf001):
    got = revision_jobs.approx_heavy_revision_keys(spark, sf001).toPandas()
    con = duck(sf001)
    counts = con.sql(
        "SELECT dataset, category, sub_category, quarter, count(DISTINCT revision_id) AS c "
        "FROM value_revisions GROUP BY ALL ORDER BY c DESC").df()
    n = con.sql("SELECT count(DISTINCT revision_id) FROM value_revisions").fetchall()[0][0]
    assert len(got) <= 20
    exact = {tuple(r[:4]): r[4] for r in counts.itertuples(index=False)}
    for r in got.itertuples(index=False):
        assert abs(r.est_count - exact[tuple(r[:4])]) <= 0.01 * n
    twentieth = counts["c"].iloc[19]
    must = {tuple(r[:4]) for r in counts.itertuples(index=False) if r.c > twentieth + 0.01 * n}
    assert must <= {tuple(r[:4]) for r in got.itertuples(index=False)}


def test_out_of_order_on_built_rows(spark):
    # Three revisions of one key: the oldest publication arrives last.
    rows = [(1, "d", "c", "s", "200001", 1.0, "2020-01-01 00:00:00", "2020-01-02 00:00:00"),
            (2, "d", "c", "s", "200001", 2.0, "2020-02-01 00:00:00", "2020-02-02 00:00:00"),
            (3, "d", "c", "s", "200001", 3.0, "2019-12-01 00:00:00", "2020-03-01 00:00:00"),
            (3, "d", "c", "s", "200001", 3.0, "2019-12-01 00:00:00", "2020-04-01 00:00:00")]
    df = spark.createDataFrame(rows, "revision_id long, dataset string, category string, sub_category string, "
                                     "quarter string, quantity double, published_at string, received_at string")
    df = df.withColumns({"published_at": F.col("published_at").cast("timestamp"),
                         "received_at": F.col("received_at").cast("timestamp")})
    from quarterline.operators.revisions import out_of_order_revisions
    got = {r["revision_id"]: r["newer_count"] for r in out_of_order_revisions(df).collect()}
    assert got == {3: 2}


def test_sweep_matches_direct_count_on_large_keys():
    import numpy as np
    from quarterline.operators import revisions as V
    rng = np.random.default_rng(3)
    for n in (5, 300, 1000):
        pub = rng.integers(0, 50, n)
        rec = rng.integers(0, 50, n)
        direct = ((rec[None, :] <= rec[:, None]) & (pub[None, :] > pub[:, None])).sum(axis=1)
        assert (V._newer_counts(pub, rec) == direct).all()
