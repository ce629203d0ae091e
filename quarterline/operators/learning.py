"""Models learned with Spark MLlib: page relevance and series grouping."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterline.functions.html import COMMENT_PATTERN, TAG_PATTERN, mentions, workbook_hrefs
from quarterline.operators.discovery import SEARCH_TERM
from quarterline.operators.store import SERIES
from quarterline.operators.trends import seasonal_index


# Words of the publication's subject whose presence marks a statistics page.
TOPIC_WORDS = ["crude oil", "feedstocks", "tables"]

PAGE_FEATURES = (["names_term", "term_anywhere", "term_in_text", "topic_count", "n_headings",
                  "has_workbook_link", "n_workbook_links", "url_statistics"]
                 + [f"topic_{i}" for i in range(len(TOPIC_WORDS))])


def page_features(pages: DataFrame, term: str = SEARCH_TERM, topic: str = "crude oil") -> DataFrame:
    """Dense page signals computed in the JVM from url and html only.

    The publication phrase in a text run (as discovery reads it), anywhere in
    the markup, or in the text with tags removed; section headings; how often
    the subject's words occur; and the workbook links on offer.
    """
    h = F.lower(F.col("html"))
    text = F.lower(F.regexp_replace(F.regexp_replace("html", COMMENT_PATTERN, " "), TAG_PATTERN, ""))
    n_links = F.size(workbook_hrefs("html")).cast("double")
    return pages.withColumns({
        "names_term": mentions("html", term).cast("double"),
        "term_anywhere": h.contains(term.lower()).cast("double"),
        "term_in_text": text.contains(term.lower()).cast("double"),
        "topic_count": F.log1p(F.size(F.split(h, topic)).cast("double") - 1),
        "has_workbook_link": (n_links > 0).cast("double"),
        "n_workbook_links": F.log1p(n_links),
        "url_statistics": F.lower("url").contains("statistic").cast("double"),
        "n_headings": F.log1p(F.size(F.regexp_extract_all(h, F.lit(r"<h[1-3][\s>]"), 0)).cast("double")),
        **{f"topic_{i}": h.contains(w).cast("double") for i, w in enumerate(TOPIC_WORDS)},
    })


def relevance_pipeline(reg: float = 0.2) -> Pipeline:
    """Assembler and logistic regression over the dense page signals."""
    assemble = VectorAssembler(inputCols=PAGE_FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            maxIter=200)
    return Pipeline(stages=[assemble, lr])


def page_relevance(pages: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Score every successfully fetched page as a statistics publication page.

    Trains on labelled pages whose page_id is not a multiple of holdout_mod
    (the rest is kept for evaluation); features come from url and html only.
    """
    ok = page_features(pages.filter(F.col("http_status") == 200).select("page_id", "url", "html", "is_publication"))
    train = (ok.filter(F.col("is_publication").isNotNull() & (F.col("page_id") % holdout_mod != 0))
             .withColumn("label", F.col("is_publication").cast("double")))
    classes = train.agg(F.count_distinct("label").alias("k")).first()["k"]
    if classes < 2:
        # Without both kinds of labelled page there is nothing to learn; fall
        # back to the discovery rule: a page that names the phrase scores 1.
        score = F.col("names_term")
        return ok.select("page_id", score.alias("score"), (score >= 0.5).alias("predicted"))
    model = relevance_pipeline().fit(train)
    scored = model.transform(ok)
    score = vector_to_array("probability")[1]
    return scored.select("page_id", score.alias("score"), (score >= 0.5).alias("predicted"))


def series_clusters(store: DataFrame, k: int = 4, seed: int = 1) -> DataFrame:
    """Group series by seasonal shape and relative trend with k-means.

    Features per series: its four seasonal indices and its yearly growth
    relative to its mean level, all standardised.  Series without a complete
    year have no seasonal shape, and series with a mean of zero no relative
    growth; both are left out.
    """
    idx = seasonal_index(store)
    shape = idx.groupBy(*SERIES).pivot("qtr", [1, 2, 3, 4]).agg(F.first("index"))
    shape = shape.select(*SERIES, *[F.col(str(q)).alias(f"s{q}") for q in (1, 2, 3, 4)]).na.drop()
    from quarterline.operators.store import latest_rows, with_periods
    pts = with_periods(latest_rows(store)).filter(F.col("quantity").isNotNull() & F.col("qidx").isNotNull())
    slope = pts.groupBy(*SERIES).agg(
        F.try_divide(F.try_divide(F.covar_samp("qidx", "quantity"), F.var_samp("qidx")) * 4, F.avg("quantity")).alias("growth"),
        F.count(F.lit(1)).alias("n_points"))
    feats = shape.join(slope, SERIES).na.drop(subset=["growth"])
    assembler = VectorAssembler(inputCols=["s1", "s2", "s3", "s4", "growth"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    km = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    out = model.transform(feats)
    return out.select(*SERIES, F.col("cluster").cast("int").alias("cluster"), "s1", "s2", "s3", "s4",
                      "growth", "n_points")
