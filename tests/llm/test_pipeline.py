"""The corpus pipeline over tables with nulls, repeated rows and repeated keys."""

import corpus_pipeline


def test_stages_keep_the_columns_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(50), odd).columns == docs.columns, name


def test_pipeline_encodes_what_is_left(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    total = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    rows = found.collect()
    assert 0.5 * total < len(rows) < total
    assert len({r.text for r in rows}) == len(rows)
    assert all(4 * r.n_tokens == len(r.token_ids) for r in rows)
