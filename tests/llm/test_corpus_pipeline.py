import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_what_they_should(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows, before = stage(spark, rows, base).persist(), rows
        assert rows.dtypes == before.dtypes
        left.append(rows.count())
        if name == "toxicity":
            assert rows.join(labels.where("toxic = 1"), "doc_id").count() < 8
            assert before.join(labels.where("toxic = 0"), "doc_id").count() - rows.join(
                labels.where("toxic = 0"), "doc_id").count() < 4
    assert left == sorted(left, reverse=True) and left[0] < 1000 and left[-1] > 300
    packed = corpus_pipeline.STAGES[-1][1](spark, rows, base)
    assert packed.select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()


def test_odd_rows_pass_through_all_stages(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    # Made-up rows: missing values, a repeated row, and columns named like the stages' own.
    docs = spark.createDataFrame(
        [(None, None, 1.0, 1, "a"), (1, "", 1.0, 1, None), (2, "some text", 1.0, 1, "a"),
         (2, "some text", 1.0, 1, "a"), (None, "other words here", None, None, "b")],
        "doc_id long, text string, score double, row int, kept string")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[2:4]:
            rows = stage(spark, rows, base)
            assert rows.dtypes == docs.dtypes
        assert rows.where("doc_id = 2").count() <= 1
        for _, stage in corpus_pipeline.STAGES[:2]:
            assert stage(spark, rows, base).dtypes == docs.dtypes
        corpus_pipeline.STAGES[-1][1](spark, rows, base).count()
