import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = given = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == given.columns
    stored = corpus_pipeline.run(spark, root)
    assert stored.count() == docs.count() > 100


def test_long_repetitive_texts_are_dropped(spark):
    phrase = "the old mill stands by the river and turns slowly "
    documents = spark.createDataFrame([(1, phrase * 20), (2, phrase * 2)], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.good_writing(spark, documents, "").collect()] == [2]
