import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_reject(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = corpus_pipeline.materialize(docs, "stage-test")
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_documents_that_share_four_fifths_are_near_duplicates(spark, documents):
    words = [f"w{i}" for i in range(300)]
    # Six new words change 30 of 296 shingles: 266 of 326 are shared.
    edited = [f"new{i}" if i % 50 == 20 else w for i, w in enumerate(words)]
    docs = documents([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(reversed(words)))])
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_stages_take_empty_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []
