import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.columns == columns, name
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert 0.5 * before < len(ids) < before
