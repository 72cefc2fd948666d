import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sf001)
        assert result.columns == docs.columns, name
        assert result.count() > 0.5 * docs.count(), name
        empty = stage(spark, docs.limit(0), sf001)
        assert empty.columns == docs.columns and empty.count() == 0, name


def test_run_packs_only_known_documents(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    known = {r.doc_id for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect()}
    found = {r.doc_id for r in packed.select("doc_id").collect()}
    assert found and found <= known


def test_live_secrets_are_masked_and_counted(spark, sf001):
    # A made-up credential.
    docs = spark.createDataFrame([(1, "password=abcdef123", "en", "s", 18), (2, None, None, None, None)], SCHEMA)
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.mask_live_secrets(spark, docs, sf001).collect()}
    assert found == {1: ("[SECRET]", 8), 2: (None, None)}
