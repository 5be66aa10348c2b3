import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_documents(spark, small_dir):
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns, before = documents.columns, documents.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, small_dir)
        assert documents.columns == columns, name
        documents = documents.cache()
        assert 0 < documents.count() <= before
        before = documents.count()
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == [*columns, "ids"] and result.count() == before
