import os

import corpus_pipeline
from tests.llm.helpers import documents, odd_texts


def test_every_stage_takes_odd_rows_and_returns_documents(spark, tmp_path):
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(40)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    for name, table in (("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    for docs in (documents(spark, odd_texts()), documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, str(tmp_path)).columns == docs.columns
            stage(spark, docs, str(tmp_path)).count()


def test_the_corpus_is_clean(spark, sf001):
    corpus = corpus_pipeline.run(spark, sf001)
    assert corpus.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    assert corpus.where("shard is null or shard not between 0 and 15").count() == 0
    assert corpus.select("doc_id").distinct().count() == corpus.select("text").distinct().count()
