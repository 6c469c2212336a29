import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_pack_them(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    packed = corpus_pipeline.run(spark, folder)
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0.6 * len(ids) < len(left) < len(ids) and left == {r.doc_id for r in docs.select("doc_id").collect()}
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").count() == 0
