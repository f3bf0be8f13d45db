"""The corpus pipeline's stages, one after another on a small corpus."""

import corpus_pipeline
from isotherm.llm import personal, similarity


def test_each_stage_takes_effect(spark, sf0001, tmp_path):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs, left = documents, [documents.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / str(number)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(number)))
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == documents.columns
            left.append(docs.count())
    # Documents only ever go, and most stay.
    assert left == sorted(left, reverse=True) and left[0] > left[-1] > left[0] / 2
    assert not any(personal.find_values(r.text or "") for r in before.collect())
    assert similarity.similar_groups(spark.read.parquet(str(tmp_path / "1"))).where("doc_id != component_id").count() == 0
    # The last stage packs every document that is left.
    packed = {r.doc_id for r in docs.select("doc_id").collect()}
    assert packed == {r.doc_id for r in before.select("doc_id").collect()}
