"""The pipeline stage by stage, on real columns and labels."""

import corpus_pipeline


def test_stages_in_turn(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root).cache()
        counts.append(docs.count())
        if stage is not corpus_pipeline.pack_sequences:
            assert docs.columns == columns
        if stage is corpus_pipeline.mix_sources:
            mixed = docs.groupBy("doc_id").count().where("count > 1").count()
    assert counts[0] > counts[1] == counts[2] > counts[3] <= counts[4]
    assert mixed  # some documents are repeated, but never within a sequence
    for row in docs.collect():
        pieces = [(p["doc_id"], p["start"]) for p in row["pieces"]]
        assert len(set(pieces)) == len(pieces)


def test_the_whole_run(spark, data_dir):
    sequences = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert sequences.count() > 0 and sequences.where("n_tokens > capacity").count() == 0
