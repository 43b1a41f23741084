"""The whole pipeline on small tables."""

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(function(spark, docs, odd_dir), "test-stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.where("offset = 0").count() == packed.select("sequence_id").distinct().count()


def test_columns_named_like_an_operators_own_pass_through(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr(
        "*", "'a' as spans", "'b' as masked_text", "'c' as lang_pred", "'d' as lang_score").limit(50)
    for function in (corpus_pipeline.known_languages, corpus_pipeline.without_personal_data):
        row = function(spark, docs, odd_dir).first()
        assert (row["spans"], row["masked_text"], row["lang_pred"], row["lang_score"]) == ("a", "b", "c", "d")


def test_whole_run(spark, tiny_dir, odd_dir):
    assert corpus_pipeline.run(spark, tiny_dir).where("offset = 0").count() > 0
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("false")
    for _, function in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(function(spark, docs, odd_dir), "test-empty")
    assert docs.isEmpty()
