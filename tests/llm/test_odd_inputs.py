"""Very long texts and empty tables; all texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from rows import documents
from tideline.llm.decontamination import benchmark_passages
from tideline.llm.toxicity import toxicity


def test_contamination_of_a_very_long_text(spark):
    rng = random.Random(1)
    item = " ".join(f"q{i}" for i in range(20))
    filler = [f"w{rng.randrange(50_000)}" for _ in range(400_000)]
    long = " ".join([*filler[:200_000], item, *filler[200_000:], item])
    found = benchmark_passages(documents(spark, [(1, long), (2, item)]), documents(spark, [(7, item)]).withColumnRenamed("doc_id", "item_id"))
    assert {(r.row.doc_id, r.n_words, r.n_hit) for r in found.collect()} == {(1, 400_040, 40), (2, 20, 20)}


def test_toxicity_of_a_very_long_text(spark):
    # The "insult" is a made-up word.
    rng = random.Random(2)
    texts = [(i, " ".join([*(f"w{rng.randrange(100)}" for _ in range(30)), *(["grobnik"] * 2 if i % 3 == 0 else [])])) for i in range(200)]
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    docs = documents(spark, [*texts, (900, "grobnik " * 500_000), (901, "w1 w2 w3 " * 300_000)])
    toxic = {r.row.doc_id: r.probabilities[1] for r in toxicity(docs, labels, ("quality", "toxic")).collect()}
    assert toxic[900] > 0.5 > toxic[901]


def test_pipeline_over_empty_tables(spark, tmp_path):
    import corpus_pipeline

    for name, types in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                        ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], types).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    spark.createDataFrame([(1, "some words here", "en", "s", 15)], "doc_id long, text string, lang string, source string, n_chars long") \
        .write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1}
