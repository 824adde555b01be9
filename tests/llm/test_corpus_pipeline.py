"""The corpus pipeline on documents with null and repeated ids, and on an empty table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tagtally.llm.quality import drop_low_quality


def test_odd_documents_pass_the_pipeline(spark, docs, nothing, scratch):
    # Made-up rows: some lose their id, some share one, and some are there twice.
    some = docs.drop("keep_id", "copies", "size").where("length(text) > 200")
    backwards = F.array_join(F.reverse(F.split("text", " ")), " ")
    odd = some.union(some.limit(3)).union(some.withColumns({"doc_id": F.when(F.col("doc_id") % 3 == 0, F.lit(4)), "text": backwards}))
    labels = spark.createDataFrame([(k, k % 2) for k in range(-20, 400)], "doc_id long, quality int")
    for name, table in (("odd", odd), ("empty", nothing.select(*some.columns))):
        table.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.write.parquet(f"{scratch}/{name}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{scratch}/odd")
    assert packed.count() and packed.where("doc_id is null").count()
    assert not corpus_pipeline.run(spark, f"{scratch}/empty").count()


def test_low_quality_is_dropped_by_row(spark):
    # Made-up texts of two kinds; id 1000 has one of each.
    good = [(k, f"This is a plain sentence about topic {k}, and it ends here. Another one follows.") for k in range(400)]
    bad = [(k, f"### {k} $$$ %% @@ " * 9) for k in range(400, 800)]
    labels = spark.createDataFrame([(k, int(k < 400)) for k in range(800)], "doc_id long, quality int")
    mixed = [(1000, good[0][1]), (1000, bad[0][1]), (None, good[1][1]), (None, bad[1][1])]
    docs = spark.createDataFrame(good + bad + mixed, "doc_id long, text string")
    kept = drop_low_quality(docs, labels).where("doc_id is null or doc_id = 1000").collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([mixed[0], mixed[2]], docs.schema).collect()))
