"""The corpus pipeline on a small table, stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm.common import saved


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    copies = docs.where("doc_id % 10 = 0").withColumn("doc_id", F.col("doc_id") + 100_000)
    docs = docs.unionByName(copies)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = saved(stage(spark, docs, sf0001), name)
        assert after.columns == docs.columns
        docs = after
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > sizes[0] / 3
    assert docs.where("doc_id >= 100000").count() == 0
    pieces = saved(corpus_pipeline.STAGES[-1][1](spark, docs, sf0001), "pieces")
    assert pieces.select("doc_id").distinct().count() == sizes[4]


def test_empty_table(spark, sf0001, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_odd_rows(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_other_columns_stay_whatever_their_names(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    more = ("n_words", "kept", "row", "_row", "_text", "score", "component_id", "doc")
    docs = docs.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in more})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, odd), name)
    assert docs.count() > 0 and docs.where(" or ".join(f"{c} <> concat('{c}', doc_id)" for c in more)).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).count() > 0
