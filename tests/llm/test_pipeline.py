"""The corpus pipeline on small corpora that lack labels or languages."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root


@pytest.mark.parametrize("missing", ["labels", "lang", "both"])
def test_no_document_goes_for_want_of_labels(spark, scratch, missing):
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet").withColumns(
        # Names that stages use themselves.
        {"copy": F.lit(1), "id": F.lit("x"), "component_id": F.lit(2), "label": F.lit(0), "row": F.lit(0), "score": F.lit(1.0)}
    )
    labels = spark.read.parquet(f"{data_root()}/sf0.001/labels.parquet")
    if missing != "labels":
        docs = docs.withColumn("lang", F.lit(None).cast("string"))
    if missing != "lang":
        labels = labels.where("false")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    texts = docs.where(F.col("text").rlike(r"\p{L}")).count()
    clean = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert clean.columns == docs.columns
    assert clean.count() == docs.count() if missing != "lang" else clean.count() > 0.8 * docs.count()
    known = corpus_pipeline.keep_languages(spark, docs, scratch)
    assert known.columns == docs.columns and known.count() == (texts if missing == "labels" else docs.count())
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.select("doc_id").distinct().count() > 0.3 * docs.count()
