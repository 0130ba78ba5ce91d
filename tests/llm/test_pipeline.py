"""The stages from raw documents to packed sequences."""

import corpus_pipeline as cp
from pyspark.sql import functions as F


def test_stages(spark, documents, rows):
    docs, left = documents.unionByName(documents.limit(5)), []
    for name, stage in cp.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), documents.schema)
        left.append(docs.collect())
    assert all(tuple(r) in rows for r in left[-1])
    quality, exact, near, mix = left
    assert len(rows) > len(quality) > len(exact) > len(near) > 0
    texts = [r.text.encode().lower() for r in exact]
    assert len(set(texts)) == len(texts) == len({t.encode().lower() for t in (r.text for r in quality)})
    assert {r.doc_id for r in mix} <= {r.doc_id for r in near}
    packed = cp.STAGES[-1][1](spark, docs, "")
    assert packed.where("piece = 0").count() == len(mix)


def test_stages_accept_no_documents(spark, nothing):
    for name, stage in cp.STAGES:
        assert stage(spark, nothing, "").count() == 0


def test_extra_columns_stay_whatever_their_names(spark, documents):
    names = ["_document", "_Mixed", "_copies", "_copy", "copies", "kept", "component_id", "size", "run", "digest", "host"]
    docs = documents.withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for name, stage in cp.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert docs.where(" OR ".join(f"NOT {n} <=> concat('{n}', doc_id)" for n in names)).count() == 0
    assert docs.columns == [*documents.columns, *names] and docs.count() > 0
    assert cp.STAGES[-1][1](spark, docs, "").count() > 0
