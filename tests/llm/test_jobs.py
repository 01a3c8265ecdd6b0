"""The registered text jobs on given tables, clean and odd."""

import hashlib

import corpus_pipeline
from distresskit.llm import queries


def test_personal_data_digest(spark, sf0001):
    for r in queries.personal_data(spark, sf0001).collect():
        spans = [s for s in r.spans.split(",") if s and not s.startswith(("iban", "secret"))]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(spans)


def test_stages_keep_columns_and_drop_copies(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        docs = first = spark.read.parquet(f"{base}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, base)
            assert kept.schema.names == first.schema.names, name
            docs = spark.createDataFrame(kept.collect(), first.schema)
        texts = [r.text for r in docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).collect()]
        assert texts and len(texts) == len(set(texts))
