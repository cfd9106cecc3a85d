"""Every text operator over NULLs, empty, very long and repeated rows, extra columns, and an empty table."""

import pytest
from pyspark.sql import functions as F

from dunlin.llm import (
    jaccard_join, line_templates, packing, quality_classifier, quality_rules, repeats, secrets, sentencepiece_bpe,
)

PROSE = "A plain sentence about boats and weather. " * 8
ROWS = [
    (1, PROSE, "x", 1), (2, None, None, None), (3, "", "y", 2), (None, PROSE + "More words follow here.", "x", 3),
    (1, PROSE, "x", 1), (1, "Another text under a known id.", "x", 1), (4, " \n\t ", "z", 4), (5, "é" * 300 + "\n" + "word " * 30_000, "x", 5),
]
SCHEMA = "doc_id long, text string, k1 string, score int"


def classifier(docs):
    model = quality_classifier.fit_on(docs, docs.where("doc_id = 1").select("doc_id"))
    return quality_classifier.score(docs, model)


OPERATORS = {
    "classifier": classifier,
    "line rules": quality_rules.clean_lines,
    "repeats": repeats.remove_repeats,
    "packing": packing.pack,
    "pieces": sentencepiece_bpe.encode_documents,
    "similar": jaccard_join.similar_groups,
    "secrets": secrets.scan,
    "line templates": line_templates.drop_recurring,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_comes_back(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    found = OPERATORS[name](docs)
    rows = (found.where("piece = 0") if name == "packing" else found).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r[0]) for r in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_table_pipeline(spark, tmp_path):
    import corpus_pipeline

    docs = spark.createDataFrame(ROWS, SCHEMA).select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs = docs.withColumns({name: F.lit(1) for name in ("k1", "K2", "dropped", "set_id", "group")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert corpus_pipeline.run(spark, str(tmp_path)).columns[0] == "doc_id"
