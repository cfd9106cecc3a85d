"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
all their columns; the last returns where every piece of them goes.  ``run``
writes each stage's result to shared storage and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm import jaccard_join, line_templates, packing, quality_classifier, queries, secrets
from dunlin.llm.frames import replace_text, row_key, stored

# Near copies: five words a shingle, four fifths of all shingles shared.
NEAR_COPIES = jaccard_join.JaccardJoin(shingle_words=5, percent=80)
HAS_WORD = r"[^\x20\x09-\x0D]"


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` as it is after a stage has changed the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def _with_key(docs: DataFrame, *names: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with its row key in two more columns, and the names of these and of further columns, none of which it has."""
    taken, free = {c.lower() for c in docs.columns}, []
    for name in ("k1", "k2", *names):
        while name in taken:
            name += "_"
        free.append(name)
    return docs.select("*", *(k.alias(n) for k, n in zip(row_key(), free, strict=False))), free


def reject_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; NULL and empty texts are scored like all others."""
    return quality_classifier.accepted(docs, queries.quality_model(spark, sf_dir, docs), queries.KEEP_SCORE)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines whose template recurs across documents; NULL and empty texts stay as they are."""
    keyed, (k1, k2, dropped) = _with_key(docs, "dropped")
    joined = keyed.join(line_templates.recurring_places(docs).toDF(k1, k2, dropped), [k1, k2], "left")

    def cut(texts: list[str | None], places: list[list[int] | None]) -> list[str | None]:
        return [t if t is None else line_templates.without_lines(t, p) for t, p in zip(texts, places, strict=True)]

    return _counted(replace_text(joined, cut, "text", dropped).select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; documents without words have no copies and all stay."""
    groups = jaccard_join.similar_groups(docs, NEAR_COPIES).where("group IS NOT NULL")
    first = groups.groupBy("group").agg(F.min(F.struct("doc_id", "k1", "k2")).alias("of")).select("of.k1", "of.k2")
    has_word = F.coalesce(F.col("text").rlike(HAS_WORD), F.lit(False))
    keyed, key = _with_key(docs.where(has_word))
    kept = keyed.join(first.toDF(*key), key, "left_semi").dropDuplicates(key)
    return kept.select(*docs.columns).unionAll(docs.where(~has_word))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret; NULL and empty texts stay as they are."""

    def clean(texts: list[str | None]) -> list[str | None]:
        return [t if t is None else secrets.redact(t, secrets.find(t)) for t in texts]

    return _counted(replace_text(docs, clean))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document; a NULL or empty text is its end token alone."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", reject_poor_text),
    ("line dedup", drop_recurring_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
