"""Ready-to-run text jobs over the tables under a root folder; each returns one row per document, page or match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm import html_text, jaccard_join, line_templates, multi_index, packing
from dunlin.llm import quality_classifier as quality
from dunlin.llm import quality_rules, ranked_search, repeats, secrets, sentencepiece_bpe, token_files
from dunlin.llm.frames import shared_path

# Documents scored below this are rejected.
KEEP_SCORE = 0.3
HELD_OUT_OF = 5


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _held_out(doc_id: str = "doc_id") -> Column:
    """One document in five is kept from training, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_OF == 0


def quality_model(spark: SparkSession, root: str, docs: DataFrame) -> quality.Model:
    """Fitted on the labelled good documents that are not held out, against the other text of ``docs``."""
    trusted = _table(spark, root, "labels").where((F.col("quality") == 1) & ~_held_out()).select("doc_id")
    documents = _table(spark, root, "documents")
    return quality.fit_on(documents, trusted, web=docs.where(~_held_out()))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good text, learnt from trusted documents and unlabelled text."""
    docs = _table(spark, root, "documents")
    scored = quality.score(docs, quality_model(spark, root, docs))
    return scored.select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it survives line-first cleaning."""
    return quality_rules.clean_lines(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without the 200-byte strings that the corpus holds twice."""
    return repeats.remove_repeats(_table(spark, root, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    return packing.pack(_table(spark, root, "documents"))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    return sentencepiece_bpe.encode_documents(_table(spark, root, "documents")).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by shared word shingles, named by the smallest id they reach."""
    found = jaccard_join.similar_groups(_table(spark, root, "documents"))
    smallest = found.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets: known formats, and tokens that look random."""
    listed = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    known = "filter(spans, s -> s.kind != 'random')"
    return secrets.scan(_table(spark, root, "documents")).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in secrets.KINDS[:3]),
        F.sha2(F.expr(listed.format(known)).cast("binary"), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.main_text(_table(spark, root, "pages"), html_text.trained())
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nearest other vectors of every twentieth vector."""
    return multi_index.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as files of token ids and read back where each document lies."""
    folder = shared_path(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), folder)
    return token_files.read_documents(spark, folder)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The documents that rank highest for the text of each benchmark item."""
    return ranked_search.ranked_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
