"""Small helpers shared by the text operators: whole-partition maps, row identities and shared-storage copies."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows handed back to Spark at a time; bounds the memory of a task, not its output.
ROWS_PER_BATCH = 1024


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Apply ``rows`` to each partition of ``df`` as a stream of tuples; Arrow carries the data both ways."""
    spark_schema = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(spark_schema)

        def tuples() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        def pack(held: list[tuple]) -> pa.RecordBatch:
            columns = zip(*held, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
            )

        held: list[tuple] = []
        for row in rows(tuples()):
            held.append(row)
            if len(held) >= ROWS_PER_BATCH:
                yield pack(held)
                held = []
        if held:
            yield pack(held)

    return df.mapInArrow(run, spark_schema)


def replace_text(df: DataFrame, new_text: Callable[..., list[str | None]], *inputs: str, text_col: str = "text") -> DataFrame:
    """``df`` with another text in each row and all other columns as they are.

    ``new_text`` gets the values of ``inputs`` (default: the text) of some rows as lists and returns their texts.
    """
    schema, inputs = df.schema, inputs or (text_col,)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = new_text(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in inputs))
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, type=batch.schema.field(at).type))

    return df.mapInArrow(run, schema)


def documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the whole text (NULL becomes empty), whatever other columns ``df`` has."""
    return df.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    )


def row_key() -> list[Column]:
    """Two columns that tell rows apart even where ids are NULL or repeat with other texts."""
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))
    return [F.xxhash64(doc_id, text).alias("k1"), F.xxhash64(F.lit(17), text, doc_id).alias("k2")]


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the session's shared checkpoint folder."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's shared checkpoint folder and return the written table.

    Later steps read the files, so a lost executor never recomputes what came before.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that one operator writes for its own later steps, and removes when no step reads them any more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`stored`, for a table that ``drop`` may name later."""
        self.paths[name] = shared_path(self.spark, name)
        df.write.parquet(self.paths[name])
        return self.spark.read.schema(df.schema).parquet(self.paths[name])

    def drop(self, *names: str) -> None:
        """Remove these tables, and let Spark remove the files of shuffles that have ended.

        Spark does so once the driver's collector finds their plans unused, which may otherwise be much later.
        """
        context = self.spark.sparkContext
        for name in names:
            path = context._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        context._jvm.System.gc()
