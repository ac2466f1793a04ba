"""Reading the corpus tables, and small helpers that the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadflex.session import new_output_dir
from loadflex.sources.tables import table_path

#: Characters that separate words: the blank and the controls 09-0D.
BLANKS = "\\x20\\x09-\\x0D"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the columns (doc_id, text) of ``docs``, a null text as an empty one."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_texts(texts: DataFrame, schema: str, start: Callable[[], Callable[[list, list], dict]]) -> DataFrame:
    """Apply a Python function to batches of (doc_id, text).

    ``start`` runs once a task and returns the function, which takes the ids and the texts
    of a batch and returns the output's columns as lists or arrays.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    wanted = to_arrow_schema(texts.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            # Slices bound the memory that a batch of long texts takes as Python objects.
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns = apply(part["doc_id"].to_pylist(), part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in wanted], schema=wanted)

    return texts.select("doc_id", "text").mapInArrow(run, schema)


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to the shared folder and read back, so that a lost executor takes nothing with it."""
    path = new_output_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
