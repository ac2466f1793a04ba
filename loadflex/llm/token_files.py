"""Token ids of a corpus as ORC files, in the order of the document ids.

ORC keeps integers run-length encoded in stripes that tasks read side by side.  Its row
indexes and Bloom filters on the document id let a reader skip the stripes and row groups
that can't hold the documents it wants.  Each file part also notes where its documents start
within it, so any token's position in the whole corpus follows from the sizes of the parts.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loadflex.session import new_output_dir

from .corpus import map_texts, read_documents, texts_of
from .encoding import packed, shared_encoder, tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write (part, doc_id, start, ids) of every document to ``path`` as ORC, by ascending id.

    ``ids`` ends with ``end_id``, and ``start`` counts the ids before the document in its
    part.  A null or empty text has the end alone.  Documents without an id come first;
    repeated ids stand side by side; other columns are not read.  ``path`` must be new.
    """
    end = packed([end_id])

    def start():
        encoder, done = shared_encoder(tokenizer), 0

        def apply(ids, texts):
            nonlocal done
            tokens = [encoder.encode(t) + end for t in texts]
            ends = np.cumsum([0, *(len(t) // 4 for t in tokens)])
            starts, done = ends[:-1] + done, done + int(ends[-1])
            values = pa.array(np.frombuffer(b"".join(tokens), "<i4"))
            return {"doc_id": ids, "start": starts, "ids": pa.ListArray.from_arrays(pa.array(ends, "int32"), values)}
        return apply

    ordered = texts_of(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (map_texts(ordered, "doc_id long, start long, ids array<int>", start)
     .select(F.spark_partition_id().alias("part"), "doc_id", "start", "ids")
     .write.options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; a filter on ``doc_id`` reaches the files' indexes and Bloom filters."""
    return spark.read.schema("part int, doc_id long, start long, ids array<int>").orc(path)


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list's ids as little-endian unsigned 32-bit integers."""
    return pa.array([zlib.crc32(v.values.to_numpy().astype("<u4")) for v in ids])


def corpus_positions(stored: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of stored documents; ``start`` counts from the corpus's first id."""
    # One row a part: a task writes thousands of documents into each.
    parts = stored.groupBy("part").agg(F.sum(F.size("ids")).alias("n")).select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (stored.select("part", "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"))
            .join(parts, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' tokens and return each one's position and checksum as read back."""
    path = new_output_dir(spark, "tokens")
    write_tokens(read_documents(spark, tables_dir), path, tokenizer_path(TOKENIZER))
    return corpus_positions(read_tokens(spark, path))
