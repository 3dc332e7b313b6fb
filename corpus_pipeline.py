"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run`` writes what a
stage returns and hands it to the next. All stages but the last keep the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.jaccard import one_of_each_group, similar_groups
from quire.llm.mixing import mixed_sources
from quire.llm.packing import packed_sequences
from quire.llm.passages import repeated_passages, without_passages
from quire.llm.quality import passing_documents
from quire.llm.tokens import default_tokenizer
from quire.session import new_folder
from quire.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the newest quality policy."""
    return passing_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80% alike."""
    return one_of_each_group(docs, similar_groups(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words and more out of all documents but the first that has them."""
    return without_passages(docs, repeated_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sort the documents so that every stretch holds the sources' target shares."""
    return mixed_sources(docs).orderBy("mix_slot", "mix_rank").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents, in the order they are stored in, into sequences of 2,048 tokens."""
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    place = F.coalesce(file, F.lit(0)) * F.lit(1 << 36) + F.col("_metadata.row_index")
    return packed_sequences(docs.select("doc_id", "text", place.alias("place")), default_tokenizer(), order="place")


STAGES = [
    ("quality rules", reject_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; all but the last are written and read again."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
