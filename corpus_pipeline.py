"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it kept. Each
result is written to the shared work folder and read again, so a lost executor never sends the
pipeline back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmesh.llm import jobs
from airmesh.llm.line_templates import drop_recurring_lines
from airmesh.llm.mixing import mix_sources, taken_texts
from airmesh.llm.packing import pack_documents
from airmesh.llm.quality_rules import apply_rules
from airmesh.llm.simhash import simhash_groups
from airmesh.llm.token_ids import default_tokenizer
from airmesh.session import materialize

MIX_BLOCK_WORDS = 1024


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return apply_rules(docs).filter(F.col("rejected_by").isNull()).drop("rejected_by")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has. A document that loses all its
    words this way goes; its text is still in the earlier ones."""
    rest = drop_recurring_lines(docs)
    left = (F.col("dropped_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (rest.filter(left).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: the one with the lowest id, with null ids last.
    Rows are told apart by numbers of their own, because ids may be missing or repeated."""
    numbered = materialize(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")
    groups = simhash_groups(numbered.select(F.col("row").alias("doc_id"), "text"), jobs.SIMHASH_WORDS, jobs.SIMHASH_BITS)
    ids = numbered.select("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row").alias("rank"))
    first = (groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
             .groupBy("component_id").agg(F.min("rank").alias("rank")).select("rank.row"))
    return numbered.join(first, "row", "left_semi").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture of sources: a document that is taken twice is there twice, and one at the edge
    of a block may be taken in part."""
    return taken_texts(mix_sources(docs, jobs.turn_weight, jobs.MIX_SHARE, jobs.MIX_REPEATS, MIX_BLOCK_WORDS)).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(docs, default_tokenizer(), jobs.END_ID, jobs.SEQUENCE_IDS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
