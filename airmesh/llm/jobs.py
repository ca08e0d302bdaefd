"""The corpus jobs: each takes ``(spark, folder)``, where ``folder`` holds the stored tables as
``<name>.parquet``, applies one operator to a whole table and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmesh.llm.class_ngrams import score_texts
from airmesh.llm.collocations import collocations
from airmesh.llm.importance_resampling import resample_documents
from airmesh.llm.line_templates import drop_recurring_lines
from airmesh.llm.mixing import mix_sources
from airmesh.llm.packing import pack_documents
from airmesh.llm.passage_classifier import fit_scorer, score_documents
from airmesh.llm.quality_rules import MEASURES, apply_rules
from airmesh.llm.simhash import simhash_groups
from airmesh.llm.token_counts import count_tokens, default_pieces
from airmesh.llm.token_files import read_token_files, write_token_files
from airmesh.llm.token_ids import default_tokenizer
from airmesh.llm.topk import top_inner_products
from airmesh.session import work_dir

END_ID = 2
SEQUENCE_IDS = 1024
MIX_SHARE, MIX_REPEATS, MIX_BLOCK_WORDS = 1.5, 2, 32
SIMHASH_WORDS, SIMHASH_BITS = 3, 2


def turn_weight(place: int) -> int:
    return (3, 1, 2)[place % 3]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and reads them back: per document its place in the
    corpus, its length in ids and the crc32 of its ids, for comparing deliveries."""
    path = work_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, default_tokenizer(), END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of 1024 ids: one row per piece with its place."""
    return pack_documents(_table(spark, folder, "documents"), default_tokenizer(), END_ID, SEQUENCE_IDS)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes the sources of all documents by weights 3, 1, 2 in turn to one and a half times the
    corpus, no text more than twice: what the mixture takes of each document."""
    mixed = mix_sources(_table(spark, folder, "documents"), turn_weight, MIX_SHARE, MIX_REPEATS, MIX_BLOCK_WORDS)
    taken = F.aggregate("mix_spans", F.lit(0).cast("bigint"), lambda total, span: total + span["words"])
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"), F.coalesce(taken, F.lit(0)).alias("taken"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures every document and says whether the quality rules keep it."""
    judged = apply_rules(_table(spark, folder, "documents").select("doc_id", "text"), measures=MEASURES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *MEASURES, failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups documents whose fingerprints over three-word shingles differ in at most two bits."""
    return simhash_groups(_table(spark, folder, "documents"), SIMHASH_WORDS, SIMHASH_BITS)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document for quality with a classifier fitted to the labelled documents; a
    quarter of all documents, by hashed id, is held out from fitting."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = _table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    return score_documents(documents, fit_scorer(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, by id, against all vectors."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a class-based language model that learns from nine tenths of
    them, by hashed id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores = score_texts(_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that an earlier document already has."""
    return drop_recurring_lines(_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws the tenth of all documents of 20 words or more that is most like the benchmark texts."""
    drawn = resample_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 4096."""
    return count_tokens(_table(spark, folder, "documents"), default_pieces(), limit=4096)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return collocations(_table(spark, folder, "documents"))
