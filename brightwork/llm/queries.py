"""The corpus operators applied to a folder of tables, with digests of their results.

Texts are long, so these queries return fingerprints of them instead: two runs, or
two versions of an operator, can be compared without moving a corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brightwork.llm.bpe import encode_and_decode, ids_digest, tokenizer_path
from brightwork.llm.byte_dedup import remove_repeated_bytes
from brightwork.llm.decontamination import find_benchmark_passages
from brightwork.llm.language_id import fit_languages, identify_languages, vocabulary_path
from brightwork.llm.lm_scoring import score_fluency
from brightwork.llm.nearest import nearest_neighbours
from brightwork.llm.packing import pack_documents
from brightwork.llm.secret_scan import find_secrets, span_list
from brightwork.llm.sharding import balanced_shards
from brightwork.llm.similarity_join import similar_documents
from brightwork.llm.substring_dedup import remove_repeated_passages
from brightwork.llm.word_tokens import word_tokenizer_path
from brightwork.plans.tables import table


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 20-word passages that an earlier place has."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that an earlier place has."""
    kept = remove_repeated_bytes(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item, with the items."""
    found = find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 90% of their three-word shingles, directly or through others, as groups."""
    return similar_documents(table(spark, data_dir, "documents"), size=3, percent=90)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    decoded = encode_and_decode(table(spark, data_dir, "documents"), tokenizer_path())
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that a quarter of them is held out from."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(documents.where(~held_out), vocabulary_path())
    return identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts of the known forms, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x.kind == kind)).cast("bigint").alias(f"n_{kind}")
    known = F.filter("secrets", lambda x: x.kind != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document's words."""
    return score_fluency(table(spark, data_dir, "documents"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards with as many documents each, copies kept together."""
    placed = balanced_shards(table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector, by inner product."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 4,096."""
    return pack_documents(table(spark, data_dir, "documents"), word_tokenizer_path())
