"""Corpus jobs: each takes ``(spark, data_dir)`` and returns a DataFrame with one row per document.

``data_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars) and ``labels``
(doc_id, quality, toxic) as Parquet tables.  The jobs read whole tables and whole
texts.  Where an operator returns texts, the job returns their lengths and SHA-256
digests, so that results can be stored and compared cheaply.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farelake.llm import (
    bpe, byte_repeats, collocations, context_tree, filter_audit, line_dedup, mixing, phrase_fingerprint, quality_rules,
    shingle_join, token_store, toxicity, word_repeats)
from farelake.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256_of_ids(ids: str) -> Column:
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each text and whether the learned quality rules keep it."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot of each document in a mix where sources count by the square root of their size."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("row.doc_id", "row.source", "block", "slot")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each text's tokens, and the digest of what they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer_file()).select("doc_id", "token_ids")
    return bpe.decode(encoded, tokenizer_file()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), sha256_of_ids("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each text, how many repeat earlier ones, and the digest of the text without them."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles of each text and the smallest doc_id among its near duplicates."""
    return shingle_join.link_near_duplicates(read_table(spark, data_dir, "documents"))


def checksum_of_id(modulus: int) -> Column:
    """A fixed split of the documents: CRC-32 of the doc_id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each text, learned from the labels of two thirds of the documents."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(checksum_of_id(3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(checksum_of_id(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each text, how many lie in 50-word passages of earlier documents, and the digest of the rest."""
    cleaned = word_repeats.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each text, how many lie in 200-byte strings that occur elsewhere, and the digest of the rest."""
    cleaned = byte_repeats.drop_repeated_strings(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprints_of_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each text and an edited text, and how near they and the next document are."""
    compared = phrase_fingerprint.compare_with_next(read_table(spark, data_dir, "documents"))
    return compared.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                           "edited_fingerprint", "near_edited", "near_next")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probabilities of each text by a context-tree model of nine tenths of the documents."""
    return context_tree.score_texts(read_table(spark, data_dir, "documents"), checksum_of_id(10) != 0)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source in each of their 120 orders, step by step."""
    failed = filter_audit.failed_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return filter_audit.audit_filter_orders(failed, ["A", "B", "C", "D", "E"], lost=["good_lost", "toxic_lost"])


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each text's token ids lie in files for training, and their checksum as read back from these."""
    docs, path = read_table(spark, data_dir, "documents").select("doc_id", "text"), new_run_dir(spark, "token-store")
    token_store.write_token_store(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_store.fetch(docs.select("doc_id"), path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))
