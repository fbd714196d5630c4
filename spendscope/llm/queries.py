"""Each corpus operator applied to the tables of a data folder.

Every function takes (spark, folder) and returns the operator's findings for the
whole table, with long texts and lists as SHA-256 digests so that two runs are
easy to compare.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import (byte_bpe, chat_format, exact_dedup, hard_negatives, language_id,
                            line_quality, manifest, mixing, near_dedup, substring_dedup, toxicity, vector_search)
from spendscope.llm.storage import broadcast_if_small
from spendscope.sources.tables import read_table

#: Splits a text into the pre-tokens that the public multilingual rank file was made for.
PRE_TOKENS = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def tokenizer(spark: SparkSession, folder: str | None = None) -> byte_bpe.ByteBpe:
    """The multilingual byte-level tokenizer; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return byte_bpe.ByteBpe(spark, byte_bpe.read_ranks(path), PRE_TOKENS)


def joined_sha256(values: Column, separator: str) -> Column:
    """Hex digest of an array's values as text, joined."""
    return F.sha2(F.array_join(values.cast("array<string>"), separator), 256)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: token count, digest of the ids and of the decoded bytes."""
    found = read_table(spark, folder, "documents").select(
        "doc_id", tokenizer(spark).encode_and_decode(F.col("text")).alias("found"))
    return found.select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
        joined_sha256(F.col("found.ids"), ",").alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words it holds, its source's size and target, words the mix takes."""
    mix = mixing.mixture(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("repeats") * F.col("size")).alias("taken"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the document that stays of its group of equal texts."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: predicted language and probability, learned from documents not held out."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       model.predict(F.col("text")).alias("found")) \
        .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                F.col("found.probability").alias("score"))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Per document: probability of toxicity, learned from labelled documents not held out."""
    docs = read_table(spark, folder, "documents")
    labels = (read_table(spark, folder, "labels")
              .where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model = toxicity.train(docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as repeats, and a digest of the rest."""
    cleaned = substring_dedup.without_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: shingle count, group of near-duplicates (similarity 0.85), whether it stays."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 closest other vectors for every vector whose id is divisible by 50."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of the text under the loss mask, read back."""
    turns = chat_format.format_turns(conversations)
    read = turns.select("conv_id", "segment", "place", "loss", F.length("formatted").alias("chars"),
                        chat_format.read_back(F.col("formatted"), F.col("text_start"),
                                              F.col("text_end")).alias("turn"))
    whole = (read.groupBy("conv_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 "segment", "place", "loss",
                 F.concat("turn.role", F.lit("\n"), "turn.text", F.lit("\n")).alias("shown"),
                 F.when(F.col("loss"), F.col("turn.part")).otherwise("").alias("learned")))).alias("turns"),
                 F.sum("chars").alias("formatted_chars")))
    learned = F.array_join("turns.learned", "")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns.shown", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of words, symbols and repeats, whether it stays, and its cleaned text's digest."""
    report = F.col("report")
    failed = line_quality.too_short_or_repetitive(report)
    measured = read_table(spark, folder, "documents").select("doc_id", line_quality.line_report(F.col("text")).alias("report"))
    return measured.select(
        "doc_id", "report.n_words", "report.word_chars", "report.n_symbols", "report.n_dup_lines",
        "report.n_repeat_words", failed.alias("base_failed"),
        (~failed & ~line_quality.loses_too_much(report)).alias("kept"),
        "report.n_words_left", F.sha2("report.text", 256).alias("cleaned_sha256"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 100."""
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def verified_rows(documents: DataFrame, delivered: Mapping[str, str]) -> DataFrame:
    """Each document's proof in the manifest, and whether its delivered copy still leads to the root.

    ``delivered`` names, for columns that a delivery may have changed, the column
    that holds the delivered value.
    """
    sent = [F.col(delivered.get(c, c)) for c in MANIFEST_COLUMNS]
    leaves = documents.select("doc_id", "lang", manifest.row_hash(*map(F.col, MANIFEST_COLUMNS)).alias("leaf"),
                              manifest.row_hash(*sent).alias("sent"))
    proven = manifest.manifest(leaves).withColumn("folded_root", manifest.root_of(F.col("sent"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_hash(F.col("proof")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
