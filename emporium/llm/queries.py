"""Corpus queries by name: functions of (spark, folder) over whole tables.

Each applies one operator to its table and derives compact columns (counts,
checksums) from the operator's full output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (binary_packing, byte_pairs, curriculum, curve_neighbours, host_rules, language_codes, lexical_search,
                          license_scan, merkle_manifest, near_copies, personal_data, token_blocks)
from emporium.llm.staging import new_folder
from emporium.session import cut_lineage
from emporium.sources.tables import read_parquet_table


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token blocks and checksum every document as read back."""
    path = new_folder(spark, "token-blocks")
    token_blocks.write_token_blocks(read_parquet_table(spark, folder, "documents"),
                                    tokenizer_file("word_bpe_49k.json"), path, end_id=1)
    return token_blocks.read_token_blocks(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document, in training order."""
    plan = curriculum.mixing_plan(read_parquet_table(spark, folder, "documents"))
    return curriculum.in_training_order(plan).select("doc_id", "size", "source_size", "target", "taken", "uses")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of binary length that hold every document's token ids."""
    pieces = binary_packing.binary_pieces(read_parquet_table(spark, folder, "documents"),
                                          tokenizer_file("byte_bpe_50k.json"), end_id=0, longest=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def host_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule figures and verdict of every document, hosts considered."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text", "source")
    metrics = cut_lineage(host_rules.with_metrics(docs).withColumn("row", F.struct("row.doc_id")))
    return host_rules.judge(docs, metrics).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failure_rate")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    return curve_neighbours.nearest_neighbours(read_parquet_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read_parquet_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language_codes.train(docs.where(~held_out))
    return language_codes.identify(docs, model, ["doc_id", held_out.alias("held_out")])


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, and the one that stays."""
    docs = read_parquet_table(spark, folder, "documents").select("doc_id", "text")
    classes = near_copies.near_copy_classes(docs)
    return classes.select("row.doc_id", "class_id", "kept")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a checksum of the patterns' spans, and all spans."""
    docs = read_parquet_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learned_tagger(docs), ["doc_id"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in personal_data.KINDS if kind != "other"],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "other")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document, with their places."""
    return license_scan.license_notices(read_parquet_table(spark, folder, "documents"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    ids = byte_pairs.encode(read_parquet_table(spark, folder, "documents"), path, ["doc_id"])
    return byte_pairs.decode(ids, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def dataset_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and proof in the dataset's hash tree, with some leaves changed to show that this is noticed."""
    docs = read_parquet_table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = merkle_manifest.digest_of(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    forged = merkle_manifest.digest_of(*[F.col(c) for c in ("doc_id", "source", "lang")], F.col("n_chars") + 1, F.col("text"))
    leaves = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("name"), leaf.alias("digest"),
                         F.when(changed & F.col("n_chars").isNotNull(), forged).alias("forged"))
    proved = merkle_manifest.prove(leaves.withColumn("claimed", F.coalesce("forged", "digest")))
    siblings = F.array_join(F.transform("path", lambda step: F.substr(step, F.lit(2))), "")
    return proved.select(F.col("name").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
                         F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    items = read_parquet_table(spark, folder, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    found = lexical_search.search(read_parquet_table(spark, folder, "documents"), items, 20)
    return found.select(F.col("query_id").alias("item_id"), "rank", "doc_id", "score")
