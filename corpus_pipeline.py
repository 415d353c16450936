"""Prepare the ``documents`` table for training: filter, deduplicate, redact, mix and pack.

Every stage is a function of (spark, docs, folder) that reads all rows of the
stage before it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import binary_packing, curriculum, host_rules, near_copies, personal_data
from emporium.llm.queries import tokenizer_file
from emporium.llm.staging import new_folder
from emporium.sources.tables import read_parquet_table


def _recounted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the text, where there is one."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the quality rules, hosts considered."""
    return host_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_copies.keep_one_of_each(docs)


def redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put placeholders in place of personal data."""
    return _recounted(personal_data.redact(docs, personal_data.learned_tagger(docs)))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, cut and order documents so that sources reach their weights along the curriculum."""
    return _recounted(curriculum.mixed(docs))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the token ids into sequences of binary length."""
    return binary_packing.binary_pieces(docs, tokenizer_file("byte_bpe_50k.json"), keep_memo=False)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", redaction),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared checkpoint folder and reread."""
    docs, root = read_parquet_table(spark, folder, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
