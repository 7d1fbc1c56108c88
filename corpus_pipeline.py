"""Turns raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept: texts of poor
quality go first, then exact copies and near copies; personal data is masked in
what is left, and the result is packed into sequences. All stages but the last
return the columns they were given. Rows that repeat an id are one document
with several texts: a decision on the id holds for all of them, and rows equal
in id and text become one at the first deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsentry.llm import exact_dedup, packing, personal_data, quality, simhash
from barsentry.session import new_run_id, shared_dir

_NO_ID = -(1 << 63)


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is among ``ids``; a null id stands for all rows without one."""
    wanted = ids.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("wanted_id")).distinct()
    return docs.join(wanted, F.coalesce(docs["doc_id"], F.lit(_NO_ID)) == wanted["wanted_id"], "left_semi")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the folder's labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _only(docs, quality.classify(docs, labels).filter("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest original of each set of texts that are equal but for white space."""
    kept = _only(docs, exact_dedup.deduplicate(docs).filter("kept"))
    return kept.dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(docs, words=simhash.SHINGLE_WORDS, max_bits=simhash.MAX_BITS)
    return _only(docs, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring the text lengths up to date; null texts stay null."""
    masked = personal_data.mask(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens; returns one row per piece, with its token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("personal data", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, storing what each one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
