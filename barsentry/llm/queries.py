"""The operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsentry.llm import (
    alignment, bpe, exact_dedup, line_templates, packing, page_text, personal_data, quality, simhash, token_counts,
    vectors, warc,
)
from barsentry.session import new_run_id, shared_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens, with a checksum of its token ids."""
    packed = packing.pack_documents(_table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_dedup.deduplicate(_table(spark, folder, "documents"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(_table(spark, folder, "documents"))


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    return quality.classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.detect(_table(spark, folder, "documents"))


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count before and after personal data is masked."""
    return token_counts.count_edited(personal_data.with_mask_edits(_table(spark, folder, "documents")))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract(_table(spark, folder, "pages"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding, how many others nearly equal it and which group they form."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into WARC archives and list what the archives hold, without decoding a payload."""
    archives = f"{shared_dir(spark)}/archives-{new_run_id()}"
    prefix = "urn:page:"
    warc.write_archives(warc.page_records(_table(spark, folder, "pages"), prefix=prefix), archives)
    records = warc.read_archives(
        spark, archives, "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    )
    page = lambda c: F.substring(c, len(prefix) + 1, 20).cast("long")
    return records.filter(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer cover each document."""
    aligned = alignment.align_corpus(_table(spark, folder, "documents"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
