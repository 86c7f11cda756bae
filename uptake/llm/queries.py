"""Queries that run each operator with production settings on the full tables in a directory.

Queries return digests instead of full texts, so results are cheap to compare and store.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm.documents import text_bytes
from uptake.llm.exact_dedup import mark_exact_duplicates
from uptake.llm.licences import scan_licences
from uptake.llm.mixing import mix_sources, compute_temperature_weights
from uptake.llm.packing import pack_documents
from uptake.llm.quality_classifier import classify_documents
from uptake.llm.quality_rules import evaluate_documents
from uptake.llm.repeated_passages import remove_repeated_passages
from uptake.llm.sharding import shuffle_into_shards
from uptake.llm.simhash import mark_near_duplicates
from uptake.llm.tokens import Encoder, tokenizer_path
from uptake.llm.url_filter import UrlRule, classify_urls
from uptake.sources.tables import read_table

NUM_SHARDS = 40
# Bytes per record in a shard file, excluding the text.
RECORD_OVERHEAD = 16
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def get_definition_sql(name: str) -> str:
    """Read the reference DuckDB SQL for a query, or part of one, from `sql/`."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def document_site_columns() -> dict[str, Column]:
    """Use source as the host and language as the path, since documents have no URL."""
    return {"host": F.col("source"), "path": F.col("lang")}


def host_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Compute text metrics and flag documents that pass both the document and host checks."""
    evaluated = evaluate_documents(
        read_table(spark, source, "documents"), document_site_columns()["host"]
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return evaluated.select(
        *leading_cols, *[name for name in evaluated.columns if name not in leading_cols]
    )


def shuffled_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a uniformly random slot in one of 40 shards balanced by row count."""
    return shuffle_into_shards(
        read_table(spark, source, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 100-byte substrings across the corpus and report removals per document."""
    deduplicated = remove_repeated_passages(read_table(spark, source, "documents"))
    n_bytes = F.length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    return classify_urls(read_table(spark, source, "pages"), URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        *[
            F.array_join(name, ",").alias(name)
            for name in ("strict_terms", "soft_terms")
        ],
        "soft_weight",
    )


def licence_scan(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licences it mentions or quotes."""
    return scan_licences(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        F.col("n_mentions").alias("n_base"),
        F.col("first_mention").alias("first_word"),
        F.col("last_mention").alias("last_word"),
        F.array_join("mentioned", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return mark_near_duplicates(read_table(spark, source, "documents"))


def exact_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group."""
    docs = read_table(spark, source, "documents")
    marked = mark_exact_duplicates(
        docs.withColumn("text_sha256", F.sha2(text_bytes(), 256))
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_posteriors(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each document's probability of being high quality from its text, host and path."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    return classify_documents(docs, labels, **document_site_columns())


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return one row per document chunk."""
    return pack_training_documents(read_table(spark, source, "documents")).drop("ids")


def mixed_sources(spark: SparkSession, source: str) -> DataFrame:
    """Interleave sources using temperature-scaled weights and return the documents in mix order."""
    docs = read_table(spark, source, "documents")
    mixed = mix_sources(docs, compute_temperature_weights(docs))
    return mixed.select("document.doc_id", "document.source", "*").drop("document")


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Pack documents using the production tokenizer and add a checksum for each chunk."""
    return pack_documents(
        docs, Encoder(tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
