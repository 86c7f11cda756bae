"""Build training sequences from raw documents: quality filter, exact and near dedup, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
See the operator docstrings for how nulls, duplicate rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from uptake.llm.exact_dedup import drop_exact_duplicates
from uptake.llm.mixing import mix_documents, compute_temperature_weights
from uptake.llm.quality_classifier import drop_low_quality
from uptake.llm.queries import document_site_columns, pack_training_documents
from uptake.llm.simhash import drop_near_duplicates
from uptake.sources.tables import read_table
from uptake.workspace import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels table in `sf_dir`."""
    return drop_low_quality(
        docs, read_table(spark, sf_dir, "labels"), **document_site_columns()
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest ID in each group."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by temperature-scaled weights, dropping excess without oversampling."""
    return mix_documents(docs, compute_temperature_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per piece with its token IDs."""
    return pack_training_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("mix_sources", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), free_shuffles=True)
    return docs
