"""The text operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .centroids import centroid_clusters
from .common import read_table
from .decontaminate import contamination_report
from .html import page_text_report
from .lines import line_dedup_report
from .near_duplicates import near_duplicate_report
from .neighbours import nearest_neighbours
from .packing import pack_documents
from .pii import personal_data_report
from .quality import quality_report
from .repeats import repeated_text_report
from .rules import quality_rules_report
from .toxicity import toxicity_report


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return near_duplicate_report(read_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text_report(read_table(spark, folder, "pages"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when lines shared by many documents go."""
    return line_dedup_report(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in as few 1024-token sequences as possible."""
    return pack_documents(read_table(spark, folder, "documents"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when 200-byte strings found elsewhere go."""
    return repeated_text_report(read_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, and which ones the model never learned from."""
    return toxicity_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_rules_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is taken from benchmark items."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and which ones the model never learned from."""
    return quality_report(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data_report(read_table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with how tight the clusters are."""
    return centroid_clusters(read_table(spark, folder, "embeddings"))
