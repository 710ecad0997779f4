"""Plans that apply each operator to the tables in a data directory with standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.exact_repeats import remove_exact_repeats
from footfall.llm.mixing import MixConfig, plan_mix
from footfall.llm.near_duplicates import cluster_near_duplicates
from footfall.llm.neighbours import find_nearest_neighbours
from footfall.llm.passages import remove_duplicate_passages
from footfall.llm.pieces import decode_pieces, encode_pieces, read_model
from footfall.llm.quality import evaluate_quality
from footfall.llm.style_tree import extract_main_text
from footfall.llm.urls import UrlRule, count_words, classify_urls
from footfall.sources.tables import table_path

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
SOURCE_MIX = MixConfig(weights=(3, 1, 2), budget=1.5, most_epochs=2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def find_vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), count=10
    )


def summarize_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes removed as exact repeats of 200+ bytes, and hash the remainder."""
    return remove_exact_repeats(
        read_corpus_table(spark, data_dir, "documents"), 200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as piece ids and check that they round-trip to the original text."""
    model = read_model()
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, model).select(
        "doc_id",
        "ids",
        F.array_size("ids").cast("long").alias("n_tokens"),
        decode_pieces("ids", model).eqNullSafe(F.col("text")).alias("round_trips"),
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, count_words(pages, "html"), URL_RULES)


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the quality filter."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def find_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def summarize_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    mix_plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_MIX)
    sampled_words = (F.col("size") * F.col("times")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "times"
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report the removed spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_duplicate_passages(docs.select("doc_id", "text"))
