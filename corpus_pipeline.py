"""Convert raw documents into a tokenized training mix.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage's output is written as Parquet to the shared checkpoint folder for the next to read.
All stages process texts of any length without truncation, drop input columns outside `COLUMNS`,
and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.mixing import mix_documents
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.passages import remove_duplicate_passages
from footfall.llm.pieces import encode_pieces, read_model
from footfall.llm.plans import SOURCE_MIX, read_corpus_table
from footfall.llm.quality import filter_quality
from footfall.session import build_session
from footfall.workspace import pin

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    A null language or source forms its own group. IDs are ignored, duplicate rows get the same
    result, and a value equal to a threshold passes.
    """
    return filter_quality(docs.select(*COLUMNS))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the smallest ID.

    Null IDs sort last, and ties are broken by row content. Null and empty texts are treated as
    duplicates of each other.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose every word.

    Null and empty texts are kept. Null IDs sort last, ties are broken by a hash of the text, and
    duplicate rows get the same result.
    """
    deduped_df = remove_duplicate_passages(docs.select(*COLUMNS))
    is_unchanged = F.col("n_removed_words") == 0
    char_count = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed_words") < F.col("n_words"))
    )
    return filtered_df.withColumn("n_chars", char_count).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice produces two rows.

    The null source sorts last. Null and empty texts have zero weight and appear once per full
    epoch of their source. Each row counts as a separate document; a seeded ordering breaks ties
    between documents of equal length.
    """
    return mix_documents(docs.select(*COLUMNS), SOURCE_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs: null for null text, an empty array for empty text."""
    encoded_df = encode_pieces(docs.select(*COLUMNS), read_model())
    token_count = F.array_size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", "ids", token_count)


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("substring_dedup", cut_copied_passages),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Extra input columns are dropped."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn documents into the token ids of a training mix."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus"), arguments.data).write.parquet(arguments.output)
