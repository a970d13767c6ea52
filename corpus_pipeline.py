"""Corpus preprocessing pipeline: filter, deduplicate, sample and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema. Every stage processes long texts without truncation,
handles duplicate rows consistently, passes extra columns through and accepts empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    line_dedup,
    mixing,
    near_dedup,
    quality,
    queries,
    sentence_pieces,
)
from pitwall.runtime.scratch import stage_and_clean_up
from pitwall.runtime.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or do not resemble those labelled as good.

    Null and empty texts fail the rules.
    """
    return quality.drop_low_quality(docs, queries.quality_ratios(docs, sf_dir))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, recompute `n_chars`, and drop documents left empty.

    The first occurrence of each sequence is kept, as are documents with null or blank input text.
    """
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Duplicate rows form one cluster, as do all null and blank texts. Null ids sort last.
    """
    return near_dedup.drop_near_duplicates(docs)


def draw_training_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic.

    A null source or language is treated as a regular value, and null text counts as zero tokens.
    """
    return mixing.sample_mix(docs, queries.training_mix())


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token `ids`, a token count and a round-trip check for each text.

    Null text passes the round-trip check.
    """
    return sentence_pieces.encode_with_round_trip_check(
        docs, queries.default_vocabulary()
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("source_mixing", draw_training_mix),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_and_clean_up(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
