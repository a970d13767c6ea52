"""Queries that run the corpus operators with production settings on a data directory."""

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    collocations,
    context_mixing,
    html_text,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    sentence_pieces,
    substring_dedup,
    toxicity,
    unigrams,
    url_filter,
    vector_codes,
)
from pitwall.llm.columns import held_out, words
from pitwall.llm.labelled_pages import generate_labelled_pages
from pitwall.llm.url_filter import Rule
from pitwall.operators.relational import skew_join
from pitwall.runtime.scratch import stage_and_clean_up

PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables: documents, embeddings, labels or pages."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_ratios(documents: DataFrame, data_dir: str) -> quality.NgramRatios:
    """Fit n-gram log ratios on `documents`, using the labels table to select the trusted set."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return quality.fit_ratios(
        documents, quality.select_trusted_documents(documents, labels)
    )


def training_mix() -> dict[str, mixing.Marginal]:
    """Return marginals that downweight large sources and languages, and boilerplate topics."""
    return {
        "source": mixing.Marginal(F.col("source"), exponent=0.7),
        "lang": mixing.Marginal(F.col("lang"), exponent=0.8),
        "topic": mixing.Marginal(
            mixing.topic(), {"legal": 0.7, "contact": 0.7}, exponent=1.0
        ),
    }


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the 32k SentencePiece model. The directory defaults to $TOKENIZER_DIR."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL}.")
    return os.path.join(model_dir, PIECE_MODEL)


def default_vocabulary() -> sentence_pieces.Vocabulary:
    """Load the tokenizer vocabulary used by the queries and the pipeline."""
    return sentence_pieces.Vocabulary.load(piece_model_path())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to templates learned from the pages."""
    pages = read_table(spark, data_dir, "pages")
    tree = url_filter.fit_templates(pages, url_filter.is_low_quality("html"))
    return url_filter.classify_urls(
        pages.select("page_id", "url"), tree, URL_RULES
    ).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the filter."""
    documents = _texts(spark, data_dir)
    return quality.score_quality(documents, quality_ratios(documents, data_dir)).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability in the training mix and whether it was sampled."""
    mixed = mixing.assign_mix(read_table(spark, data_dir, "documents"), training_mix())
    return mixed.select("doc_id", "cell.*", "n_tokens", "probability", "sampled")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with context-mixing and unigram models, both trained on a 90% split."""
    documents = _texts(spark, data_dir).withColumn("held_out", held_out(10))
    train_docs = documents.filter("NOT held_out")
    counts = unigrams.count_unigrams(train_docs)
    context_scores = context_mixing.text_scores(
        spark, context_mixing.fit_context_model(train_docs)
    )
    return unigrams.score_unigrams(
        documents, counts, also=[context_scores.alias("mixed")]
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "mixed.*",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text for toxicity, holding out 20% of the labels from training."""
    documents = _texts(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out(5))
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity(documents, train_labels)
    )
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each text, and report line and run counts."""
    return line_dedup.dedup_lines(_texts(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_dedup.near_duplicate_classes(_texts(spark, data_dir))


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's words in 50-word passages seen in earlier documents, and hash the rest."""
    return substring_dedup.dedup_substrings(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.concat_ws(" ", words()), 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text and check that decoding the token ids restores it."""
    encoded = sentence_pieces.encode_with_round_trip_check(
        _texts(spark, data_dir), default_vocabulary()
    )
    return encoded.drop("text")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 collocations of two to four words per language.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts at its weakest
    split, and `n` is the language's total word count.
    """
    phrases = collocations.mine_collocations(read_table(spark, data_dir, "documents"))
    column_mapping = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "word_count": "n",
    }
    return phrases.withColumnsRenamed(column_mapping)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing menus, adverts, comments and markup."""
    tree = html_text.fit_block_tree(generate_labelled_pages(spark))
    extracted = html_text.extract_text(read_table(spark, data_dir, "pages"), tree)
    return extracted.select(
        "page_id", "url", "text", F.expr("bigint(length(text)) AS n_chars")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each embedding to 16 bytes and report the error per vector and per label."""

    def compress_embeddings() -> DataFrame:
        vectors = read_table(spark, data_dir, "embeddings").select(
            "vec_id", "label", "embedding"
        )
        encoded, codebooks = vector_codes.compress_vectors(vectors)
        codebooks_csv = ",".join(map(str, codebooks.entries.ravel().tolist()))
        digest = hashlib.sha256(codebooks_csv.encode()).hexdigest()
        return encoded.withColumn("codebooks_sha256", F.lit(digest))

    # Wrap the label in a struct to make the join key null-safe.
    encoded = stage_and_clean_up(spark, compress_embeddings).withColumn(
        "group", F.struct("label")
    )
    label_errors = encoded.groupBy("group").agg(
        F.expr("if(count(error) = count(*), try_sum(error), NULL) AS label_error")
    )
    return skew_join(encoded, label_errors, ["group"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        "codebooks_sha256",
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
