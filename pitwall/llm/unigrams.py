"""A smoothed unigram model with exact counts, used as a baseline for other language models.

Tokens are a text's ASCII-lowercased words plus one end-of-text token. Counts stay in a DataFrame.
The most frequent words are broadcast, which removes the hot keys from the join used for the rest.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    share,
    split_batches,
    split_words,
    make_text_udf,
)
from pitwall.llm.columns import quoted_col
from pitwall.llm.tables import unpack_rows
from pitwall.runtime.scratch import stage, stage_with_metrics

SMOOTHING = 0.1

_SLICE_BYTES = 1 << 22
_FREQUENT_WORD_BYTES = 64


@dataclass(frozen=True)
class UnigramModel:
    """Staged word counts (word, times), with the total texts, words and distinct words."""

    counts: DataFrame
    texts: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return self.words + self.texts


def count_unigrams(documents: DataFrame) -> UnigramModel:
    """Count the tokens in `text`. Nulls are treated as empty, and rows are not deduplicated."""
    counts, metrics = stage_with_metrics(
        documents.select("text")
        .mapInArrow(_count_words, "word string, times bigint")
        .groupBy("word")
        .agg(F.sum("times").alias("times")),
        F.sum("times").alias("words"),
        F.count("*").alias("distinct"),
    )
    return UnigramModel(
        counts, documents.count(), metrics["words"] or 0, metrics["distinct"]
    )


def score_unigrams(
    documents: DataFrame,
    model: UnigramModel,
    max_broadcast_words: int = 1 << 18,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Score each row, replacing `text` with `n_tokens`, `n_known` and `base_score`.

    The score sums log10((c + 0.1) / (N + 0.1 * (V + 1))) over the tokens, where c is a token's
    count, N is the number of training tokens and V is the vocabulary size. Null or empty text has
    only the end-of-text token. At most `max_broadcast_words` words of up to 64 bytes are broadcast;
    this does not affect the results. Duplicate rows are preserved, and existing columns with the
    same names are replaced.

    `also` lists additional columns to compute in the same pass over the texts.
    """
    get_frequent_counts = share(
        documents.sparkSession, _top_words(model.counts, max_broadcast_words)
    )
    score_udf = make_text_udf(
        lambda texts: _score_frequent_words(texts, get_frequent_counts()),
        "words bigint, known bigint, gain double, rare array<string>",
        _SLICE_BYTES,
    )
    passthrough_cols = [
        quoted_col(name) for name in documents.columns if name.lower() != "text"
    ]
    partial_scores = stage(
        documents.select(
            F.struct(*passthrough_cols, *also).alias("row"),
            score_udf("text").alias("found"),
        ).select("row", "found.*", F.monotonically_increasing_id().alias("serial"))
    )
    rare_scores = (
        partial_scores.select("serial", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("serial")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("times") / SMOOTHING)).alias("rare_gain"),
        )
    )
    end_token_known = int(model.texts > 0)
    denominator = model.tokens + SMOOTHING * (
        model.distinct_words + end_token_known + 1
    )
    end_token_gain = math.log10(1 + model.texts / SMOOTHING)
    gain = F.col("gain") + F.coalesce("rare_gain", F.lit(0)) + end_token_gain
    return unpack_rows(
        partial_scores.drop("rare").join(rare_scores, "serial", "left"),
        n_tokens=F.col("words") + 1,
        n_known=F.col("known") + F.coalesce("rare_known", F.lit(0)) + end_token_known,
        base_score=gain + (F.col("words") + 1) * math.log10(SMOOTHING / denominator),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 2 * _SLICE_BYTES):
        words, _ = split_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(words.value_counts().flatten(), names=["word", "times"])


def _top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most `limit` of the most frequent short words, in whole log-frequency buckets."""
    short_words = counts.filter(F.octet_length("word") <= _FREQUENT_WORD_BYTES)
    frequency_bucket = F.floor(4 * F.log2("times"))
    for bucket, size in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (limit := limit - size) < 0:
            return (
                short_words.filter(frequency_bucket > bucket).toArrow().combine_chunks()
            )
    return short_words.toArrow().combine_chunks()


def _score_frequent_words(texts: pa.Array, frequent_counts: pa.Table) -> pa.Array:
    """Per text, sum frequent words' log-probability gain over unseen words, and list the rest."""
    words, offsets = split_words(pc.ascii_lower(texts))
    indices = pc.index_in(words, frequent_counts["word"]).fill_null(-1).to_numpy()
    gains = np.append(np.log10(1 + frequent_counts["times"].to_numpy() / SMOOTHING), 0)[
        indices
    ]
    n_words = np.diff(offsets)
    rare_offsets = sizes_to_offsets(indices < 0)[offsets]
    return pa.StructArray.from_arrays(
        [
            n_words,
            n_words - np.diff(rare_offsets),
            np.bincount(
                np.repeat(np.arange(len(texts)), n_words), gains, len(texts)
            ).astype(float),
            to_list_array(rare_offsets, words.filter(indices < 0)),
        ],
        ["words", "known", "gain", "rare"],
    )
