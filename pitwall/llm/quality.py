"""Quality filtering: count-based heuristics, then a likelihood ratio against trusted documents.

The ratio is the importance weight of Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023), normalised by length and compared with a fixed threshold instead of resampled.
Scoring uses only built-in expressions and requires no shuffle.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    words,
)
from pitwall.llm.tables import matching

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL_PATTERN = "[#*$%&|<>]"
_PUNCTUATION_PATTERN = r"\p{Punct}+"


@dataclass(frozen=True)
class NgramRatios:
    """Log-likelihood ratios, ln(P(trusted) / P(raw)), per hash bucket of unigrams and bigrams."""

    log_ratios: tuple[float, ...]

    def score(self, text: Column | str = "text") -> Column:
        """Return the mean log ratio of a text's n-grams, or 0 if it has none."""
        lookup = F.split(F.lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )

        def score_token(token: Column, next_token: Column) -> Column:
            unigram, bigram = _ngram_buckets(token, next_token, len(self.log_ratios))
            return lookup[unigram] + lookup[bigram]

        def compute_mean(tokens: Column) -> Column:
            scores = F.zip_with(tokens, F.slice(tokens, 2, F.size(tokens)), score_token)
            total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x)
            return total / F.greatest(2 * F.size(tokens), F.lit(1))

        return let(_tokenize(text), compute_mean)


def select_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Select the documents that have at least one row in `labels` with quality 1."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    trusted_ids = labels.filter("quality = 1").select(doc_id)
    return matching(
        documents.select(doc_id, "text"), trusted_ids, ["doc_id"], "left_semi"
    )


def fit_ratios(
    raw: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 14,
    raw_share: float = 0.01,
    prior_ngrams: float = 50_000,
) -> NgramRatios:
    """Fit a multinomial over hashed n-grams to each corpus and return their log ratios.

    The trusted distribution is smoothed towards the raw one. `raw_share` caps the penalty for a
    single n-gram, and `prior_ngrams` keeps a small trusted set from rejecting all unseen text.
    Without trusted text, every log ratio is 0. One row per bucket is collected to the driver.
    """
    texts = raw.select("text", F.lit(False).alias("trusted")).unionByName(
        trusted.select("text", F.lit(True).alias("trusted"))
    )
    bucket_cols = _ngram_buckets(
        F.col("token"), F.get("tokens", F.col("at") + 1), buckets
    )
    counts = (
        texts.select("trusted", F.explode(F.array(_tokenize("text"))).alias("tokens"))
        .select("*", F.posexplode("tokens").alias("at", "token"))
        .select("trusted", F.explode(F.array(*bucket_cols)).alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.count_if(~F.col("trusted")).alias("raw"),
            F.count_if("trusted").alias("trusted"),
        )
        .collect()
    )
    total_raw, total_trusted = (
        sum(row[corpus] for row in counts) for corpus in ("raw", "trusted")
    )

    def log_ratio(raw_count: int, trusted_count: int) -> float:
        p_raw = (raw_count + 1) / (total_raw + buckets)
        p_trusted = (trusted_count + prior_ngrams * p_raw) / (
            total_trusted + prior_ngrams
        )
        return round(math.log(raw_share + (1 - raw_share) * p_trusted / p_raw), 4)

    bucket_counts = {row.bucket: (row.raw, row.trusted) for row in counts}
    return NgramRatios(
        tuple(log_ratio(*bucket_counts.get(i, (0, 0))) for i in range(buckets))
    )


def score_quality(
    documents: DataFrame, ratios: NgramRatios, threshold: float = -0.25
) -> DataFrame:
    """Add quality metrics and a boolean `kept` column to every row.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line), `n_repeat_words` (words inside repeated five-word windows) and
    `log_ratio`. `base_failed` flags texts with fewer than 10 words or over 20% repeated words.
    Other texts are kept if their log ratio is at least `threshold`, in nats per n-gram.

    Null and empty texts get zero counts and are not kept. Long texts are not truncated. Rows are
    scored independently, so duplicate rows get the same result and empty input gives empty output.
    Existing columns with the same name as an added column are replaced.
    """
    return with_struct_fields(documents, _build_quality_struct(ratios, threshold))


def drop_low_quality(
    documents: DataFrame, ratios: NgramRatios, threshold: float = -0.25
) -> DataFrame:
    """Filter to the rows that `score_quality` marks as `kept`, leaving the schema unchanged."""
    return documents.filter(_build_quality_struct(ratios, threshold)["kept"])


def _build_quality_struct(ratios: NgramRatios, threshold: float) -> Column:
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    count_fns = {
        "n_words": F.size,
        "word_chars": lambda found: F.length(F.concat_ws("", found)),
        "n_symbols": lambda _: F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": lambda _: let(
            lines, lambda arr: F.size(arr) - _count_distinct(arr)
        ),
        "n_repeat_words": _count_repeated_words,
    }

    def compute_metrics(found: Column) -> Column:
        fields = (
            count_fn(found).cast("long").alias(name)
            for name, count_fn in count_fns.items()
        )
        return F.struct(*fields, ratios.score(text).alias("log_ratio"))

    def apply_thresholds(metrics: Column) -> Column:
        base_failed = (metrics["n_words"] < MIN_WORDS) | (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
        )
        return F.struct(
            *(metrics[name].alias(name) for name in count_fns),
            base_failed.alias("base_failed"),
            (~base_failed & (metrics["log_ratio"] >= threshold)).alias("kept"),
            metrics["log_ratio"].alias("log_ratio"),
        )

    return let(let(words(text), compute_metrics), apply_thresholds)


def _tokenize(text: Column | str) -> Column:
    """Split a text into words and runs of punctuation."""
    return words(F.regexp_replace(text, _PUNCTUATION_PATTERN, " $0 "))


def _ngram_buckets(token: Column, next_token: Column, buckets: int) -> list[Column]:
    """Return the unigram and bigram hash buckets. `next_token` is null at the end of a text."""
    hashes = F.hash(token), F.hash(token, F.lit(0), next_token)
    return [F.pmod(value, F.lit(buckets)) for value in hashes]


def _count_distinct(values: Column) -> Column:
    return F.size(F.array_distinct(values))


def _count_repeated_words(found: Column) -> Column:
    """Count the words covered by repeated windows, skipping the sort if there are none."""
    starts = F.slice(
        found, 1, F.greatest(F.size(found) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    window_hashes = F.transform(
        starts,
        lambda word, i: F.xxhash64(
            word, *(found[i + step] for step in range(1, REPEAT_WINDOW))
        ),
    )
    return let(
        window_hashes,
        lambda hashes: F.when(_count_distinct(hashes) == F.size(hashes), 0).otherwise(
            let(_find_duplicate_positions(hashes), _count_covered_words)
        ),
    )


def _find_duplicate_positions(hashes: Column) -> Column:
    """Return the sorted positions of the values that occur more than once."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (entry["hash"] == F.get(sorted_entries, i - 1)["hash"])
            | (entry["hash"] == F.get(sorted_entries, i + 1)["hash"]),
        )

    entries = F.transform(
        hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("at"))
    )
    return F.sort_array(let(F.sort_array(entries), keep_duplicates)["at"])


def _count_covered_words(starts: Column) -> Column:
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
