"""Mine collocations per language.

A phrase's score is the minimum over its two-way splits. Each split is scored by its Dice
coefficient, in millionths: twice the phrase count divided by the sum of the two parts' counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.phrase_counts import MemoryLimits, count_phrases
from pitwall.operators.relational import skew_join
from pitwall.runtime.scratch import stage


def mine_collocations(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    top: int = 2000,
    nested_percent: int = 80,
    sizes: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Rank each language's `top` phrases of 2 to `max_words` words seen at least `min_count` times.

    Returns `lang`, `rank`, `phrase`, its `count`, the `left_count` and `right_count` of its
    lowest-scoring split (the first, if tied), the language's `word_count`, and the `score`. A phrase
    is dropped if a single longer phrase accounts for at least `nested_percent` percent of its
    occurrences. Score ties are broken by descending count, then by phrase in byte order.

    Input is handled as in `count_phrases`: a null language becomes 'und', null and empty texts
    contribute nothing, long texts are not truncated, duplicate rows are all counted, and other
    columns are ignored. Empty input returns no rows.
    """
    counts = stage(count_phrases(documents, max_words, min_count, sizes))
    candidates = counts.withColumn("words", F.split("phrase", " ")).filter(
        "size(words) > 1"
    )
    scored = _find_weakest_splits(
        _drop_nested_phrases(candidates, nested_percent), counts
    )
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS word_count")
    return (
        _rank_top_phrases(scored, top)
        .join(totals, "lang")
        .select(
            "lang",
            "rank",
            "phrase",
            "count",
            "left_count",
            "right_count",
            "word_count",
            "score",
        )
    )


def _drop_nested_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases with at least `percent` percent of their occurrences inside one longer phrase.

    A phrase is never more frequent than its parts, so only one-word extensions need checking.
    """
    subphrases = (
        "array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))"
    )
    extensions = (
        candidates.filter("size(words) > 2")
        .select("lang", "count", F.explode(F.expr(subphrases)).alias("inner"))
        .groupBy("lang", F.array_join("inner", " ").alias("phrase"))
        .agg(F.max("count").cast("decimal(20)").alias("longer"))
    )
    return candidates.join(extensions, ["lang", "phrase"], "left").filter(
        f"longer IS NULL OR 100 * longer < {percent} * CAST(count AS decimal(20))"
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the split with the lowest Dice score for each phrase.

    Both parts are at least as frequent as the phrase, so the joins to `counts` always match.
    """
    splits = candidates.withColumn(
        "cut", F.expr("explode(sequence(1, size(words) - 1))")
    ).selectExpr(
        "lang",
        "phrase",
        "count",
        "cut",
        "substring_index(phrase, ' ', cut) AS left_part",
        "substring_index(phrase, ' ', cut - size(words)) AS right_part",
    )
    for side in ("left", "right"):
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {side}_part", f"count AS {side}_count"
        )
        splits = skew_join(splits, part_counts, ["lang", f"{side}_part"])
    denominator = "CAST(left_count AS decimal(20)) + right_count"
    dice = F.expr(f"2000000 * CAST(count AS decimal(20)) DIV ({denominator}) AS score")
    weakest_split = F.min(F.struct(dice, "cut", "left_count", "right_count"))
    return (
        splits.groupBy("lang", "phrase", "count")
        .agg(weakest_split.alias("weakest"))
        .select("lang", "phrase", "count", "weakest.*")
    )


def _rank_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Rank the `top` phrases per language, using a global sort to handle skew across languages."""
    sorted_df = scored.orderBy("lang", F.desc("score"), F.desc("count"), "phrase")
    position_cols = {
        "task": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    indexed_df = stage(sorted_df.withColumns(position_cols))
    running_total = F.sum("phrases").over(Window.partitionBy("lang").orderBy("task"))
    partition_offsets = (
        indexed_df.groupBy("lang", "task")
        .agg(F.count("*").alias("phrases"), F.min("serial").alias("first"))
        .withColumn("before", running_total - F.col("phrases"))
        .filter(F.col("before") < top)
    )
    return (
        skew_join(indexed_df, partition_offsets, ["lang", "task"])
        .withColumn("rank", F.expr("before + serial - first + 1"))
        .filter(F.col("rank") <= top)
    )
