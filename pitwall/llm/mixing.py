"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are summed per cell, which is one combination of source, language and topic. Each cell's
weight is then raked to one marginal after the other (Deming and Stephan, 1940) until all are met,
and every document is drawn with its cell's probability. Cells stay a table however many sources
there are, and everything is a built-in expression.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import let, text_or_empty, words
from pitwall.llm.tables import unpack_rows
from pitwall.operators.relational import skew_join
from pitwall.runtime.scratch import stage, stage_with_metrics, stage_and_clean_up

_log = logging.getLogger(__name__)

_EPSILON = 1e-13

# Lower-case phrases that mark a text's topic. The first topic with a match is taken.
TOPIC_KEYWORDS = {
    "legal": ("license", "copyright", "rights reserved"),
    "technical": (" = ", "();", "```"),
    "contact": ("@", "http"),
}


@dataclass(frozen=True)
class Marginal:
    """The wanted token shares of the values of one expression.

    A value's share is proportional to `weight * tokens ** exponent`. With exponent 0 the weights
    are the shares themselves; with 1 they scale the natural shares; between the two, large values
    are damped. Values that `weights` does not name, null included, get `other_weight`.
    """

    value: Column
    weights: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 0.0
    other_weight: float = 1.0


def topic(
    text: Column | str = "text", cues: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Tag a text by its cue phrases, for corpora without a topic column. The rest is 'general'."""

    def first_match(lowered: Column) -> Column:
        tags = (
            F.when(reduce(or_, map(lowered.contains, phrases)), name)
            for name, phrases in cues.items()
        )
        return F.coalesce(*tags, F.lit("general"))

    return let(F.lower(text_or_empty(text)), first_match)


def assign_mix(
    documents: DataFrame,
    marginals: Mapping[str, Marginal],
    keep_share: float = 0.6,
    seed: int = 0,
    tolerance: float = 1e-3,
    strict: bool = False,
) -> DataFrame:
    """Add to every row its `cell`, `n_tokens`, `probability` and whether it is `sampled`.

    Tokens are words. In expectation the sample holds `keep_share` of them, spread as the marginals
    ask. Nothing is repeated: a value with too few tokens for its share is kept whole, and the
    others make up the difference. Raking goes on until all marginals are met within `tolerance`, or
    are proven to contradict each other. That is an error if `strict`. Otherwise a warning is logged
    and the last marginal is met most closely. Either way, `target_share` and `achieved_share` show
    per marginal how the row's own value has fared.

    Null is a value like any other. A document without tokens is drawn like the rest of its cell,
    and never if the whole cell has none. The draw is a hash of `doc_id`, `text` and `seed`, so it
    survives retries and is the same for repeated rows. A very long text counts all its tokens. An
    empty table stays empty, and columns named like an added one are replaced.
    """
    drawn = _with_sampling_columns(
        documents, marginals, keep_share, seed, tolerance, strict
    )

    def by_marginal(values: str) -> Column:
        return F.struct(
            *(F.col(values)[at].alias(name) for at, name in enumerate(marginals))
        )

    return unpack_rows(
        drawn,
        cell=by_marginal("cell"),
        n_tokens=F.col("tokens"),
        probability=F.col("probability"),
        sampled=F.col("sampled"),
        target_share=by_marginal("target_shares"),
        achieved_share=by_marginal("achieved_shares"),
    )


def sample_mix(
    documents: DataFrame,
    marginals: Mapping[str, Marginal],
    keep_share: float = 0.6,
    seed: int = 0,
    tolerance: float = 1e-3,
    strict: bool = False,
) -> DataFrame:
    """Keep the rows that `mix` samples, with their columns unchanged."""
    drawn = _with_sampling_columns(
        documents, marginals, keep_share, seed, tolerance, strict
    )
    return unpack_rows(drawn.filter("sampled"))


def _with_sampling_columns(
    documents: DataFrame,
    marginals: Mapping[str, Marginal],
    keep_share: float,
    seed: int,
    tolerance: float,
    strict: bool,
) -> DataFrame:
    if not marginals or not 0 < keep_share <= 1:
        raise ValueError(
            "Mixing needs a marginal, and a keep_share above 0 and at most 1."
        )
    axes = list(marginals.values())
    placed = documents.select(
        F.array(*(axis.value.cast("string") for axis in axes)).alias("cell"),
        F.size(words()).cast("long").alias("tokens"),
        (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2**53
        ).alias("draw"),
        F.struct("*").alias("row"),
    )

    def calibrate() -> DataFrame:
        cells, totals = stage_with_metrics(
            placed.groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .filter("tokens > 0"),
            F.sum("tokens").alias("tokens"),
        )
        budget = keep_share * (totals["tokens"] or 0)
        raked = _rake(
            cells,
            _allocate_quotas(cells, axes, budget),
            len(axes),
            keep_share,
            tolerance,
            strict,
        )
        return _with_marginal_shares(raked, len(axes), budget)

    return (
        placed.join(
            stage_and_clean_up(documents.sparkSession, calibrate), "cell", "left"
        )
        .withColumn("probability", F.coalesce("probability", F.lit(0.0)))
        .withColumn("sampled", F.col("draw") < F.col("probability"))
    )


def _allocate_quotas(
    cells: DataFrame, axes: Sequence[Marginal], budget: float
) -> DataFrame:
    """Divide the budget among the values of each axis, giving none more tokens than it has."""
    shares = F.array(*(_target_weight(axis) for axis in axes))
    values = stage(
        cells.select(F.posexplode("cell").alias("axis", "value"), "tokens")
        .groupBy("axis", "value")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("share", shares[F.col("axis")])
    )
    levels, filled = [0.0] * len(axes), -1
    while True:
        asked = F.col("share") * F.lit(levels)[F.col("axis")]
        is_full = asked >= F.col("tokens")
        left = budget - F.sum(F.when(is_full, F.col("tokens")).otherwise(0))
        level = F.try_divide(left, F.sum(F.when(~is_full, F.col("share"))))
        found = values.groupBy("axis").agg(level, F.count_if(is_full)).collect()
        if filled == (filled := sum(full for _, _, full in found)):
            return values.withColumns(
                {"quota": F.least(asked, "tokens"), "full": is_full}
            )
        for axis, raised, _ in found:
            levels[axis] = max(levels[axis], raised or 0.0)


def _target_weight(axis: Marginal) -> Column:
    named = (
        F.when(F.col("value") == name, float(weight))
        for name, weight in axis.weights.items()
    )
    return F.coalesce(*named, F.lit(float(axis.other_weight))) * F.pow(
        "tokens", axis.exponent
    )


def _rake(
    cells: DataFrame,
    quotas: DataFrame,
    n_axes: int,
    start: float,
    tolerance: float,
    strict: bool,
) -> DataFrame:
    """Scale the cells' weights to each axis in turn. A probability is a weight cut off at 1.

    Take the logarithms of one pass's factors as prices per token of each value. If the quotas are
    then worth more than any choice of tokens, no probabilities can meet them (Farkas' lemma). This
    proof comes in time for all contradicting marginals, and never for ones that converge slowly.
    """
    cells = (
        cells.select("cell", "tokens", F.posexplode("cell").alias("axis", "value"))
        .select("cell", "tokens", F.struct("axis", "value").alias("slice"))
        .join(quotas.selectExpr("(axis, value) AS slice", "quota", "full"), "slice")
        .groupBy("cell", "tokens")
        .agg(
            F.sort_array(F.collect_list(F.struct("slice.axis", "quota")))[
                "quota"
            ].alias("quotas"),
            F.expr("any(full) AND min(quota) > 0").alias("whole"),
        )
        .withColumn("weight", F.lit(float(start)))
    )
    probability = F.when(F.col("whole"), 1.0).otherwise(F.least("weight", F.lit(1.0)))
    price = F.when(F.col("whole"), F.col("price")).otherwise(
        F.greatest("price", F.lit(0.0))
    )
    best_worth = F.when(F.array_min("quotas") > 0, price * F.col("tokens")).otherwise(
        0.0
    )
    fresh = {
        **dict.fromkeys(("miss", "stuck", "price", "worth"), F.lit(0.0)),
        "was": probability,
    }
    cells, impossible = stage(cells), False
    while True:
        cells = cells.withColumns(fresh)
        for axis in range(n_axes):
            cells = _rake_axis(cells, axis, probability)
        cells, found = stage_with_metrics(
            cells,
            *(F.max(name).alias(name) for name in ("miss", "stuck")),
            F.max(F.abs(probability - F.col("was"))).alias("moved"),
            F.try_divide(F.sum(F.col("worth") - best_worth), F.sum("tokens")).alias(
                "excess"
            ),
        )
        if (found["miss"] or 0.0) <= tolerance:
            break
        impossible = (
            impossible or found["excess"] > _EPSILON or found["stuck"] > tolerance
        )
        if impossible and (strict or found["moved"] <= tolerance):
            message = f"The marginals cannot all be met: one is missed by {found['miss']:.2%}."
            if strict:
                raise ValueError(message)
            _log.warning(message)
            break
    return cells.select("cell", "tokens", "quotas", probability.alias("probability"))


def _with_marginal_shares(cells: DataFrame, n_axes: int, budget: float) -> DataFrame:
    """List per axis the shares of the budget that each cell's value should get, and gets."""
    for axis in range(n_axes):
        cells = cells.withColumn("slice", F.slice("cell", axis + 1, 1))
        sums = cells.groupBy("slice").agg(
            F.expr(f"sum(probability * tokens) AS kept_{axis}")
        )
        cells = skew_join(cells, sums, ["slice"])
    kept = F.array(*(f"kept_{axis}" for axis in range(n_axes)))
    return cells.select(
        "cell",
        "probability",
        F.transform("quotas", lambda tokens: tokens / budget).alias("target_shares"),
        F.transform(kept, lambda tokens: tokens / budget).alias("achieved_shares"),
    )


def _rake_axis(cells: DataFrame, axis: int, probability: Column) -> DataFrame:
    """Meet one marginal. Cells that are kept whole cannot grow, so the others grow for them."""
    cells = cells.withColumn("slice", F.slice("cell", axis + 1, 1))
    kept = probability * F.col("tokens")
    sums = cells.groupBy("slice").agg(
        F.sum(kept).alias("kept"),
        F.sum(F.when(probability < 1, kept)).alias("growable"),
        F.count("*").alias("cells"),
    )
    quota = F.col("quotas")[axis]
    lacking = quota - F.col("kept")
    change = F.try_divide(
        lacking, F.when(lacking > 0, F.col("growable")).otherwise(F.col("kept"))
    )
    factor = 1 + F.zeroifnull(change)
    price = F.zeroifnull(F.log(factor))
    miss = F.try_divide(lacking, F.greatest(quota, "kept"))
    return skew_join(cells, sums, ["slice"]).select(
        *("cell", "tokens", "quotas", "whole", "was"),
        (F.col("weight") * factor).alias("weight"),
        F.greatest("miss", F.abs(miss)).alias("miss"),
        F.greatest("stuck", F.when(change.isNull(), miss)).alias("stuck"),
        (F.col("price") + price).alias("price"),
        (F.col("worth") + price * quota / F.col("cells")).alias("worth"),
    )
