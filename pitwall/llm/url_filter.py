"""URL filtering with static rules and a tree of path templates learned from labelled pages.

Each host has its own tree. Paths are first normalized to *shapes* by masking variable segments, so
`/post/123.html` becomes `/post/{n}.html`. Then, level by level, branches that are rare or whose
bad-page rate matches their siblings' overall rate are merged into a wildcard branch `{*}`. The
remaining branches with similar rates are merged into a branch such as `{ads,...}`. Subtrees of
merged branches are pooled. A template is blocked when its smoothed bad-page rate (purity) is high.

The tree is stored as a DataFrame. It is built and traversed on distinct shapes, so the cost per
host depends on its number of shapes rather than its number of pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.columns import ascii_lower, let, text_or_empty
from pitwall.llm.tables import unpack_rows
from pitwall.operators.relational import skew_join, union_all
from pitwall.runtime.scratch import stage, stage_with_metrics

WILDCARD = "{*}"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Each level adds two joins, so deep traversals are staged to keep the query plan small.
_LEVELS_PER_PLAN = 4
# Number of bad-page rate bins used to compare siblings, regardless of the sibling count.
_NUM_BINS = 20
# Keywords that indicate gambling, drug, adult and advertising spam.
_SPAM_WORDS = (
    "adult",
    "ads",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
)


class Rule(NamedTuple):
    """Allow or block paths that start with `path` on a host and its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """Staged nodes (host, depth, template, pages, labelled, bad, purity) and the tree depth.

    A node has one row per incoming `route`: its parent's template plus one segment or `{*}`.
    """

    nodes: DataFrame
    depth: int


def host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; '' if absent."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def path(url: Column | str) -> Column:
    """Extract the path, up to `?` or `#`. Return '' if the URL is null or has no `://`."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def is_low_quality(
    html: Column | str, spam_words: Sequence[str] = _SPAM_WORDS
) -> Column:
    """Weakly label pages whose visible text has a spam word or over 5% symbols. Nulls propagate."""
    markup_pattern = r"(?s)<(?:script\b.*?</script>|style\b.*?</style>|[^<>]*>)"
    return let(
        F.lower(F.regexp_replace(html, markup_pattern, " ")),
        lambda text: text.rlike(rf"\b(?:{'|'.join(spam_words)})\b")
        | (20 * F.regexp_count(text, F.lit("[#*$%|!]")).cast("long") > F.length(text)),
    )


def fit_templates(
    urls: DataFrame,
    is_bad: Column,
    min_pages: int = 5,
    min_z: float = 3.0,
    prior_weight: float = 4.0,
) -> TemplateTree:
    """Fit per-host template trees on all rows of `urls`. Rows with a null `is_bad` are unlabelled.

    A branch avoids the wildcard if it has at least `min_pages` pages and its bad-page rate differs
    from its siblings' by at least `min_z` standard errors. Such branches are merged unless they
    differ from each other by the same threshold. Purity is smoothed with `prior_weight`
    pseudo-counts towards the rate of the parent's other pages, or the corpus rate for a host.

    Depth is unbounded. A node is a leaf if its parent has too few pages, a single label or a single
    shape, since no deeper branch could qualify. Rows are not deduplicated, and empty input gives an
    empty tree.
    """
    label = is_bad.cast("boolean").cast("int")
    shapes, corpus_metrics = stage_with_metrics(
        urls.select(
            host("url").alias("host"),
            _normalize_path(path("url")).alias("shape"),
            label.alias("y"),
        )
        .groupBy("host", "shape")
        .agg(
            F.count("*").alias("pages"),
            F.count("y").alias("labelled"),
            F.coalesce(F.sum("y"), F.lit(0)).alias("bad"),
        ),
        F.try_divide(F.sum("bad"), F.sum("labelled")).alias("bad_share"),
        F.max(F.size("shape")).alias("depth"),
    )
    shapes = shapes.withColumn("template", F.lit(""))
    corpus_bad_rate = F.lit(corpus_metrics["bad_share"] or 0.0)
    roots = _sum_page_counts(shapes, "host", "template").withColumn(
        "prior", corpus_bad_rate
    )
    levels = [roots.withColumn("depth", F.lit(0))]
    routes = [roots.selectExpr("host", "template", "template AS route")]
    for level in range(corpus_metrics["depth"] or 0):
        shapes = stage(_assign_branches(shapes, level, min_pages, min_z))
        nodes = _children(shapes, levels[-1], prior_weight)
        levels.append(stage(nodes.withColumn("depth", F.lit(level + 1))))
        routes.append(shapes.select("host", "template", "route"))
        splittable, level_metrics = stage_with_metrics(
            _splittable_parents(shapes, min_pages), F.expr("count(*) parents")
        )
        if not level_metrics["parents"]:
            break
        shapes = shapes.join(splittable, ["host", "parent"], "left_semi")
    purity = _smoothed_bad_rate(
        F.col("bad"), F.col("labelled"), F.col("prior"), prior_weight
    )
    nodes = union_all(levels).withColumn("purity", purity).drop("prior")
    nodes = stage(skew_join(union_all(routes).distinct(), nodes, ["host", "template"]))
    return TemplateTree(nodes, len(levels) - 1)


def classify_urls(
    urls: DataFrame,
    tree: TemplateTree,
    rules: Sequence[Rule] = (),
    max_purity: float = 0.7,
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches,
    the URL gets its deepest matching template and is blocked if that template has labelled pages
    and a purity above `max_purity`. URLs on unknown hosts have no template and are allowed. Null
    and malformed URLs share the empty host. Long URLs are not truncated. Duplicate rows are
    preserved, empty input gives empty output, and existing columns with the same names are replaced.
    """
    parsed_urls = urls.select(
        host("url").alias("host"), path("url").alias("path"), F.struct("*").alias("row")
    ).withColumn("shape", _normalize_path(F.col("path")))
    matches = _match_templates(parsed_urls.select("host", "shape").distinct(), tree)
    template_verdict = F.when(
        (F.col("labelled") > 0) & (F.col("purity") > max_purity), "block"
    )
    return unpack_rows(
        skew_join(parsed_urls, matches, ["host", "shape"], "left").withColumn(
            "rule", _best_rule(rules)
        ),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", template_verdict, F.lit("allow")),
        template=F.col("template"),
        purity=F.col("purity"),
    )


def _normalize_path(url_path: Column) -> Column:
    """Split a path into segments with ids and numbers masked."""
    id_pattern = r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])[0-9a-f-]{16,}+(?![0-9a-z])"
    masked = F.regexp_replace(
        F.regexp_replace(url_path, id_pattern, "{id}"), "[0-9]+", "{n}"
    )
    return F.array_remove(F.split(masked, "/"), "")


def _sum_page_counts(shapes: DataFrame, *group_cols: str) -> DataFrame:
    return shapes.groupBy(*group_cols).agg(
        *(F.sum(x).alias(x) for x in ("pages", "labelled", "bad"))
    )


def _smoothed_bad_rate(
    n_bad: Column, n_labelled: Column, prior: Column, prior_weight: float
) -> Column:
    return (n_bad + prior_weight * prior) / (n_labelled + prior_weight)


def _assign_branches(
    shapes: DataFrame, level: int, min_pages: int, min_z: float
) -> DataFrame:
    """Assign each shape that has a segment at `level` to a named branch or the wildcard."""
    active_shapes = shapes.filter(F.size("shape") > level).withColumn(
        "segment", F.col("shape")[level]
    )
    parent_stats = _sum_page_counts(active_shapes, "host", "template").selectExpr(
        "host",
        "template",
        "labelled AS all_labelled",
        "try_divide(bad, labelled) AS share",
    )
    residual = F.expr("bad - labelled * share")
    variance = F.expr(
        "labelled * share * (1 - share) * (1 - try_divide(labelled, all_labelled))"
    )
    branches = _sum_page_counts(active_shapes, "host", "template", "segment").filter(
        F.col("pages") >= min_pages
    )
    significant_branches = (
        skew_join(branches, parent_stats, ["host", "template"])
        .filter((variance > 0) & (residual * residual >= min_z**2 * variance))
        .withColumn("is_worse", residual > 0)
    )
    branch_names = _merge_similar_siblings(significant_branches, min_z)
    return skew_join(
        active_shapes, branch_names, ["host", "template", "segment"], "left"
    ).select(
        "host",
        "shape",
        "pages",
        "labelled",
        "bad",
        F.col("template").alias("parent"),
        F.concat_ws("/", "template", F.coalesce("name", F.lit(WILDCARD))).alias(
            "template"
        ),
        F.concat_ws("/", "template", F.nvl2("name", "segment", F.lit(WILDCARD))).alias(
            "route"
        ),
    )


def _merge_similar_siblings(branches: DataFrame, min_z: float) -> DataFrame:
    """Assign one `name` to siblings with similar bad-page rates on the same side of their mean.

    Each bin is z-tested against the next lower one, so window partitions hold only a few rows.
    """
    partition_cols = ["host", "template", "is_worse"]
    binned = branches.withColumn(
        "grade", F.expr(f"{_NUM_BINS} * bad DIV greatest(labelled, 1)")
    )
    bin_window = Window.partitionBy(*partition_cols).orderBy("grade")
    group_window = Window.partitionBy(*partition_cols, "group")
    n_bad = F.col("bad")
    n_labelled = F.col("labelled")
    prev_bad = F.lag(n_bad).over(bin_window)
    prev_labelled = F.lag(n_labelled).over(bin_window)
    pooled_rate = (n_bad + prev_bad) / (n_labelled + prev_labelled)
    variance = pooled_rate * (1 - pooled_rate) * (1 / n_labelled + 1 / prev_labelled)
    is_significant = (
        n_bad / n_labelled - prev_bad / prev_labelled
    ) ** 2 >= min_z**2 * variance
    first_segment = F.min("first").over(group_window)
    is_singleton = F.sum("branches").over(group_window) == 1
    branch_names = (
        binned.groupBy(*partition_cols, "grade")
        .agg(
            *(F.sum(name).alias(name) for name in ("bad", "labelled")),
            F.min("segment").alias("first"),
            F.count("*").alias("branches"),
        )
        .withColumn("differs", is_significant)
        .withColumn("group", F.count_if("differs").over(bin_window))
        .withColumn(
            "name",
            F.when(is_singleton, first_segment).otherwise(
                F.format_string("{%s,...}", first_segment)
            ),
        )
    )
    return skew_join(binned, branch_names, [*partition_cols, "grade"]).select(
        "host", "template", "segment", "name"
    )


def _splittable_parents(shapes: DataFrame, min_pages: int) -> DataFrame:
    """Return parents whose children span `min_pages` or more pages, 2+ shapes and both labels."""
    has_both_labels = F.sum("bad").between(1, F.sum("labelled") - 1)
    is_splittable = has_both_labels & (F.sum("pages") >= min_pages) & (F.count("*") > 1)
    return (
        shapes.groupBy("host", "parent")
        .agg(is_splittable.alias("divisible"))
        .filter("divisible")
    )


def _children(shapes: DataFrame, parents: DataFrame, prior_weight: float) -> DataFrame:
    """Aggregate one level's nodes. Priors exclude a node's own pages to avoid double counting."""
    parent_stats = parents.selectExpr(
        "host", "template AS parent", "(labelled, bad, prior) AS above"
    )
    other_counts = (
        F.col(f"above.{name}") - F.col(name) for name in ("bad", "labelled")
    )
    return (
        skew_join(
            _sum_page_counts(shapes, "host", "parent", "template"),
            parent_stats,
            ["host", "parent"],
        )
        .withColumn(
            "prior",
            _smoothed_bad_rate(*other_counts, F.col("above.prior"), prior_weight),
        )
        .drop("parent", "above")
    )


def _match_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Find each shape's deepest template for its host, preferring named branches to wildcards."""

    def join_nodes(df: DataFrame, depth: int, route: Column, alias: str) -> DataFrame:
        nodes = tree.nodes.filter(F.col("depth") == depth).selectExpr(
            "host", "route AS wanted", f"(depth, template, labelled, purity) AS {alias}"
        )
        return df.withColumn("wanted", route).join(nodes, ["host", "wanted"], "left")

    matches = join_nodes(shapes, 0, F.lit(""), "node")
    for level in range(tree.depth):
        if level and level % _LEVELS_PER_PLAN == 0:
            matches = stage(matches)
        can_descend = (F.col("node.depth") == level) & (F.size("shape") > level)
        for alias, segment in (
            ("named", F.get("shape", level)),
            ("wild", F.lit(WILDCARD)),
        ):
            child_route = F.when(
                can_descend, F.concat_ws("/", "node.template", segment)
            )
            matches = join_nodes(matches, level + 1, child_route, alias)
        matches = matches.select(
            "host", "shape", F.coalesce("named", "wild", "node").alias("node")
        )
    return matches.select(
        "host", "shape", "node.template", "node.labelled", "node.purity"
    )


def _best_rule(rules: Sequence[Rule]) -> Column:
    rule_matches = (
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
