"""Small synthetic corpora and shared assertions for the corpus operator tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "a\u00a0b\u2028c\x00d \U0001f600 ÉCOLE İ ▁x",
    "x" * 20_000,
)
# Names that the operators use for their own intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "score",
        "count",
        "words",
        "node",
        "cell",
        "serial",
        "doc_order",
        "features",
    ),
    *("probability", "prediction", "host", "cut", "_place", "odd.name", "odd`name"),
)


def words_of(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=2000):
    """Generate text by sampling `num_words` words from a Zipf distribution."""
    syllables = "ba de ki lo mu na pe ri so tu".split()
    ranks = range(1, vocab_size + 1)
    sampled_ranks = random.Random(seed).choices(
        ranks, [1 / rank for rank in ranks], k=num_words
    )
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(rank)) for rank in sampled_ranks
    )


def make_documents_df(spark, rows, num_partitions=3):
    """Build a documents DataFrame from (doc_id, text) pairs, or from texts with IDs from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
            "text": pa.array([text for _, text in pairs], pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df):
    """Add each of `CONFLICTING_COLUMNS` with the sentinel value 'mine'."""
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(rows, replaced=()):
    """Assert that each conflicting column appears once and only those in `replaced` changed."""
    assert rows
    for row in rows:
        assert len(row.asDict()) == len(row)
        assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
            replaced
        )


def assert_no_python_udfs(df):
    """Assert that the DataFrame's physical plan contains no Python UDFs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InArrow|InPandas", plan)
