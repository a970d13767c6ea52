"""Score texts in bits per byte with a context-mixing model trained on the corpus.

Training first aggregates event counts from all training texts into a table that grows with the
corpus. Each partition of that table then builds the predictors' hashed counters, which are merged
by summing. Finally, an online learner is trained on each random shard and the parameters are
averaged (McDonald et al., "Distributed Training Strategies for the Structured Perceptron", 2010).
The trained model has a fixed size, so it is broadcast and scoring needs no shuffle.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import bit_mixer
from pitwall.llm.batches import find_run_starts, share, split_batches, make_text_udf
from pitwall.llm.bit_mixer import Mixer
from pitwall.llm.columns import with_struct_fields
from pitwall.runtime.scratch import scratch_scope, stage_with_metrics

_SLICE_BYTES = 7 << 19
_SORTED_EVENTS = 1 << 17
_PAGE_SLOTS = 1 << 18
_TEXT_INDEX_BITS = np.uint64(64 - bit_mixer.EVENT_BITS)
_MAX_TEXTS_PER_SORT = 1 << int(_TEXT_INDEX_BITS)


@dataclass(frozen=True)
class ContextModel:
    """The count table shared by all predictors, and the trained mixer."""

    table: np.ndarray
    mixer: Mixer


def fit_context_model(
    train_df: DataFrame, table_bits: int = 23, shard_events: int = 1 << 18
) -> ContextModel:
    """Fit a model on the `text` column, treating nulls as empty and counting every duplicate.

    The table has 2^`table_bits` four-byte slots, with a minimum of 2^18. Each online learner trains
    on about `shard_events` distinct events. Empty input gives a model that scores 8 bits per byte.
    """
    spark = train_df.sparkSession
    num_slots = max(1 << table_bits, _PAGE_SLOTS)
    with scratch_scope(spark):
        event_counts, metrics = stage_with_metrics(
            train_df.select("text")
            .mapInArrow(_count_events, "event bigint, times bigint")
            .groupBy("event")
            .agg(F.sum("times").alias("times")),
            F.count("*").alias("events"),
        )
        if not metrics["events"]:
            return ContextModel(np.zeros(num_slots, np.uint32), Mixer.untrained())
        num_shards = math.ceil(metrics["events"] / shard_events)
        table = _build_count_table(event_counts, num_shards, num_slots)
        shards = event_counts.withColumn(
            "shard", F.pmod(F.xxhash64("event"), num_shards)
        ).groupBy("shard")
        return ContextModel(table, _train_mixer(shards, share(spark, table)))


def score_texts(documents: DataFrame, model: ContextModel) -> DataFrame:
    """Add the columns `score` (log10 probability of the text), `n_bytes` and `bits_per_byte`.

    Each text is normalised by lowercasing A-Z, joining its words with single spaces and appending
    an end marker. Null and empty texts consist of the marker only. Scoring does not update the
    model, so rows are scored independently. Existing columns with the same names are replaced.
    """
    return with_struct_fields(documents, text_scores(documents.sparkSession, model))


def text_scores(
    spark: SparkSession, model: ContextModel, text: Column | str = "text"
) -> Column:
    """Return the three `score_texts` columns as a single struct."""
    get_model = share(spark, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        starts = range(0, max(len(texts), 1), _MAX_TEXTS_PER_SORT)
        bits, n_bytes = np.hstack(
            [
                _compute_bits_and_bytes(
                    texts[start : start + _MAX_TEXTS_PER_SORT], get_model()
                )
                for start in starts
            ]
        )
        return pa.StructArray.from_arrays(
            [-bits * math.log10(2), n_bytes.astype(np.int64), bits / n_bytes],
            ["score", "n_bytes", "bits_per_byte"],
        )

    score_udf = make_text_udf(
        score_batch, "score double, n_bytes bigint, bits_per_byte double", _SLICE_BYTES
    )
    return score_udf(text)


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _SLICE_BYTES):
        for events, _ in bit_mixer.events(batch["text"]):
            events.sort()
            run_starts = find_run_starts(events)
            counts = np.diff(run_starts, append=len(events))
            yield pa.record_batch(
                {"event": events[run_starts].view(np.int64), "times": counts}
            )


def _to_event_arrays(batch: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["event"].to_numpy().view(np.uint64), batch["times"].to_numpy()


def _build_count_table(
    event_counts: DataFrame, num_partitions: int, num_slots: int
) -> np.ndarray:
    """Compute bit counts per partition, then merge the partial counts by page.

    Events are partitioned by their last three context bytes, so most slots occur in one partition.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * num_slots, np.float32)
        for batch in batches:
            bit_mixer.update_bit_counts(counts, *_to_event_arrays(batch))
        for page_idx, page in enumerate(counts.reshape(-1, 2 * _PAGE_SLOTS)):
            counter_idx = np.flatnonzero(page > 0).astype(np.int32)
            packed = {
                "cells": [counter_idx.tobytes()],
                "counts": [page[counter_idx].tobytes()],
            }
            yield pa.record_batch({"page": [page_idx], **packed})

    def merge_page_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * _PAGE_SLOTS)
        for batch in batches:
            for counter_idx, counts in zip(batch["cells"], batch["counts"]):
                counter_idx = np.frombuffer(counter_idx.as_buffer(), np.int32)
                totals[counter_idx] += np.frombuffer(counts.as_buffer(), np.float32)
        packed = bit_mixer.compact(totals.reshape(-1, 2))
        yield pa.record_batch({"page": batch["page"][:1], "slots": [packed.tobytes()]})

    pages = (
        event_counts.repartition(num_partitions, F.col("event").bitwiseAND(0xFFFFFF00))
        .mapInArrow(count_partition, "page bigint, cells binary, counts binary")
        .groupBy("page")
        .applyInArrow(merge_page_counts, "page bigint, slots binary")
        .collect()
    )
    return np.frombuffer(b"".join(page.slots for page in sorted(pages)), np.uint32)


def _train_mixer(shards: GroupedData, get_table: Callable[[], np.ndarray]) -> Mixer:
    def train_shard(shard: pa.Table) -> pa.Table:
        mixer = bit_mixer.train_mixer(
            get_table(), *_to_event_arrays(shard.sort_by("event"))
        )
        values = np.concatenate([parameters.ravel() for parameters in mixer])
        return pa.table({"parameter": np.arange(len(values)), "value": values})

    shard_parameters = shards.applyInArrow(train_shard, "parameter bigint, value float")
    means = sorted(shard_parameters.groupBy("parameter").avg("value").collect())
    values = np.array([mean for _, mean in means], np.float32)
    shape = Mixer.untrained().weights.shape
    return Mixer(values[: math.prod(shape)].reshape(shape), values[math.prod(shape) :])


def _compute_bits_and_bytes(texts: pa.Array, model: ContextModel) -> np.ndarray:
    """Return each text's code length in bits and its byte count, sorting to deduplicate events."""
    totals = np.zeros((2, len(texts)))
    for sort_keys, text_idx in bit_mixer.events(texts):
        sort_keys <<= _TEXT_INDEX_BITS
        sort_keys |= text_idx
        sort_keys.sort()
        for start in range(0, len(sort_keys), _SORTED_EVENTS):
            block = sort_keys[start : start + _SORTED_EVENTS]
            events, text_idx = (
                block >> _TEXT_INDEX_BITS,
                block.view(np.int64) & _MAX_TEXTS_PER_SORT - 1,
            )
            run_starts = find_run_starts(events)
            code_lengths = bit_mixer.compute_code_lengths(
                model.table, model.mixer, events[run_starts]
            )
            bits_per_event = np.repeat(
                code_lengths, np.diff(run_starts, append=len(events))
            )
            totals += [
                np.bincount(text_idx, weights, len(texts))
                for weights in (bits_per_event, None)
            ]
    return totals
