"""Logistic mixing of hashed-context bit predictors, based on Mahoney, "Adaptive Weighing of Context
Models for Lossless Data Compression" (2005).

An event packs one byte with its context: the previous five bytes and its position within the word.
Each of the byte's eight bits is predicted in three steps. First, every predictor looks up the 0 and
1 counts for its part of the context. Next, a mixer sums the predictors' log odds using a weight set
selected by a gate. Finally, an adaptive probability map corrects the sum. The mixer and the map are
trained online. A prediction depends only on the event, so duplicate events are computed once.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitwall.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    sliding_8byte_view,
    concat_with_delimiters,
    mix64,
    split_words,
)

EVENT_BITS = 52

_HISTORY_BYTES = 5
_WORD_POSITION_MASK = 0xF << 48
# One context mask per predictor: the last 1, 2, 3, 4 or 5 bytes, then the last 1 or 3 bytes plus
# the position in the word. The order-5 predictor also drives the gate.
_CONTEXT_MASKS = np.array(
    [(256**order - 1) << 8 for order in (1, 2, 3, 4, 5)]
    + [(256**order - 1) << 8 | _WORD_POSITION_MASK for order in (1, 3)],
    np.uint64,
)
_GATING = 4
_EVIDENCE_LEVELS = 10
_KNOTS, _KNOT_RANGE = 25, 12.0
_PRIOR_COUNT = np.float32(0.05)
_START, _END = "\t", "\n"
_CHUNK_BYTES = 1 << 22
_PIECE_BYTES = 1 << 16
_BLOCK_EVENTS = 2048
_STEP_EVENTS = 512
_LEARNING_RATE = 0.06


class Mixer(NamedTuple):
    """Mixer parameters: weights by gate and predictor, and corrections by bit prefix and knot."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        """Create a mixer with uniform weights and zero corrections."""
        weights = np.full(
            (8 * _EVIDENCE_LEVELS, len(_CONTEXT_MASKS)),
            1 / len(_CONTEXT_MASKS),
            np.float32,
        )
        return cls(weights, np.zeros(256 * _KNOTS, np.float32))


def events(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (events, text indices) for up to 65,536 texts.

    Each text is normalised by lowercasing A-Z, joining its words with single spaces and appending
    an end marker.
    """
    data, offsets = _normalise_texts(texts)
    sizes = np.diff(offsets) - _HISTORY_BYTES
    ends, num_emitted = np.cumsum(sizes), 0
    for start in range(_HISTORY_BYTES, len(data), _CHUNK_BYTES):
        stop = min(start + _CHUNK_BYTES, len(data))
        packed_events = np.empty(stop - start, np.uint64)
        num_events = 0
        for bounds in pairwise([*range(start, stop, _PIECE_BYTES), stop]):
            extracted = _extract_events(data, *bounds)
            packed_events[num_events : num_events + len(extracted)] = extracted
            num_events += len(extracted)
        events_per_text = np.diff(np.clip(ends - num_emitted, 0, num_events), prepend=0)
        num_emitted += num_events
        yield packed_events[:num_events], np.repeat(
            np.arange(len(texts), dtype=np.uint16), events_per_text
        )


def update_bit_counts(
    counts: np.ndarray, packed_events: np.ndarray, times: np.ndarray
) -> None:
    """Add events with frequencies `times` to `counts` in place. Each slot has two counters."""
    for block in _iter_block_slices(len(packed_events), _BLOCK_EVENTS):
        slot_idx, _, bits = _compute_slot_indices(
            packed_events[block], len(counts) // 2
        )
        counter_idx = 2 * slot_idx + bits[:, :, None]
        np.add.at(
            counts,
            counter_idx.ravel(),
            times[block].astype(counts.dtype).repeat(counter_idx[0].size),
        )


def compact(counts: np.ndarray) -> np.ndarray:
    """Pack each slot's two counts into 32 bits, scaling both down if either overflows 16 bits."""
    scale = 65535 / np.maximum(counts.max(axis=1, keepdims=True), 65535)
    return np.rint(counts * scale).astype(np.uint16).view(np.uint32).ravel()


def train_mixer(
    table: np.ndarray, packed_events: np.ndarray, times: np.ndarray
) -> Mixer:
    """Train a mixer online with AdaGrad on events that are already counted in `table`.

    Predictions use leave-one-out counts, so each bit is treated as unseen. Frequent events are
    split into several weighted samples so that no single update dominates.
    """
    repeats = np.ceil(times / times.mean()).astype(np.int64)
    sample_idx = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(packed_events)), repeats)
    )
    sample_weights = (times / repeats / times.mean()).astype(np.float32)
    mixer = Mixer.untrained()
    grad_sq_sums = [np.ones(parameters.size) for parameters in mixer]
    for batch in _iter_block_slices(len(sample_idx), _STEP_EVENTS):
        pred = _predict(table, mixer, packed_events[sample_idx[batch]], counted=True)
        errors = (pred.bits - 1 / (1 + np.exp(-pred.log_odds))) * sample_weights[
            sample_idx[batch], None
        ]
        weight_idx = pred.gates[:, :, None] * len(_CONTEXT_MASKS) + np.arange(
            len(_CONTEXT_MASKS)
        )
        knot_idx = np.stack([pred.knots, pred.knots + 1])
        gradients = (
            (weight_idx, errors[:, :, None] * pred.inputs),
            (knot_idx, errors * np.stack([1 - pred.between, pred.between])),
        )
        for parameters, grad_sq_sum, (indices, terms) in zip(
            mixer, grad_sq_sums, gradients
        ):
            gradient = np.bincount(indices.ravel(), terms.ravel(), parameters.size)
            grad_sq_sum += gradient**2
            parameters += (_LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)).reshape(
                parameters.shape
            )
    return mixer


def compute_code_lengths(
    table: np.ndarray, mixer: Mixer, packed_events: np.ndarray
) -> np.ndarray:
    """Return the code length in bits of each event's byte."""
    lengths = np.empty(len(packed_events))
    for block in _iter_block_slices(len(packed_events), _BLOCK_EVENTS):
        pred = _predict(table, mixer, packed_events[block], counted=False)
        error_log_odds = np.where(pred.bits, -pred.log_odds, pred.log_odds)
        lengths[block] = np.log2(1 + np.exp(error_log_odds)).sum(axis=1)
    return lengths


class _Prediction(NamedTuple):
    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    knots: np.ndarray
    between: np.ndarray
    log_odds: np.ndarray


def _iter_block_slices(total: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, total, size))


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    return concat_with_delimiters(
        pc.binary_join(to_list_array(offsets, words), " "),
        _START * _HISTORY_BYTES,
        _END,
    )


def _extract_events(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    lookback = min(start, 15)
    window = data[start - lookback : stop]
    positions = np.arange(len(window), dtype=np.int32)
    positions -= np.maximum.accumulate(np.where(window <= 32, positions, -1))
    packed_events = np.minimum(positions[lookback - 1 : -1], 15).astype(
        np.uint64
    ) << np.uint64(48)
    packed_events |= sliding_8byte_view(window, ">u8")[
        lookback - _HISTORY_BYTES : -_HISTORY_BYTES
    ] >> np.uint64(16)
    return packed_events[window[lookback:] != ord(_START)]


def _compute_slot_indices(
    packed_events: np.ndarray, slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the predictors' slot indices, the bit prefix and the target bit per event and bit."""
    sentinel_bytes = (packed_events & np.uint64(255)).astype(np.intp)[:, None] | 256
    prefixes = sentinel_bytes >> np.arange(8, 0, -1)
    bits = sentinel_bytes >> np.arange(7, -1, -1) & 1
    hashes = mix64(
        (packed_events[:, None] & _CONTEXT_MASKS) + _CONTEXT_MASKS * GOLDEN_RATIO_64
    ) >> np.uint64(33)
    base_slots = hashes.view(np.intp) * (slots - 256) >> 31
    return base_slots[:, None, :] + prefixes[:, :, None], prefixes, bits


def _predict(
    table: np.ndarray, mixer: Mixer, packed_events: np.ndarray, counted: bool
) -> _Prediction:
    slot_idx, prefixes, bits = _compute_slot_indices(packed_events, len(table))
    packed_counts = table.take(slot_idx)
    zeros = (packed_counts & 0xFFFF).astype(np.float32)
    ones = (packed_counts >> 16).astype(np.float32)
    if counted:
        targets = bits[:, :, None].astype(np.float32)
        zeros = np.maximum(zeros + targets - 1, 0)
        ones = np.maximum(ones - targets, 0)
    inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
    evidence = np.frexp(zeros[:, :, _GATING] + ones[:, :, _GATING])[1]
    gates = np.minimum(evidence, _EVIDENCE_LEVELS - 1) * 8 + np.arange(8)
    log_odds = np.einsum("ebp,ebp->eb", mixer.weights.take(gates, axis=0), inputs)
    log_odds = np.clip(log_odds, 0.001 - _KNOT_RANGE, _KNOT_RANGE - 0.001)

    scaled = (log_odds + _KNOT_RANGE) * ((_KNOTS - 1) / (2 * _KNOT_RANGE))
    lower_knot = np.floor(scaled)
    knot_idx = prefixes * _KNOTS + lower_knot.astype(np.intp)
    fraction = scaled - lower_knot
    correction = (1 - fraction) * mixer.corrections[
        knot_idx
    ] + fraction * mixer.corrections[knot_idx + 1]
    return _Prediction(bits, inputs, gates, knot_idx, fraction, log_odds + correction)
