"""Encode texts to SentencePiece token ids and decode them back.

Texts are segmented with a streaming Viterbi search. For a unigram model, the best path is the most
probable one. A BPE model has no probabilities, so the search only allows adjacent pieces that BPE
would not merge, and the single remaining path matches the model's own ids. Encoding and decoding
are row-wise and require no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pitwall.llm import viterbi
from pitwall.llm.batches import (
    to_binary_array,
    concat_with_delimiters,
    sizes_to_offsets,
    concat_ranges,
    share,
    make_text_udf,
)
from pitwall.llm.columns import with_struct_fields
from pitwall.llm.piece_pairs import PiecePairChecker

_SPACE_MARK = "▁"
_COSTS_PER_NAT = 1 << 16
_FALLBACK_NATS = 10.0
_ENCODE_SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary: its trie, each id's bytes, and the byte pairs inside pieces."""

    trie: viterbi.PieceTrie
    spellings: pa.Array
    joinable: np.ndarray
    prefix: str
    pairs: PiecePairChecker | None

    @classmethod
    def load(cls, model_path: str) -> "Vocabulary":
        """Load a lossless model. It must have byte fallback and must not normalise its input."""
        model = SentencePieceProcessor(model_file=str(model_path))
        ids = range(model.get_piece_size())
        fallback_ids = list(filter(model.is_byte, ids))
        probe = "a  ﬁ\n "
        prefix, probe_match, _ = (
            model.normalize(probe).replace(_SPACE_MARK, " ").partition(probe)
        )
        if len(fallback_ids) != 256 or not probe_match:
            raise ValueError(f"{model_path} normalises text or lacks byte fallback.")

        piece_bytes = [_piece_to_bytes(model, piece_id) for piece_id in ids]
        costs, pair_checker = _compute_piece_costs(
            model, [i for i in ids if piece_bytes[i] and not model.is_byte(i)]
        )
        costs = (
            dict.fromkeys(fallback_ids, max(costs.values()) + _FALLBACK_NATS) | costs
        )
        pieces = {
            piece_bytes[i]: (i, round(cost * _COSTS_PER_NAT))
            for i, cost in costs.items()
        }
        joinable = np.zeros(1 << 16, bool)
        joinable[[a << 8 | b for piece in pieces for a, b in zip(piece, piece[1:])]] = (
            True
        )
        return cls(
            viterbi.build_trie(pieces),
            pa.array(piece_bytes),
            joinable,
            prefix,
            pair_checker,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token ids.

        Texts are split at boundaries that no piece can span, and each distinct chunk is encoded
        only once.
        """
        data, offsets = concat_with_delimiters(texts, before=self.prefix)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(boundaries, data).dictionary_encode()

        _, dict_offsets, dict_data = chunks.dictionary.buffers()
        dict_offsets = np.frombuffer(
            dict_offsets, np.int32, len(chunks.dictionary) + 1
        ).astype(np.intp)
        dict_data = np.frombuffer(dict_data, np.uint8)
        ids_by_end = viterbi.viterbi_segment(
            self.trie, dict_data, dict_offsets, self.pairs
        )
        is_end = ids_by_end != viterbi.NO_PIECE
        token_offsets = sizes_to_offsets(is_end)[dict_offsets]
        chunk_ids = chunks.indices.to_numpy()

        sizes = np.diff(token_offsets)[chunk_ids]
        text_starts = np.searchsorted(boundaries, offsets)
        if self.prefix:
            sizes[text_starts[:-1][np.diff(offsets) == 1]] = 0
        return pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(sizes)[text_starts], pa.int32()),
            ids_by_end[is_end][concat_ranges(token_offsets[chunk_ids], sizes)],
            mask=texts.is_null(),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
        )
        pieces = self.spellings.take(pc.if_else(in_vocab, flat_ids, None))
        _, offsets, data = pieces.buffers()
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        text_bytes = to_binary_array(
            np.frombuffer(offsets, np.int32)[sizes_to_offsets(counts)], data
        ).to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self.prefix)
            for text in text_bytes
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, into: str = "ids"
) -> DataFrame:
    """Add or replace the column `into` with the token ids of `text`, without BOS or EOS tokens.

    Null text yields null and empty text yields an empty array. Out-of-vocabulary characters and a
    literal U+2581 use byte fallback, so `decode` restores every text exactly.
    """
    get_vocabulary = share(documents.sparkSession, vocabulary)
    encode_udf = make_text_udf(
        lambda texts: get_vocabulary().encode(texts), "array<int>", _ENCODE_SLICE_BYTES
    )
    return documents.withColumn(into, encode_udf("text"))


def encode_with_round_trip_check(
    documents: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Add or replace `ids` (as in `encode`), `n_ids`, and a `round_trip` success flag."""
    get_vocabulary = share(documents.sparkSession, vocabulary)

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = get_vocabulary().encode(texts)
        round_trip_ok = pc.equal(get_vocabulary().decode(ids), texts).fill_null(True)
        columns = [ids, pc.list_value_length(ids).cast(pa.int64()), round_trip_ok]
        return pa.StructArray.from_arrays(columns, ["ids", "n_ids", "round_trip"])

    schema = "ids array<int>, n_ids bigint, round_trip boolean"
    return with_struct_fields(
        documents, make_text_udf(encode_and_verify, schema, _ENCODE_SLICE_BYTES)("text")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary, into: str = "text") -> DataFrame:
    """Add or replace the column `into` with the text decoded from `ids`.

    A null array yields null. Null, control and unknown ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    get_vocabulary = share(encoded.sparkSession, vocabulary)
    decode_udf = make_text_udf(lambda ids: get_vocabulary().decode(ids), "string")
    return encoded.withColumn(into, decode_udf("ids"))


def _piece_to_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    if (
        model.is_control(piece_id)
        or model.is_unknown(piece_id)
        or model.is_unused(piece_id)
    ):
        return b""
    return piece.replace(_SPACE_MARK, " ").encode()


def _compute_piece_costs(
    model: SentencePieceProcessor, ids: list[int]
) -> tuple[dict[int, float], PiecePairChecker | None]:
    """Return each usable piece's cost in nats, plus a pair checker for BPE models.

    If all scores are integers, they are treated as BPE merge ranks.
    """
    scores = [model.get_score(piece_id) for piece_id in ids]
    if not all(score.is_integer() for score in scores):
        return {piece_id: -score for piece_id, score in zip(ids, scores)}, None
    pair_checker = PiecePairChecker(
        {piece_id: model.id_to_piece(piece_id) for piece_id in ids}, scores
    )
    return dict.fromkeys(filter(pair_checker.stay_apart, ids), 0.0), pair_checker
