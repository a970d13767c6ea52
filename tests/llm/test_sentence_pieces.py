"""Tests for streaming Viterbi search and for encoding and decoding with a pretrained vocabulary."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pitwall.llm import viterbi
from pitwall.llm.queries import piece_model_path
from pitwall.llm.sentence_pieces import (
    Vocabulary,
    decode,
    encode,
    encode_with_round_trip_check,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(piece_model_path())


def reference_min_cost(data, costs):
    """Return the minimum segmentation cost by searching the full lattice without streaming."""
    min_costs = [0]
    for end in range(1, len(data) + 1):
        starts = (
            start for start in range(max(end - 64, 0), end) if data[start:end] in costs
        )
        min_costs.append(
            min(min_costs[start] + costs[data[start:end]] for start in starts)
        )
    return min_costs[-1]


@pytest.mark.parametrize("seed", range(5))
def test_streaming_viterbi_finds_min_cost_segmentation(seed):
    rng = random.Random(seed)
    vocab_pieces = {bytes(rng.choices(b"ab", k=rng.randrange(2, 7))) for _ in range(25)}
    vocab_pieces = sorted(vocab_pieces | {b"a", b"b", b"aaa", b"aaaaa"})
    costs = {piece: rng.randrange(10, 30) for piece in vocab_pieces}
    trie = viterbi.build_trie(
        {piece: (i, costs[piece]) for i, piece in enumerate(vocab_pieces)}
    )
    strings = [bytes(rng.choices(b"ab", k=rng.randrange(90))) for _ in range(60)]
    strings += [b"a" * size + b"b" for size in range(298, 304)]
    offsets = np.cumsum([0, *map(len, strings)])
    ids = viterbi.viterbi_segment(
        trie, np.frombuffer(b"".join(strings), np.uint8), offsets
    )
    for string, piece_ids in zip(strings, np.split(ids, offsets[1:])):
        pieces = [
            vocab_pieces[piece_id]
            for piece_id in piece_ids
            if piece_id != viterbi.NO_PIECE
        ]
        assert b"".join(pieces) == string
        assert sum(map(costs.get, pieces)) == reference_min_cost(string, costs)


def test_ids_are_committed_as_soon_as_paths_converge():
    trie = viterbi.build_trie(
        {b"a": (0, 5), b"b": (1, 5), b"c": (2, 5), b"abc": (3, 6)}
    )
    state, committed = viterbi.LaneState(trie, 1), []
    for byte in b"abcabb":
        pieces = state.read(np.array([byte]), going_on=1)
        committed.append([ids[0] for _, _, ids in reversed(pieces)])
        assert len(state.nodes) <= len(b"abc")
    assert committed == [[], [], [3], [], [], [0, 1, 1]]


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text("the ▁\né漢"), max_size=8))
def test_arbitrary_text_round_trips(vocabulary, texts):
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_token_ids_match_sentencepiece(vocabulary, sample_dir):
    processor = SentencePieceProcessor(model_file=piece_model_path())
    rng = random.Random(0)
    texts = [
        "",
        "  Zürich\t2024: 漢字 🙂 <s>",
        *(char * size for char in " -a" for size in range(70)),
    ]
    texts += [
        processor.decode(rng.choices(range(259, 32_000), k=30)) for _ in range(500)
    ]
    texts += ["".join(rng.choices("aeinst   =.\né", k=200)) for _ in range(500)]
    texts += pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    assert vocabulary.encode(pa.array(texts)).to_pylist() == processor.encode(texts)


def test_decode_skips_invalid_ids_and_replaces_incomplete_utf8(vocabulary):
    [[hello_id]] = vocabulary.encode(pa.array(["Hello"])).to_pylist()
    lead_byte_id = vocabulary.spellings.to_pylist().index(b"\xc3")
    ids = pa.array([[1, hello_id, None, -1, 10**6, lead_byte_id, 2], [], None])
    assert vocabulary.decode(ids).to_pylist() == ["Hello\ufffd", "", None]


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(0, 100_000)),
        (7, "twice"),
        (7, "twice"),
    ]
    encoded_df = encode(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary
    )
    decoded_rows = decode(encoded_df, vocabulary, into="again").collect()
    assert len(decoded_rows) == len(rows)
    assert all(row.again == row.text for row in decoded_rows)
    assert {row.text: row.ids for row in decoded_rows if not row.text} == {
        None: None,
        "": [],
    }
    assert_columns_preserved(decoded_rows)
    checked_rows = encode_with_round_trip_check(
        make_documents_df(spark, rows), vocabulary
    ).collect()
    assert {row.text: (row.ids, row.n_ids, row.round_trip) for row in checked_rows} == {
        row.text: (row.ids, None if row.text is None else len(row.ids), True)
        for row in decoded_rows
    }
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )
