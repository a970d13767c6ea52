"""Dense features for toxicity classification, computed from the text alone."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitwall.llm.batches import concat_with_delimiters, find_run_starts, split_words

FEATURES = (
    "log_words",
    "strongest_term",
    "term_weight",
    "distinct_terms",
    "term_density",
    "weighted_term_density",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

_STEM_LENGTHS = (3, 4, 5, 7)
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = (
    *("you", "your", "yours", "yourself", "youre", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "ton", "tes", "vous", "votre"),
    *("tú", "tus", "usted", "ustedes", "vosotros"),
)
# Maps leetspeak digits and symbols to the letters they replace.
_LOOKALIKES = bytes.maketrans(b"013457@$", b"oieastas")
_OBFUSCATION_PATTERN = r"\pL[0-9@$*#._]+\pL|aaa|eee|iii|ooo|uuu"


def extract_dense_features(texts: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return one row of `FEATURES` per text. Each word uses its highest `lexicon` stem weight."""
    vocab, token_ids, text_ids = _tokenize(texts)
    normalized = _normalise_words(vocab)
    lexicon_stems = pa.array(lexicon.keys(), pa.string())
    stem_weights = np.array([*lexicon.values(), 0.0])
    vocab_weights = np.maximum.reduce(
        [
            stem_weights[pc.index_in(stems, lexicon_stems).fill_null(-1).to_numpy()]
            for stems in _iter_stems(normalized)
        ]
    )

    def find_positions(vocab_mask: pa.Array) -> np.ndarray:
        return np.flatnonzero(vocab_mask.to_numpy(zero_copy_only=False)[token_ids])

    def sum_by_text(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[positions], values, len(texts))

    term_positions = np.flatnonzero((vocab_weights > 0)[token_ids])
    term_weights = vocab_weights[token_ids[term_positions]]
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, text_ids[term_positions], term_weights)
    unique_indices = np.unique(
        text_ids[term_positions] << 32 | token_ids[term_positions], return_index=True
    )[1]
    pronoun_positions = find_positions(
        pc.is_in(normalized, pa.array([f"{word} " for word in _SECOND_PERSON]))
    )
    n_words = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
    data, offsets = concat_with_delimiters(texts, after=" ")

    def compute_byte_rate(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), offsets)) / np.diff(
            offsets
        )

    columns = [
        np.log(n_words),
        max_weights,
        sum_by_text(term_positions[unique_indices], term_weights[unique_indices]),
        sum_by_text(term_positions[unique_indices]),
        sum_by_text(term_positions) / n_words,
        sum_by_text(term_positions, term_weights) / n_words,
        sum_by_text(pronoun_positions) / n_words,
        sum_by_text(
            term_positions,
            _second_person_proximity(term_positions, pronoun_positions, text_ids),
        )
        / np.maximum(sum_by_text(term_positions), 1),
        compute_byte_rate(data - np.uint8(ord("A")) < 26),
        compute_byte_rate((data == ord("!")) | (data == ord("?"))),
        sum_by_text(
            find_positions(pc.match_substring_regex(vocab, _OBFUSCATION_PATTERN))
        )
        / n_words,
    ]
    return np.column_stack(columns)


def count_stem_frequencies(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield stems and their document frequencies, for whole words and then each prefix length."""
    vocab, token_ids, text_ids = _tokenize(texts)
    for stems in _iter_stems(_normalise_words(vocab)):
        encoded = stems.dictionary_encode()
        stem_ids = encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[token_ids]
        pairs = np.sort((stem_ids << 32 | text_ids)[stem_ids >= 0])
        yield encoded.dictionary, np.bincount(pairs[find_run_starts(pairs)] >> 32)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, plus each token's vocabulary index and text index."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return encoded.dictionary, encoded.indices.to_numpy(), text_ids


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase each word, decode leetspeak, drop ASCII punctuation and append a space."""
    data, _ = concat_with_delimiters(
        pc.utf8_lower(pc.ascii_rtrim(words, "$")), after=" "
    )
    data = np.frombuffer(data.tobytes().translate(_LOOKALIKES), np.uint8)
    data = data[(data - np.uint8(ord("a")) < 26) | (data == 32) | (data > 127)]
    offsets = np.append(0, np.flatnonzero(data == 32) + 1).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(words), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _iter_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the space-terminated whole words, then their prefixes for each stem length."""
    yield words
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        is_long_enough = pc.greater(lengths, length)
        yield pc.if_else(
            is_long_enough, pc.utf8_slice_codeunits(words, 0, length), None
        )


def _second_person_proximity(
    term_positions: np.ndarray, pronoun_positions: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each term's inverse word distance to the nearest pronoun in the same text, or 0."""
    proximity = np.zeros(len(term_positions))
    if len(pronoun_positions):
        next_indices = np.searchsorted(pronoun_positions, term_positions)
        for neighbor_indices in (next_indices - 1, next_indices):
            nearest = pronoun_positions[
                np.clip(neighbor_indices, 0, len(pronoun_positions) - 1)
            ]
            inverse_distance = (
                text_ids[nearest] == text_ids[term_positions]
            ) / np.maximum(np.abs(nearest - term_positions), 1)
            proximity = np.maximum(proximity, inverse_distance)
    return proximity
