"""Tests comparing the NumPy helpers with pure Python and the network gradients with finite differences."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from airledger.llm.batches import split_batches_by_size, split_batches_by_key
from airledger.llm.networks import BidirectionalRnn, GruCell, LstmCell
from airledger.llm.queries import PACKING_TOKENIZER, SHARD_TOKENIZER
from airledger.llm.tokens import Encoder, resolve_tokenizer_path
from airledger.llm.words import UnicodeWordSplitter, split_on_whitespace
from tests.llm.corpus import split_words

TEXT_FRAGMENTS = [
    *" \n\t\r.,'aZs1é ́ \x00\x1c\x85漢Σ🙂×жİµ",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = split_on_whitespace(pa.array(texts))
    expected = [split_words(text, lower=True) for text in texts]
    assert np.diff(actual.offsets).tolist() == [len(words) for words in expected]
    words = sum(expected, [])
    hashes = actual.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_unicode_splitter_ignores_case_and_punctuation_but_preserves_numbers():
    words = UnicodeWordSplitter().words(
        pa.array(["“ÉTÉ”, Straße: $1,200.50 or 5%. x$$$", "", "end"])
    )[0]
    decoded_words = [
        "".join(map(chr, words.characters[start:end]))
        for start, end in zip(words.starts, words.ends)
    ]
    assert decoded_words == [
        "été",
        "strasse",
        "$",
        "1,200.50",
        "or",
        "5",
        "%",
        "x",
        "end",
    ]
    assert words.offsets.tolist() == [0, 8, 8, 9]


@pytest.fixture(
    scope="module", params=[PACKING_TOKENIZER, SHARD_TOKENIZER, "with a prefix space"]
)
def tokenizer_pair(request, tmp_path_factory) -> tuple[Tokenizer, Encoder]:
    if request.param.endswith(".json"):
        path = resolve_tokenizer_path(request.param)
    else:
        # A tokenizer that adds a prefix space cannot be applied word by word.
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
        path = tmp_path_factory.mktemp("own") / "json"
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
        tokenizer.save(str(path))
    return Tokenizer.from_file(str(path)), Encoder(str(path))


@DETERMINISTIC_SETTINGS
@given(texts=TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer_pair, texts):
    tokenizer, encoder = tokenizer_pair
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize(
    "words", [["plain", "prose"], ["égaré", "ça"], ["два", "слова"]]
)
def test_repeated_words_are_tokenised_once(words, monkeypatch):
    encoder = Encoder(resolve_tokenizer_path(PACKING_TOKENIZER))
    tokenised_words = []
    monkeypatch.setattr(
        encoder,
        "_tokenize",
        lambda batch: tokenised_words.extend(batch) or [b""] * len(batch),
    )
    encoder.encode(pa.array(["{0} {1}, {1} {0}.\n{0} {0} {1}".format(*words)]))
    assert sorted(tokenised_words) == sorted([words[0], f" {words[0]}", f" {words[1]}"])


def test_batch_splitting_respects_size_limit_and_key_boundaries():
    batch = pa.record_batch(
        {"key": [1, 1, 2, 2, 2, 3], "text": ["ab", "c", "defgh", "", "i", "jk"]}
    )
    assert [len(part) for part in split_batches_by_size([batch], "text", limit=3)] == [
        2,
        1,
        3,
    ]
    for split_index in range(7):
        groups = split_batches_by_key(
            [batch.slice(0, split_index), batch.slice(split_index)], "key"
        )
        assert [group["key"].to_pylist() for group in groups] == [
            [1, 1],
            [2, 2, 2],
            [3],
        ]


@pytest.mark.parametrize("cell", [GruCell, LstmCell])
def test_gradients_agree_with_finite_differences(cell):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 8, 9])
    layer = BidirectionalRnn(cell, 4, 3, 2, rng)
    inputs = rng.normal(size=(4, 9))
    output_grad = rng.normal(size=(2, 9))
    layer.weights = {
        name: rng.normal(size=value.shape) for name, value in layer.weights.items()
    }
    weight_grads, input_grad = layer.run(inputs, offsets, learn=True)[1](output_grad)
    for values, gradient in [
        (inputs, input_grad),
        *((layer.weights[name], weight_grads[name]) for name in weight_grads),
    ]:
        baseline = layer.run(inputs, offsets)[0]
        perturbation = 1e-7 * rng.normal(size=values.shape)
        values += perturbation
        finite_difference = (
            (layer.run(inputs, offsets)[0] - baseline) * output_grad
        ).sum()
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.mark.parametrize("cell", [GruCell, LstmCell])
def test_input_change_affects_all_steps_of_its_own_sequence_only(cell):
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 7, 9])
    layer = BidirectionalRnn(cell, 4, 3, 1, rng)
    inputs = rng.normal(size=(4, 9))
    baseline = layer.run(inputs, offsets)[0]
    inputs[:, 4] += 1
    assert np.flatnonzero(layer.run(inputs, offsets)[0] != baseline).tolist() == [
        2,
        3,
        4,
        5,
        6,
    ]
