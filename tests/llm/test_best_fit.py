"""Packing into sequences and the coder behind it, on small rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardmetrics.llm import best_fit
from cardmetrics.llm.word_ends import WordEndCoder


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def both(definition):
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    return WordEndCoder(definition), plain


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(list("aAbsSTtrevlLmd '\".1\n\tΣé́日　<|>")), st.characters(codec="utf-8")), max_size=60))
def test_ids_are_those_of_the_tokenizers_library(both, text):
    coder, plain = both
    assert coder.encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_characters_of_the_newest_unicode_version(both):
    coder, plain = both
    for text in (":\U0003d000", "a:\U0003d000 b", "\U0003d000a"):
        assert coder.encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_special_strings_and_long_texts_are_plain_text(both):
    coder, plain = both
    for text in ("<|endoftext|> a <|startoftext|>", "we'll they're ''s x's't", "Wörter und ΑΣ " * 5000, "x" * 3000, "a\0b"):
        assert coder.encode(text) == plain.encode(text, add_special_tokens=False).ids
    assert max(coder.encode("<|endoftext|>")) < 49406


def test_sequences_keep_every_capacity_and_waste_little():
    draw = np.random.default_rng(2)
    capacities = best_fit.Capacities(tokens=100, documents=6, attention=5000)
    sequences = best_fit.Sequences(capacities, 7)
    lengths, places = np.empty(0, np.int64), []
    for _ in range(4):
        more = np.minimum(draw.geometric(0.05, 800), 70)
        places.append(np.stack(sequences.place(more)))
        lengths = np.append(lengths, more)
    sequence, offset = np.concatenate(places, axis=1)
    for number in np.unique(sequence):
        inside = sequence == number
        own, at = lengths[inside], offset[inside]
        order = np.argsort(at)
        assert at[order].tolist() == (np.cumsum(own[order]) - own[order]).tolist()
        assert own.sum() <= 100 and own.size <= 6 and (own ** 2).sum() <= 5000
    first_fit = []
    for n in sorted(lengths.tolist(), reverse=True):
        need = (n, 1, n * n)
        chosen = next((x for x in first_fit if all(a >= b for a, b in zip(x, need))), None)
        if chosen is None:
            first_fit.append(chosen := list(capacities[:3]))
        chosen[:] = [a - b for a, b in zip(chosen, need)]
    assert sequence.min() == 7 and np.unique(sequence).size <= 1.02 * len(first_fit)
    with pytest.raises(ValueError):
        sequences.place(np.array([90]))


def test_best_fit_matches_placing_one_piece_at_a_time():
    draw = random.Random(4)
    for _ in range(60):
        capacities = best_fit.Capacities(30, draw.choice((3, 30)), draw.choice((300, 900)), (1.0, 0.0, 0.0))
        lengths = np.array([draw.randint(1, 17) for _ in range(draw.randint(1, 40))])
        left = []
        for n in sorted(lengths.tolist(), reverse=True):
            need = (n, 1, n * n)
            fitting = [x for x in left if all(a >= b for a, b in zip(x, need))]
            chosen = min(fitting, key=lambda x: x[0], default=None)
            if chosen is None:
                left.append(chosen := list(capacities[:3]))
            chosen[:] = [a - b for a, b in zip(chosen, need)]
        found, _ = best_fit.Sequences(capacities).place(lengths)
        assert sorted(30 - lengths[found == k].sum() for k in set(found.tolist())) == sorted(x[0] for x in left)


def test_documents_come_back_from_their_sequences(spark, definition, both):
    coder, _ = both
    draw = random.Random(5)
    texts = ["", None, " \n", "Hello hello", *(" ".join(draw.choices(["The", "cat", "sat'd", "1234", "Überall"], k=k)) for k in (1, 5, 40, 700, 2047, 2048, 9000))]
    rows = [(None if k == 3 else k, text, "x", k) for k, text in enumerate(texts)] + [(20, "twice", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, piece long").repartition(2)
    packed = best_fit.pack_sequences(docs, definition).collect()
    whole = {}
    for x in sorted(packed, key=lambda x: (x.doc_id is None, x.doc_id or 0, x.piece)):
        assert len(x.tokens) == 4 * x.length <= 4 * 2048 and x.start == 2048 * x.piece
        whole[x.doc_id] = whole.get(x.doc_id, []) + np.frombuffer(x.tokens, "<u4").tolist()
    for doc_id, text in {(i, t) for i, t, *_ in rows}:
        assert whole[doc_id] == (coder.encode(text or "") + [0]) * (2 if doc_id == 20 else 1)
    joined = {x.sequence_id: x for x in best_fit.join_sequences(best_fit.pack_sequences(docs, definition)).collect()}
    assert {x.sequence_id for x in packed} == set(joined)
    for x in packed:
        assert joined[x.sequence_id].tokens[4 * x.offset:4 * (x.offset + x.length)] == x.tokens
    assert best_fit.pack_documents(docs.limit(0), definition).count() == 0
