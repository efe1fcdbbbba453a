"""Token counts, packing and the encoder, against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dunlin.llm.byte_bpe import byte_bpe
from dunlin.llm.packing import CAPACITY, packed_documents, packing_plan
from dunlin.llm.token_counts import VOCABULARY, token_counts, token_ids


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def test_ids_equal_the_librarys_for_every_kind_of_character(library):
    encoder = byte_bpe(VOCABULARY)
    points = [c for c in range(1, 0x3200) if not 0xD800 <= c < 0xE000]
    texts = [f"a{chr(c)}b {chr(c)}1 {chr(c)}  x" for c in points]
    wrong = [t for t, e in zip(texts, library.encode_batch(texts, add_special_tokens=False))
             if e.ids != encoder.ids(t).tolist()]
    assert not wrong


def test_splicing_changes_no_id(library):
    encoder, rng = byte_bpe(VOCABULARY), random.Random(4)
    parts = ["a", "b", " ", " ", "'s", "é", "  ", "\n", "字", "the", " word", "<|endoftext|>", "1", "."]
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(120)))
        spliced = token_ids(encoder, text, chunk=rng.choice([8, 20, 50]), overlap=rng.choice([2, 5]))
        assert spliced.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_long_text_without_any_place_to_cut(library):
    text = "x" * 40_000
    assert token_ids(byte_bpe(VOCABULARY), text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\n", "\t", " \n", "\u3000"])
def test_long_white_space(library, space):
    encoder = byte_bpe(VOCABULARY)
    for size in (4095, 4096, 4097, 50_000):
        run = (space * size)[:size]
        for text in (run, "a" + run, run + "b", f"a{run}b {run}. c", run + "<|endoftext|>" + run):
            assert token_ids(encoder, text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_millions_of_equal_characters(library):
    encoder = byte_bpe(VOCABULARY)
    for text in (" " * 5_000_000, "one" + "\n" * 5_000_000 + "two", "\t" * 5_000_000 + "x", "x" * 2_000_000, "." * 2_000_000):
        assert token_ids(encoder, text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_counts_of_odd_rows(odd_documents, no_documents, library):
    rows = {r["id"]: r for r in token_counts(odd_documents).collect()}
    for doc in odd_documents.collect():
        text = doc["text"] or ""
        row = rows[doc["doc_id"]]
        assert row["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids)
        assert row["n_bytes"] == len(text.encode()) and row["over_limit"] == (row["n_tokens"] > 512)
    assert token_counts(no_documents).count() == 0


def test_packed_pieces_give_back_every_document(odd_documents, no_documents, library):
    rows = packed_documents(odd_documents).toPandas().sort_values(["doc_id", "piece"])
    for doc in odd_documents.collect():
        ids = np.array([*library.encode(doc["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = rows[rows.doc_id == doc["doc_id"]]
        assert pieces.length.sum() == len(ids) and (pieces.length[1:] == CAPACITY).all()
        for piece in pieces.itertuples():
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start: piece.start + piece.length].tobytes())
    placed = rows.sort_values(["sequence_id", "offset"])
    filled = placed.groupby("sequence_id").length
    assert (filled.cumsum() - placed.length == placed.offset).all() and filled.sum().max() <= CAPACITY
    assert packed_documents(no_documents).count() == 0


def test_plan_uses_every_piece_once_in_few_sequences():
    rng = np.random.default_rng(2)
    lengths, counts = np.unique(np.clip(rng.lognormal(5, 1, 20_000), 1, CAPACITY).astype(int), return_counts=True)
    histogram = dict(zip(lengths.tolist(), counts.tolist()))
    plan, used = packing_plan(histogram), dict.fromkeys(histogram, 0)
    for pattern, count in plan:
        assert sum(pattern) <= CAPACITY and count > 0
        for length in pattern:
            used[length] += count
    assert used == histogram
    assert sum(count for _, count in plan) <= 1.01 * sum(k * v for k, v in histogram.items()) / CAPACITY + 1
