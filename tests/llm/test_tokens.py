"""Token files, packing and length totals against the tokenizers library itself."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logward.llm import simple8b
from logward.llm.curve_packing import hilbert_keys, pack_documents
from logward.llm.length_histogram import context_totals, length_histogram
from logward.llm.token_cache import encoded, tokenizer_file
from logward.llm.token_files import read_digests, write_token_files
from tests.llm.texts import ODD, documents, sentence

RNG = random.Random(5)
ROWS = ODD + [(i, sentence(RNG, RNG.randrange(1, 200))) for i in range(60)]


def ids_of(name: str, end_id: int):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_special_tokens_in_texts_get_the_ids_of_the_library(name):
    with open(tokenizer_file(name), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, rng = Tokenizer.from_str(definition), random.Random(3)
    specials = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    parts = [*specials, *specials, "<|", "|>", " ", "  ", "   ", "\n", "\n\n", "\t", "end", "of text", "Ab.", ",", "12", "é", "\u3000", "'s", "<"]
    texts = specials + ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(4000)]
    flat, counts = [], []
    for _, _, ids, lengths in encoded(pa.array(texts), definition, end_id=7):
        flat += ids.tolist()
        counts += lengths.tolist()
    at = 0
    for text, count in zip(texts, counts, strict=True):
        assert flat[at:at + count] == [*tokenizer.encode(text, add_special_tokens=False).ids, 7], repr(text)
        at += count


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 5000])
def test_simple8b_round_trip(size):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, 1 << 63, size, dtype=np.uint64) >> rng.integers(0, 64, size, dtype=np.uint64)
    ids[::97] |= np.uint64(1 << 63)
    assert (simple8b.decode(*simple8b.encode(ids), size) == ids).all()


def test_token_files_round_trip(spark, tmp_path):
    write_token_files(documents(spark, ROWS), str(tmp_path / "t"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    encode, start, want = ids_of("byte_bpe_50k.json", 2), 0, []
    for doc_id, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = encode(text)
        want.append((doc_id, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_digests(spark, str(tmp_path / "t")).collect()), key=lambda r: r[1]) == want


def test_empty_table_gives_empty_results(spark, tmp_path):
    docs, path = documents(spark, ROWS).limit(0), tokenizer_file("byte_bpe_50k.json")
    write_token_files(docs, str(tmp_path / "t"), path, end_id=2)
    assert read_digests(spark, str(tmp_path / "t")).count() == 0
    assert pack_documents(docs, path, end_id=2).count() == 0
    assert context_totals(length_histogram(docs, path, end_id=2)).count() == 0


def test_every_id_is_packed_once_without_padding(spark):
    rows = [r for r in ROWS if r[0] is not None and r[0] != 903]
    encode = ids_of("word_bpe_49k.json", 1)
    texts, pieces, sequences = dict(rows), defaultdict(list), defaultdict(list)
    for piece in pack_documents(documents(spark, rows), tokenizer_file("word_bpe_49k.json"), end_id=1, limit=256).collect():
        pieces[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert set(pieces) == set(texts)
    for doc_id, parts in pieces.items():
        ids, at = encode(texts[doc_id]), 0
        for piece in sorted(parts, key=lambda p: p.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert piece.ids_crc32 == crc32(ids[piece.start:at].tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_texts_are_encoded_in_runs_of_limited_size():
    rng = random.Random(3)
    texts = pa.array([sentence(rng, 50) for _ in range(60)] + [None, sentence(rng, 900)])
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    whole, small = (list(encoded(texts, definition, 1, limit)) for limit in (1 << 20, 2000))
    assert len(whole) == 1 and len(small) > 5
    assert all(sum(len(t or "") for t in texts.slice(a, b - a).to_pylist()) <= 2000 for a, b, _, _ in small if b - a > 1)
    for k in (2, 3):
        assert np.array_equal(np.concatenate([run[k] for run in small]), whole[0][k])


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(np.arange(8), np.arange(8)), -1).reshape(-1, 2)
    path = grid[np.argsort(hilbert_keys(grid.astype(np.uint64), bits=3))].astype(int)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_context_totals_match_a_plain_count(spark):
    encode = ids_of("byte_bpe_50k.json", 2)
    lengths = [len(encode(text)) for _, text in ROWS]
    totals = context_totals(length_histogram(documents(spark, ROWS), tokenizer_file("byte_bpe_50k.json"), end_id=2))
    got = {r.length: r for r in totals.collect()}
    assert {k: r.documents for k, r in got.items()} == Counter(lengths)
    for limit, row in got.items():
        assert row.longer_documents == sum(n > limit for n in lengths)
        assert row.kept_tokens == sum(min(n, limit) for n in lengths)
        assert row.lost_tokens == sum(max(n - limit, 0) for n in lengths)
        assert row.quantile == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
