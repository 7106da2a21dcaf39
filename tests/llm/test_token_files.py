"""Token files and packed sequences against the tokenizer's plain output."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm.packing import Plan, pack
from touchline.llm.queries import END_ID, tokenizer
from touchline.llm.token_files import TokenFile, read_token_files, write_token_files
from touchline.llm.tokens import TextEncoder
from touchline.session import new_run_dir


def plain_ids(text: str | None) -> bytes:
    ids = Tokenizer.from_file(tokenizer()).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, END_ID], "<u4").tobytes()


def test_files_give_back_every_token(spark, docs):
    write_token_files(docs, folder := new_run_dir(spark, "tokens"), tokenizer(), END_ID)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    expected = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert [(r.id, bytes(r.tokens)) for r in rows] == [(r.doc_id, plain_ids(r.text)) for r in expected]
    at = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (at, len(r.tokens) // 4)
        at += r.n_tokens
    assert {r.id for r in read_token_files(spark, folder, ids=[1, 9, 77]).collect()} == {1, 9}


def test_damaged_frames_are_noticed(spark, docs):
    write_token_files(docs.where("doc_id = 1"), folder := new_run_dir(spark, "tokens"), tokenizer(), END_ID)
    part = spark.read.parquet(f"{folder}/manifest").first().part
    path = f"{folder}/{part:08d}.ids.zst".removeprefix("file:")
    content = bytearray(open(path, "rb").read())
    content[12] ^= 0xFF
    open(path, "wb").write(content)
    with pytest.raises(Exception):
        TokenFile(path).read(0)


def test_no_documents(spark, no_docs):
    write_token_files(no_docs, folder := new_run_dir(spark, "tokens"), tokenizer(), END_ID)
    assert read_token_files(spark, folder).count() == 0
    assert pack(no_docs, tokenizer(), END_ID).count() == 0


def test_other_vocabularies_take_the_plain_path():
    path = tokenizer().replace("word_bpe_49k", "byte_bpe_50k")
    text = "It's  two blanks, and\na line"
    assert TextEncoder(path).encode(text) == np.array(Tokenizer.from_file(path).encode(text).ids, "<u4").tobytes()


@pytest.mark.parametrize("length", [64, 4096])
def test_packing_keeps_every_token_once(docs, length):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs.where("doc_id != 8"), tokenizer(), END_ID, length=length).collect():
        pieces[r.id].append(r)
        sequences[r.sequence_id].append(r)
    for doc in docs.where("doc_id != 8").collect():
        ids, at = plain_ids(doc.text), 0
        for r in sorted(pieces.pop(doc.doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids) // 4)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * at])
        assert at == len(ids) // 4
    assert not pieces
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [sum(x.length for x in rows[:k]) for k in range(len(rows))]
        assert sum(r.length for r in rows) <= length


@pytest.mark.parametrize("kind", ["mixed", "long", "short", "single"])
def test_plans_fill_all_sequences_but_the_last(kind):
    units, rng = 64, np.random.default_rng(5)
    histogram = np.zeros(units + 1, np.int64)
    lengths = {"mixed": (1, 65), "long": (40, 60), "short": (1, 4), "single": (33, 34)}[kind]
    histogram += np.bincount(rng.integers(*lengths, 5_000), minlength=units + 1)
    plan = Plan(histogram.copy(), units)
    assert plan.sequences == -(-int(histogram @ np.arange(units + 1)) // units)
    used, filled = defaultdict(int), np.zeros(plan.sequences, int)
    for length, ranges in plan.ranges.items():
        for r in ranges:
            used[length] += r.count * r.take
            filled[r.sequence : r.sequence + r.count] += r.take
    assert dict(used) == {k: k * int(n) for k, n in enumerate(histogram) if n}
    assert (filled <= units).all()
