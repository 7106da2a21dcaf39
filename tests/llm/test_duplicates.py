"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from touchline.llm.components import components
from touchline.llm.exact_dedup import PerfectHash, find_repeats, text_digests, write_history
from touchline.llm.simhash import fingerprint, linked, near_duplicates
from touchline.session import new_run_dir


def repeats(spark, history, docs):
    write_history(text_digests(history), folder := new_run_dir(spark, "history"))
    return find_repeats(text_digests(docs), folder).collect()


def test_copies_but_for_white_space(spark, docs):
    groups = defaultdict(list)
    rows = docs.select("doc_id", "text").collect()
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r.text or "")].append((-len(r.text or ""), r.doc_id))
    expected = sorted(
        (str(i), str(min(members, key=lambda m: (m[0], m[1] or 0))[1]), len(members), hashlib.sha256(text.encode()).hexdigest())
        for text, members in groups.items() for _, i in members
    )
    found = repeats(spark, docs, docs)
    assert sorted((str(r.id), str(r.keep_id), r.group_size, bytes(r.digest).hex()) for r in found) == expected
    assert all(r.known for r in found)


def test_new_texts_group_among_themselves(spark, docs):
    found = {r.id: r for r in repeats(spark, docs.where("doc_id in (2, 9)"), docs.where("doc_id in (1, 2, 4, 5, 6)"))}
    assert {i: (r.known, r.keep_id, r.group_size) for i, r in found.items()} == {
        1: (True, 2, 1), 2: (True, 2, 1), 4: (False, 6, 3), 5: (False, 6, 3), 6: (False, 6, 3),
    }


def test_no_history_and_no_documents(spark, docs, no_docs):
    assert not any(r.known for r in repeats(spark, no_docs, docs))
    assert repeats(spark, docs, no_docs) == []


def test_perfect_hash_is_minimal():
    words = np.random.default_rng(3).integers(0, 2**63, (5_000, 4)).astype(np.uint64)
    assert sorted(PerfectHash.build(words).slots(words)) == list(range(5_000))


def test_fingerprint_counts_shingles():
    text = "A b\tc A B C d"
    shingles = ["a b c", "b c a", "c a b", "a b c", "b c d"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode(), 3) % 2**64 == expected
    assert fingerprint(b"Two words", 3) % 2**64 == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None, 3) == fingerprint(b" \n", 3) == 0


def groups_of(numbers: list[int], bits: int) -> set[frozenset[int]]:
    rest, found = set(numbers), set()
    while rest:
        front, group = [rest.pop()], set()
        while front:
            group.add(x := front.pop())
            near = {y for y in rest if ((x ^ y) % 2**64).bit_count() <= bits}
            rest -= near
            front += near
        found.add(frozenset(group))
    return found


def test_links_join_all_close_fingerprints(spark):
    rng = random.Random(7)
    numbers = {0, -1, -(2**63)}
    for centre in (rng.getrandbits(64) for _ in range(30)):
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                centre ^= 1 << bit
            numbers.add(centre - 2**64 if centre >> 63 else centre)
    frame = spark.createDataFrame([(x,) for x in numbers], "fingerprint long")
    for bits in (2, 3):
        joined = defaultdict(set)
        for r in components(linked(frame, bits)).collect():
            joined[r.component].add(r.node)
        assert {frozenset(g) for g in joined.values()} == {g for g in groups_of(list(numbers), bits) if len(g) > 1}


def test_near_duplicates_of_odd_rows(docs, no_docs):
    found = {r.id: r for r in near_duplicates(docs, shingle_words=3).collect()}
    assert {found[i].component for i in (1, 2, 3)} == {1}
    assert {(found[i].component, found[i].fingerprint) for i in (4, 5, 6)} == {(4, 0)}
    assert found[None].component is None
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    order = random.Random(1).sample(range(200), 200)
    links = [(a, b) for a, b in zip(order, order[1:], strict=False)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(200), 0) | {500: 500, 501: 500}
