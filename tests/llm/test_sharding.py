"""Shards: the permutation is one, shards are even, and files hold every row once."""

from __future__ import annotations

from collections import Counter

import pytest

from touchline.llm.queries import sharded_documents
from touchline.llm.sharding import Permutation, deal, write_shards
from touchline.session import new_run_dir


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 17, 100, 1_000])
def test_every_place_is_taken_once(spark, rows):
    order = Permutation(spark, rows, seed=3)
    table = order.numbers(order.places(spark.range(rows).withColumnRenamed("id", "number")), number="again").collect()
    assert sorted(r.place for r in table) == list(range(rows))
    assert all(r.again == r.number for r in table)


def test_order_depends_on_the_seed_and_looks_shuffled(spark):
    numbers = spark.range(2_000).withColumnRenamed("id", "number")
    first, second = ({r.number: r.place for r in Permutation(spark, 2_000, s).places(numbers).collect()} for s in (1, 2))
    assert sum(first[n] == second[n] for n in first) < 20
    assert sum(first[n] < first[n + 1] for n in range(1_999)) in range(900, 1_100)


def test_shards_are_even_and_repeatable(spark, docs, no_docs):
    small = docs.select("doc_id", "text", "lang")
    found = deal(small, 4, "doc_id", "text", seed=5).collect()
    sizes = Counter(r.shard for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    again = deal(small.repartition(7), 4, "doc_id", "text", seed=5).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert deal(no_docs, 4, "doc_id").count() == 0


def test_files_hold_whole_rows_in_slot_order(spark, docs):
    write_shards(docs, folder := new_run_dir(spark, "shards"), 3)
    rows = spark.read.parquet(folder).select("row.*", "shard", "slot").collect()
    assert sorted(str(r[:9]) for r in rows) == sorted(str(tuple(r)) for r in docs.collect())
    assert {(r.shard, r.slot) for r in rows} == {(p % 3, p // 3) for p in range(len(rows))}


def test_query_columns(spark, docs, tmp_path):
    import zlib

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharded_documents(spark, str(tmp_path)).collect()
    texts = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == texts
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)}
    assert sorted(r.shard for r in rows) == list(range(len(rows)))
