"""Scoring texts by prediction by partial matching (PPM) over bytes.

The model is the counts of all runs of six bytes: what followed each context of
five. To predict a byte, the longest known context gives each byte it has seen
its share and keeps some for an escape; the escape passes on to the context
without its first byte, where bytes already offered are left out, and in the end
to all bytes alike. The chance of a byte depends on its run alone, so those of
common runs are kept in memory, and those of all others are looked up in a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as pads
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.files import locate
from touchline.plans.publish import publish
from touchline.session import new_run_dir

DEPTH = 5
#: What each byte seen in a context gives of its count to the escape from it.
KEPT_BACK = 0.5
#: Stands for the end of a text; no UTF-8 text contains this byte.
END = 0xFF
#: Runs beyond this part of all bytes are looked up in memory, the others in the shuffle.
COMMON_RUNS = 2e-7
#: Bytes that a worker scores or counts at a time, and words that it counts before passing them on.
BLOCK, KEPT_WORDS = 1 << 21, 500_000
#: Words beyond this part of all tokens are looked up in memory, the others in the shuffle.
COMMON_PART = 1e-5


def _framed(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of bytes, and which of those after the first DEPTH end a text.

    DEPTH end bytes follow each text: the first ends it, the others are context
    for the next. A long text goes on in the next block, which starts with the
    DEPTH bytes before its own.
    """
    pause = bytes([END]) * DEPTH
    held, marks, size = [pause], [], 0
    for text in texts:
        framed, ends = memoryview(text + pause), memoryview(bytes(len(text)) + b"\1" + bytes(DEPTH - 1))
        while len(framed):
            room = BLOCK - size
            held.append(framed[:room])
            marks.append(ends[:room])
            size += len(held[-1])
            framed, ends = framed[room:], ends[room:]
            if size == BLOCK:
                yield (block := np.frombuffer(b"".join(held), np.uint8)), np.frombuffer(b"".join(marks), bool)
                held, marks, size = [block[-DEPTH:].tobytes()], [], 0
    if size:
        yield np.frombuffer(b"".join(held), np.uint8), np.frombuffer(b"".join(marks), bool)


def _grams(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of runs of DEPTH + 1 bytes as numbers, first byte highest, and which of them end a text."""
    for block, ends in _framed(texts):
        codes = np.zeros(len(block) - DEPTH, np.int64)
        for k in range(DEPTH + 1):
            codes = codes << 8 | block[k : len(block) - DEPTH + k]
        own = (block[DEPTH:] != END) | ends
        yield codes[own], ends[own]


def gram_counts(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of DEPTH + 1 bytes with their counts by block."""
    for codes, _ in _grams(texts):
        yield np.unique(codes, return_counts=True)


def gram_logs(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each run after the others.

    grams: different runs; counts: how often each was seen, 0 for new ones. With a
    run, all seen runs must be given that have the same two bytes before the last.
    pairs: how often each byte (column) followed each other one (row), in all texts.
    """
    logs, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
    singles = pairs.sum(axis=0, keepdims=True)
    offered = kinds_before = np.zeros(len(grams))
    for k in range(DEPTH, -1, -1):
        runs, first, at = np.unique(grams & (1 << 8 * (k + 1)) - 1, return_index=True, return_inverse=True)
        before, context = np.unique(runs >> 8, return_inverse=True)
        if k > 1:
            seen = np.bincount(at, counts, len(runs))
            total, kinds = np.bincount(context, seen, len(before)), np.bincount(context, seen > 0, len(before))
        else:
            following = pairs if k else singles
            seen = following[runs >> 8, runs & 255]
            total, kinds = following.sum(axis=1)[before], np.count_nonzero(following, axis=1)[before]
        here, total, kinds = seen[at], total[context][at], kinds[context][at]
        if k < DEPTH:  # what the longer context has offered counts no more
            if k:
                offered = np.bincount(longer_context, here[longer_first] * (longer_seen > 0))[longer_context][longer_at]
            else:
                offered = ((pairs > 0) * singles).sum(axis=1)[grams >> 8 & 255]
        new = kinds - kinds_before
        size = total - offered
        known, escaped = open_ & (here > 0), open_ & (here == 0) & (new > 0)
        logs[known] += np.log10((here[known] - KEPT_BACK) / size[known])
        logs[escaped] += np.log10(KEPT_BACK * new[escaped] / size[escaped])
        open_ &= here == 0
        kinds_before, longer_context, longer_first, longer_seen, longer_at = kinds, context, first, seen, at
    logs[open_] -= np.log10(256 - kinds_before[open_])
    return logs


@lru_cache(maxsize=1)
def _common_runs(folder: str) -> tuple[pa.Array, np.ndarray]:
    """The common runs and their logs, with a zero behind them for all other runs."""
    store, path = locate(folder)
    table = pads.dataset(path, filesystem=store).to_table(columns=["gram", "log"])
    return table["gram"].combine_chunks(), np.append(table["log"].to_numpy(), 0.0)


def known_scores(texts: list[bytes], known: pa.Array, logs: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """The sum of each text's logs, its end included, over ``known`` runs, and the list of its other runs."""
    sums, sizes, rare, done = np.zeros(len(texts)), np.zeros(len(texts), np.int64), [np.zeros(0, np.int64)], 0
    for codes, ends in _grams(texts):
        place = pc.index_in(pa.array(codes), known).fill_null(len(known)).to_numpy()
        text = done + np.cumsum(ends) - ends
        sums += np.bincount(text, logs[place], len(texts))
        missing = place == len(known)
        sizes += np.bincount(text[missing], minlength=len(texts))
        rare.append(codes[missing])
        done += int(ends.sum())
    return sums, pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(np.concatenate(rare)))


class PartialMatching:
    """The counts of all runs in the training texts, of which A-Z is lower-cased. Null texts count as empty ones.

    Without any text, every byte is as likely as another.
    """

    def __init__(self, docs: DataFrame, text_col: str = "text"):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts = ((t or b"").lower() for batch in batches for t in batch.column(0).to_pylist())
            for codes, counts in gram_counts(texts):
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["gram", "n"])

        grams = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
        self.grams = publish(grams, "byte-runs")
        self.pairs = np.zeros((256, 256), np.int64)
        for row in self.grams.groupBy(F.col("gram").bitwiseAND(F.lit(0xFFFF)).alias("pair")).agg(F.sum("n").alias("n")).collect():
            self.pairs[row.pair >> 8, row.pair & 255] = row.n
        context = Window.partitionBy(F.shiftright("gram", 8))
        log = F.log10((F.col("n") - KEPT_BACK) / F.sum("n").over(context))
        common = self.grams.select("gram", "n", log.alias("log")).where(F.col("n") > COMMON_RUNS * int(self.pairs.sum()))
        #: Where the logs of common runs are.
        self.common = new_run_dir(docs.sparkSession, "common-runs")
        common.select("gram", "log").write.parquet(self.common)

    def look_up(self, runs: DataFrame) -> DataFrame:
        """(gram, log) for the different values of ``runs.gram``, whether training has them or not."""
        pairs = self.pairs

        def logs(rows: pa.Table) -> pa.Table:
            grams, counts, sought = (rows[name].to_numpy() for name in ("gram", "n", "sought"))
            if not sought.any():
                return pa.table({"gram": grams[:0], "log": np.zeros(0)})
            return pa.table({"gram": grams[sought > 0], "log": gram_logs(grams, counts, pairs)[sought > 0]})

        sought = runs.select("gram", F.lit(0).cast("long").alias("n"), F.lit(1).alias("sought")).distinct()
        every = self.grams.withColumn("sought", F.lit(0)).unionByName(sought).groupBy("gram").agg(F.sum("n").alias("n"), F.max("sought").alias("sought"))
        return every.groupBy(F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))).applyInArrow(logs, "gram long, log double")


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts; every text also ends with one empty word. A-Z is lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for text in (t for batch in batches for t in batch.column(0).to_pylist()):
            found.update((text or b"").lower().split())
            found[b""] += 1
            if len(found) > KEPT_WORDS:
                yield _columns(found)
                found.clear()
        yield _columns(found)

    def _columns(found: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text under models learned from ``training``.

    Returns id, n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score (single words, with one added to each count) and
    score (partial matching, bytes). Null texts count as empty. Rows with a null
    or repeated id are scored each on its own.
    """
    model, words = PartialMatching(training, text_col), publish(word_counts(training, text_col), "word-counts")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = {bytes(r.word): r.n for r in words.where(F.col("n") > COMMON_PART * tokens).toLocalIterator()}
    floor, common_runs = float(np.log10(tokens + kinds + 1)), model.common

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = {word: float(np.log10(n + 1)) for word, n in common.items()}
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                some = batch.slice(k, 500)
                texts = [(t or b"").lower() for t in some.column(1).to_pylist()]
                sizes, known, base, rare = [], [], [], []
                for text in texts:
                    found = [*text.split(), b""]
                    seen = [x for x in map(logs.get, found) if x is not None]
                    sizes.append(len(found))
                    known.append(len(seen))
                    base.append(float(sum(seen)))
                    rare.append([w for w in found if w not in logs] if len(seen) < len(found) else [])
                run_logs, rare_runs = known_scores(texts, *_common_runs(common_runs))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), *map(pa.array, (sizes, known, base, run_logs)), pa.array(rare, pa.list_(pa.binary())), rare_runs],
                    ["id", "n_tokens", "n_common", "common_logs", "run_logs", "rare", "rare_runs"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(
        score, f"id {kind}, n_tokens long, n_common long, common_logs double, run_logs double, rare array<binary>, rare_runs array<long>"
    )
    scored = publish(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")
    )
    runs = scored.select("row", F.explode("rare_runs").alias("gram"))
    runs = runs.join(model.look_up(runs), "gram").groupBy("row").agg(F.sum("log").alias("rare_run_logs"))
    zero = lambda column: F.coalesce(F.col(column), F.lit(0))
    return scored.drop("rare", "rare_runs").join(rare, "row", "left").join(runs, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("n_common") + zero("n_rare")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common_logs") + zero("rare_logs") - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("run_logs") + zero("rare_run_logs")).alias("score"),
    )
