"""Mixing a corpus to target weights along a tree such as domain, language, source.

Weights are shares among siblings. A node's tokens are divided among its children
by weight; a child that has too few leaves the rest to its siblings, and only what
a whole family can't provide goes back to the level above. Each leaf then gives
whole epochs of its documents, and of the last epoch the first ones in an order
drawn from a seed.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.publish import publish

Path = tuple[str, ...]
#: A Chinese or Japanese character, a run of other letters, marks and digits, or any other visible character.
TOKEN = r"[\u3040-\u30FF\u3400-\u9FFF]|[\p{L}\p{M}\p{N}&&[^\u3040-\u30FF\u3400-\u9FFF]]++|[^\p{Z}\p{C}\p{L}\p{M}\p{N}]"
#: Parts in which a leaf's order is cut; only the part in which its tokens run out is sorted.
PARTS = 4096


def count_tokens(text: str) -> Column:
    """Tokens of a text column as a tokenizer would roughly count them; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("long")


def wanted(node: Path, weights: dict[Path, float]) -> bool:
    """Whether no weight on the way to ``node`` is 0."""
    return all(weights.get(node[:k], 1) > 0 for k in range(1, len(node) + 1))


def fill(available: dict[str, float], weights: dict[str, float], amount: float) -> dict[str, float]:
    """Divide ``amount`` by weight, no more to each than it has; the rest goes to the others by weight."""
    given, open_ = dict.fromkeys(available, 0.0), {k for k in available if weights[k] > 0}
    while open_ and amount > 1e-9:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if amount * weights[k] / total >= available[k]}
        for k in full or open_:
            given[k] = available[k] if full else amount * weights[k] / total
        if not full:
            break
        amount -= sum(available[k] for k in full)
        open_ -= full
    return given


def budgets(tokens: dict[Path, int], weights: dict[Path, float], total: float, epochs: float) -> dict[Path, float]:
    """Tokens to take from each leaf; weights: of any node by its path, 1 where none is given."""
    available: dict[Path, float] = defaultdict(float)
    children: dict[Path, set[Path]] = defaultdict(set)
    for leaf, count in tokens.items():
        for depth in range(len(leaf) + 1):
            available[leaf[:depth]] += count * epochs * wanted(leaf, weights)
            if depth:
                children[leaf[: depth - 1]].add(leaf[:depth])
    found, nodes = {}, [((), min(total, available[()]))]
    while nodes:
        node, amount = nodes.pop()
        if node not in children:
            found[node] = amount
            continue
        family = {child: available[child] for child in children[node]}
        nodes += fill(family, {child: weights.get(child, 1.0) for child in family}, amount).items()
    return found


def mix(
    docs: DataFrame,
    tree: list[str],
    weights: dict[Path, float],
    share: float = 1.0,
    epochs: float = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Choose documents so that tokens follow ``weights`` along the columns ``tree``.

    ``share``: tokens wanted, as a part of all there are. ``epochs``: how often a
    document may be used at most. Returns id, path (array), tokens and epoch, one
    row for each use. Tokens are counted as in :func:`count_tokens`. The document at
    which a leaf's tokens run out is taken whole. Null levels of the tree form
    nodes named "" and null texts have no tokens; documents without tokens come
    with every epoch that reaches their place, and once from a leaf that has no
    others. Rows with a null or repeated id are drawn like others.
    """
    path = F.array(*(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in tree))
    sizes = publish(
        docs.select(F.col(id_col).alias("id"), path.alias("path"), count_tokens(text_col).alias("tokens")),
        "document-sizes",
    )
    leaves = {tuple(r.path): r.tokens for r in sizes.groupBy("path").agg(F.sum("tokens").alias("tokens")).collect()}
    amounts = budgets(leaves, weights, share * sum(leaves.values()), epochs)
    plan = [
        (list(leaf), *(divmod(round(amounts[leaf]), count) if count else (int(wanted(leaf, weights)), 0)))
        for leaf, count in leaves.items()
    ]
    return draw(sizes, docs.sparkSession.createDataFrame(plan, "path array<string>, whole int, rest long"), seed)


def draw(sizes: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """The documents that ``plan`` takes from each leaf, one row for each use.

    ``sizes``: id, path and tokens of every document. ``plan``: for each path, how
    many whole epochs to take and the tokens to take from one more, in seeded order.
    """
    order = F.xxhash64(F.lit(seed), "whole", "id")
    drawn = sizes.join(plan, "path").withColumn("order", order).withColumn("part", F.pmod("order", F.lit(PARTS)))
    drawn = drawn.withColumn("order", F.shiftright("order", 12))
    parts = drawn.groupBy("path", "part").agg(F.sum("tokens").alias("size"))
    before = F.sum("size").over(Window.partitionBy("path").orderBy("part")) - F.col("size")
    parts = publish(parts.withColumn("before", before), "order-parts")
    placed = drawn.join(parts, ["path", "part"])
    last = placed.where("before < rest and before + size > rest")
    ahead = F.sum("tokens").over(Window.partitionBy("path").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1))
    last = last.withColumn("ahead", F.col("before") + F.coalesce(ahead, F.lit(0))).where("ahead < rest")
    columns = ["id", "path", "tokens", F.col("whole").alias("epoch")]
    earlier = drawn.where("whole > 0").select("id", "path", "tokens", F.explode(F.sequence(F.lit(0), F.col("whole") - 1)).alias("epoch"))
    return earlier.unionByName(placed.where("rest > 0 and before + size <= rest").select(*columns)).unionByName(last.select(*columns))


def mix_report(docs: DataFrame, sources: DataFrame, targets: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Take the tokens asked for of each source and language; returns a report and the documents taken.

    ``docs``: doc_id, text, source and lang. ``sources``: source, domain and
    max_epochs, how often a document may be taken (once if missing or below 1).
    ``targets``: source, lang and tokens; several rows add up and negative ones ask
    for nothing. The report has a row for each source and language of documents or
    targets, null being a value of its own: tokens wanted, available and taken. What
    one row lacks is not taken from others. The documents come with their tokens and
    how often each was taken.
    """
    leaf = F.array("source", "lang").alias("path")
    sizes = publish(docs.select(F.col("doc_id").alias("id"), leaf, count_tokens("text").alias("tokens")), "document-sizes")
    available = sizes.groupBy("path").agg(F.sum("tokens").alias("available_tokens"))
    asked = targets.groupBy(leaf).agg(F.sum(F.greatest("tokens", F.lit(0))).alias("wanted_tokens"))
    number = lambda column: F.coalesce(column, F.lit(0)).cast("long").alias(column)
    rows = available.join(asked, "path", "full").select("path", F.col("path")[0].alias("source"), number("wanted_tokens"), number("available_tokens"))
    epochs = F.greatest(F.coalesce("max_epochs", F.lit(1)), F.lit(1))
    rows = publish(rows.join(sources.select("source", "domain", "max_epochs"), "source", "left").withColumn("max_epochs", epochs), "mix-plan")

    take = F.least("wanted_tokens", F.col("available_tokens") * F.col("max_epochs"))
    plan = rows.where("available_tokens > 0").withColumn("take", take).selectExpr(
        "path", "int(take div available_tokens) AS whole", "take % available_tokens AS rest"
    )
    taken = draw(sizes, plan, seed).groupBy("id", "path", "tokens").agg(F.count("*").alias("times"))
    taken = publish(taken.select(F.col("id").alias("doc_id"), "path", "tokens", "times"), "mix-documents")
    used = taken.groupBy("path").agg(F.sum(F.col("tokens") * F.col("times")).alias("taken_tokens"))
    report = rows.join(used, "path", "left").select(
        "domain", F.col("path")[1].alias("lang"), "source", "wanted_tokens", "available_tokens", number("taken_tokens")
    )
    return report, taken
