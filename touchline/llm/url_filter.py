"""Accepting or blocking URLs by rules, and by a character model where none fits.

URLs that a rule accepts or blocks teach two Markov models of characters, each of
contexts up to three characters long: a long context's counts are smoothed with
the estimate of the next shorter one. Other URLs go by the mean difference of log
probabilities for a character. Everything is DataFrame expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.publish import publish

ALLOW, BLOCK = "allow", "block"
#: Characters that the models tell apart; digits count as 0 and all others as ~.
KNOWN = "abcdefghijklmnopqrstuvwxyz0./:?=&%_#-"
#: With ~ and the marks of start and end there are 40 characters, so at most 2.56 million runs of four: about 60 MB.
CHARACTERS = len(KNOWN) + 3
#: Weight of the shorter context's estimate, in observations.
SMOOTHING = 2.0
#: One in so many ruled URLs is kept from the counts, to set the border between both kinds.
CALIBRATING = 5


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """The part between host and query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str], host_col: str = "host", path_col: str = "path") -> Column:
    """The longest rule, such as ``example.com/en/``, that fits the host or a parent of it and the path's start."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        at_host = (F.col(host_col) == domain) | F.endswith(F.col(host_col), F.lit("." + domain))
        fits.append(F.when(at_host & F.startswith(F.col(path_col), F.lit(slash + start)), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _runs(url: Column) -> Column:
    """All runs of four characters of a URL between its marks of start and end."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "[0-9]", "0"), f"[^{KNOWN}]", "~")
    marked = F.concat(F.lit("^^^"), plain, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(marked) - 3), lambda k: F.substring(marked, k, F.lit(4)))


def _log_chance(count: str, total: str) -> Column:
    """Log10 chance of each run's last character after the others, from counts in ``count``."""
    among = lambda start, length: F.sum(count).over(Window.partitionBy(F.substring("run", start, length)))
    chance = (among(4, 1) + 1) / (F.col(total) + CHARACTERS)
    for order in (1, 2, 3):
        seen, context = among(4 - order, order + 1), among(4 - order, order)
        chance = (seen + SMOOTHING * chance) / (context + SMOOTHING)
    return F.log10(chance)


def filter_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL; rules: ``allow`` or ``block`` by rule.

    Returns id, host, path, rule, verdict and score (positive: more like accepted
    URLs). The border lies between both kinds' mean scores, nearer to the kind
    that scatters less. It is set on a fifth of the ruled URLs, which teach the
    models nothing: those that taught them look more typical than new ones do.
    A kind without such URLs goes by all it has. If rules accept no URL, or block none, there is nothing
    to compare with and other URLs are allowed. A null URL counts as empty.
    Repeated rows are judged alike.
    """
    judged = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select(
        "id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")
    )
    judged = judged.withColumn("rule", matching_rule(rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    judged = judged.withColumn("ruled", by_rule).withColumn("row", F.monotonically_increasing_id())
    judged = judged.withColumn("apart", F.pmod(F.xxhash64("url"), F.lit(CALIBRATING)) == 0)
    spelled = judged.select("id", "host", "path", "rule", "ruled", "apart", "row", F.explode(_runs(F.col("url"))).alias("run"))

    is_ = lambda verdict: F.coalesce(((F.col("ruled") == verdict) & ~F.col("apart")).cast("long"), F.lit(0))
    runs = publish(spelled.groupBy("run").agg(F.sum(is_(ALLOW)).alias("good"), F.sum(is_(BLOCK)).alias("bad")), "url-runs")
    totals = runs.agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    model = runs.join(F.broadcast(totals)).select(
        "run", (_log_chance("good", "all_good") - _log_chance("bad", "all_bad")).alias("leaning")
    )
    scored = spelled.join(F.broadcast(publish(model, "url-model")), "run")
    scored = publish(scored.groupBy("row", "id", "host", "path", "rule", "ruled", "apart").agg(F.avg("leaning").alias("score")), "url-scores")

    def of(function, verdict: str) -> Column:
        kind = F.col("ruled") == verdict
        return F.coalesce(function(F.when(kind & F.col("apart"), F.col("score"))), function(F.when(kind, F.col("score"))))

    near = {v: (of(F.avg, v), of(F.stddev_pop, v) + 1e-9) for v in (ALLOW, BLOCK)}
    (good, good_spread), (bad, bad_spread) = near[ALLOW], near[BLOCK]
    border = scored.agg(((good * bad_spread + bad * good_spread) / (good_spread + bad_spread)).alias("border"))
    by_model = F.when(F.col("score") < F.col("border"), BLOCK).otherwise(ALLOW)
    return scored.join(F.broadcast(border)).select("id", "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"), "score")
