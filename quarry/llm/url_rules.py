"""Judge page addresses by listed rules and by rules mined from labelled pages.

A listed rule such as ``example.net/en/`` allows or blocks a host with all its
subdomains, below a path.  The longest rule that fits decides.

Other addresses are judged by association rules.  Frequent pattern growth over
the tokens of labelled addresses finds the combinations after which the label
``bad`` follows with enough support and confidence.  A rule that says no more
than a shorter one is pruned.  The rest are indexed by their rarest token, so an
address is compared only with the rules it shares that token with.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

#: Over how many join keys the pages with equal tokens are spread.
SALTS = 32


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the listed rules (``host/path`` to verdict) that fits, or null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, below = rule[: rule.index("/")], rule[rule.index("/") :]
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(below)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def tokens_of(host: Column, path: Column) -> Column:
    """The distinct parts of a host, and those of a path but for numbers such as ``12`` or ``12.html``."""
    parts = F.concat(
        F.transform(F.split(host, r"\."), lambda p: F.concat(F.lit("host="), p)),
        F.transform(F.split(path, "/"), lambda p: F.concat(F.lit("path="), p)),
    )
    return F.array_distinct(F.filter(parts, lambda p: ~p.rlike(r"^(host=|path=(\d+(\.\w+)?)?)$")))


def _best(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """For each ``tokens`` of ``addresses``, the highest confidence of a rule that it meets."""
    by_token = addresses.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    index = rules.select("antecedent", "confidence", F.explode("rarest").alias("token"))
    fits = F.forall("antecedent", lambda alike: F.arrays_overlap(alike, F.col("tokens")))
    return by_token.join(index, "token").filter(fits).groupBy("tokens").agg(F.max("confidence").alias("confidence"))


def _inseparable(kinds: DataFrame, rows: int) -> DataFrame:
    """Tokens of at least ``rows`` bad addresses, those that always occur together in one row (``alike``, ``item``).

    Any of them says as much as all, so mining takes them as one item.
    Without that, one long path would give a combination for each set of its
    parts.  Two tokens occur together if the sets of tokens that hold them have
    the same number and the same 128 bits of hashes.
    """
    seen = kinds.select("n_bad", F.xxhash64("tokens").alias("a"), F.xxhash64(F.lit(1), "tokens").alias("b"), F.explode("tokens").alias("token"))
    where = seen.groupBy("token").agg(
        F.sum("n_bad").alias("n_bad"), F.count(F.lit(1)).alias("sets"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")
    )
    alike = F.sort_array(F.collect_list("token"))
    return where.filter(F.col("n_bad") >= rows).groupBy("sets", "a", "b").agg(alike.alias("alike")).select("alike", F.col("alike")[0].alias("item"), "sets")


def mine_rules(labelled: DataFrame, rows: int = 20, confidence: float = 0.6) -> DataFrame:
    """Rules ``antecedent``, ``confidence``, ``support`` and ``rarest`` for the label bad.

    ``labelled`` has ``tokens`` and ``bad`` (boolean).  ``antecedent`` lists
    groups of tokens, and an address meets the rule if it has a token of each
    group.  At least ``rows`` bad addresses do (``support`` counts them), and
    they are at least the share ``confidence`` of all that do.  ``rarest`` is
    the group to look the rule up by.

    Combinations are mined from bad addresses only and then counted over all.
    """
    tokens = F.sort_array("tokens").alias("tokens")
    kinds = labelled.groupBy(tokens).agg(F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("n_bad"))
    kinds = stored(kinds, "labelled-addresses")
    items = stored(_inseparable(kinds, rows), "address-items")
    named = kinds.select("*", F.explode("tokens").alias("item")).join(items.select("item"), "item")
    named = stored(named.groupBy("tokens", "n", "n_bad").agg(F.collect_list("item").alias("items")).drop("tokens"), "itemized-addresses")
    # A combination is frequent if and only if it still is with no more than ``rows`` copies of an address.
    copies = F.explode(F.sequence(F.lit(1), F.least("n_bad", F.lit(rows))))
    bad = named.filter("n_bad > 0").select("items", copies.alias("copy"))
    # Half a row less keeps rounding errors from asking for one more.
    support = min(1.0, (rows - 0.5) / max(bad.count(), 1))
    frequent = FPGrowth(itemsCol="items", minSupport=support).fit(bad).freqItemsets.filter(F.col("freq") >= rows)
    frequent = stored(frequent.select(F.sort_array("items").alias("wanted")), "address-combinations")
    parts = frequent.select("wanted", F.explode("wanted").alias("item")).join(items, "item").groupBy("wanted").agg(
        F.collect_list("alike").alias("antecedent"), F.min_by(F.struct("item", "alike"), F.struct("sets", "item")).alias("rarest")
    )
    met = named.select("*", F.explode("items").alias("item")).join(parts.select("wanted", "rarest.item"), "item")
    counted = met.filter(F.size(F.array_except("wanted", "items")) == 0).groupBy("wanted").agg(
        F.sum("n_bad").alias("support"), (F.sum("n_bad") / F.sum("n")).alias("confidence")
    )
    rules = stored(counted.filter(F.col("confidence") >= confidence).join(parts, "wanted"), "url-rules")
    # A rule is superfluous if leaving one of its items out gives a rule at least as sure.
    shorter = rules.select(F.col("wanted").alias("part"), F.col("confidence").alias("sure"))
    without = F.transform("wanted", lambda t: F.array_remove(F.col("wanted"), t))
    beaten = (
        rules.select("wanted", "confidence", F.explode(without).alias("part"))
        .join(shorter, "part").filter("sure >= confidence").select("wanted").distinct()
    )
    return rules.join(beaten, "wanted", "left_anti").select("antecedent", "confidence", "support", F.col("rarest.alike").alias("rarest"))


def judge(pages: DataFrame, listed: dict[str, str], labelled: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``confidence`` for every row of ``pages``.

    ``pages`` has ``page_id`` and ``url``; ``labelled`` has ``url`` and ``bad``.
    Where no listed rule fits, an address is blocked if a mined rule does, with
    that rule's confidence, and else allowed.  An address that is null or has no
    ``://`` has an empty host and path and is allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    known = labelled.filter("bad IS NOT NULL").select(tokens_of(host, path).alias("tokens"), "bad")
    rules = mine_rules(known)
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    split = split.withColumn("tokens", tokens_of(F.col("host"), F.col("path")))
    # Very many pages may share their tokens, so each set of tokens is joined under several keys.
    best = _best(split, rules).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(SALTS)).cast("int")
    judged = split.withColumn("salt", salt).join(best, ["tokens", "salt"], "left")
    rule = listed_rule(F.col("host"), F.col("path"), listed)
    verdicts = F.create_map(*[F.lit(x) for pair in listed.items() for x in pair])
    mined = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(F.try_element_at(verdicts, F.col("rule")), mined).alias("verdict"), "confidence"
    )
