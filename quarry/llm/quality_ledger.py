"""Quality rules as a ledger: evaluate every rule once, decide by policy afterwards.

:func:`ledger` measures each document and stores one bit per rule it fails.  A
policy is a named, versioned list of rules; applying it is a bitwise test on
the stored bits (:func:`apply_policy`), and :func:`ablation` tells what each
rule costs from counts per bit pattern, without reading a text again.

Words are runs of characters other than ASCII white space.  A null text has no
words and fails ``few_words``.  Only DataFrame functions are used; all work on
a text happens inside its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stutters", "n_repeat_words")

#: Each rule is the condition on the measures under which a document fails it.
#: A rule's position is its bit, so rules are only ever appended.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "stutter": "100 * n_stutters > 20 * n_words",
}

#: Policies by version; a published version is never changed.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "repeated_lines", "many_symbols", "short_words", "long_words",
           "stutter"),
}


def _pairs(hashes: str, step: int) -> Column:
    """Hashes of twice the span: each element combined with the one ``step`` places on."""
    h = F.col(hashes)
    n = F.greatest(F.size(h) - step, F.lit(0))
    return F.zip_with(F.slice(h, F.lit(1), n), F.slice(h, F.lit(step + 1), n), lambda a, b: F.xxhash64(a, b))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of :data:`MEASURES` to ``docs``.

    ``n_repeat_words`` counts the words inside windows of eight words that
    occur at least twice in the text.  Windows are compared by 64-bit hashes,
    built by pairing hashes of one, two and four words.  Only texts that hold
    a repeated window sort theirs.  ``n_stutters`` counts words equal to the
    word before them.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("__words", F.array_remove(F.split(body, SPACE + "+"), ""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = out.select(
        "*",
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("__lines"),
        F.transform("__words", lambda w: F.xxhash64(w)).alias("__h1"),
    )
    out = out.select(
        "*",
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(F.zip_with(F.slice("__h1", 2, F.size("__h1")), "__h1", lambda a, b: a == b), lambda same: same))
        .cast("long")
        .alias("n_stutters"),
        _pairs("__h1", 1).alias("__h2"),
    ).drop("__lines", "__h1", "__words")
    out = out.withColumn("__h4", _pairs("__h2", 2)).drop("__h2")
    out = out.withColumn("__h8", _pairs("__h4", 4)).drop("__h4")

    placed = F.sort_array(F.transform("__h8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.size(F.array_distinct("__h8")) < F.size("__h8")
    out = out.withColumn("__placed", F.when(twice, placed)).drop("__h8")
    p, n = F.col("__placed"), F.size("__placed") - 1
    equal = F.zip_with(
        F.slice(p, F.lit(1), n),
        F.slice(p, F.lit(2), n),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")),
    )
    starts = F.when(p.isNotNull(), F.sort_array(F.array_distinct(F.flatten(equal))))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(
            (i + WINDOW).alias("end"), (acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).alias("n")
        ),
        lambda acc: acc["n"].cast("long"),
    )
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("__placed")


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measures and ``failures``: bit i is set if the document fails rule i.

    Columns of ``docs`` that have these names are replaced.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    # Spark copies what a column is made of into every filter on it, here many times over.
    # It doesn't do so if the column depends on the partition, so the rules run once.
    failures = failures.bitwiseOR(F.spark_partition_id() * 0)
    return measure(docs.drop(*MEASURES, "failures"), text).withColumn("failures", failures.cast("long"))


def passes(policy: str) -> Column:
    """Whether the stored ``failures`` satisfy a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def apply_policy(ledgered: DataFrame, policy: str) -> DataFrame:
    """The documents of a ledger that a policy keeps."""
    return ledgered.filter(passes(policy))


def ablation(ledgered: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents that only this rule rejects.

    Documents are first counted per bit pattern, of which there are at most
    2 to the number of rules.
    """
    patterns = ledgered.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy))).alias("failed")).count()
    bits = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit")) for r in POLICIES[policy]]
    )
    return (
        patterns.select("failed", "count", F.explode(bits).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("fail"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this_rule"),
        )
    )
