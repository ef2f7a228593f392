"""Host-level quality rules: a document is judged by its own text and by the company it keeps.

Each text is measured once. Rule failures are added up by host, the failure rates are drawn towards the
corpus by a beta prior fitted to all hosts, so that a host with few documents needs more evidence, and the
hosts' verdicts are joined back to their documents. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.tables import stored

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column, n: int = 8) -> Column:
    """Words inside runs of ``n`` words that the text has twice or more, the first time included."""

    def covered(hashes: Column) -> Column:
        def spread(runs: Column) -> Column:
            same = lambda x, i: x["h"] == F.get(runs, i)["h"]
            found = F.filter(runs, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
            starts = F.array_sort(F.transform(found, lambda x: x["i"]))
            steps = lambda s: F.transform(s, lambda p, j: F.least(F.lit(n), F.coalesce(F.get(s, j + 1) - p, F.lit(n))))
            return F.aggregate(let(starts, steps), F.lit(0).cast("long"), lambda a, x: a + x)

        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(let(runs, spread))

    windows = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - (n - 1)), lambda i: F.xxhash64(F.slice(w, i, n)))
    return let(words, lambda w: F.when(F.size(w) < n, F.lit(0).cast("long")).otherwise(let(windows(w), covered)))


def measures(text: Column) -> Column:
    """The counts the rules look at, as a struct; a null text has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, BLANKS, "")) > 0)
    counts = lambda w, x: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(w).alias("n_repeat_words"),
    )
    return let(words, lambda w: let(lines, lambda x: counts(w, x)))


def host_verdicts(measured: DataFrame, host: str, max_rate: float) -> DataFrame:
    """Per host: documents, failures, the failure rate drawn towards the prior, and whether it is too high.

    The prior is the beta distribution whose mean and spread are those of the hosts' rates (by moments, the
    spread that chance alone gives taken off). Hosts that all fail alike get a strong prior, others a weak one.
    """
    failed = F.col("base_failed") | (F.col("n_symbols") > 0.1 * F.col("word_chars")) | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines"))
    hosts = measured.groupBy(host).agg(F.count("*").alias("n"), F.sum(failed.cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    prior = hosts.agg(
        (F.sum("failures") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("n")).alias("chance")
    )
    noise = F.col("mean") * (1 - F.col("mean"))
    own = F.greatest(F.col("spread") - noise * F.col("chance"), noise / 1000)
    strength = F.coalesce(F.greatest(noise / F.nullif(own, F.lit(0.0)) - 1, F.lit(1.0)), F.lit(1.0))
    shrunk = (F.col("failures") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    hosts = hosts.crossJoin(F.broadcast(prior.select("mean", strength.alias("strength"))))  # one row
    return hosts.select(F.col(host).alias("_host"), shrunk.alias("host_rate"), (shrunk > max_rate).alias("host_failed"))


def host_rules(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """Per document its measures, ``base_failed``, its host's ``host_rate`` and ``kept``.

    A document fails by itself with under 20 words or over 30% of them in repeated runs of eight. One that passes is
    dropped only if its host's shrunk failure rate is above ``max_rate``. Documents without host share one.
    """
    m = docs.select("doc_id", host, measures(F.col("text")).alias("m")).select("doc_id", host, "m.*")
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = stored(m.withColumn("base_failed", base), "host-rules")
    out = measured.join(host_verdicts(measured, host, max_rate), F.col(host).eqNullSafe(F.col("_host")), "left").drop("_host", "n_lines")
    return out.withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
