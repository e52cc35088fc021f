"""Quality rules for documents and for the hosts that they come from.

A document fails by itself if it is very short or mostly repeats itself. The
failures of a host's documents are then added up, its failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to them, and the
documents of hosts with a high rate go as well. Everything runs as built-in
column expressions; only counts per host are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import covered, grams, hashes, let, words
from marketlens.operators.core import broadcast_if_small
from marketlens.session import reliable_checkpoint

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_HOST_FAILURE = 0.5


def repeated_words(items: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside runs of ``window`` words that occur twice or more in the array."""

    def from_runs(runs: Column) -> Column:
        in_order = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(
            let(in_order, lambda s: let(F.sort_array(_repeated(s)), lambda at: covered(at, window)))
        )

    return let(hashes(items), lambda h: let(grams(h, window), from_runs))


def _repeated(runs: Column) -> Column:
    """Positions of the runs that share their hash with a neighbour in hash order."""
    same = F.filter(
        runs,
        lambda r, i: (F.get(runs, i + 1)["h"] == r["h"]) | (F.when(i > 0, F.get(runs, i - 1)["h"]) == r["h"]),
    )
    return F.transform(same, lambda r: r["at"])


def measure_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the figures that the rules use to every document.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long) and
    base_failed; columns of these names are replaced. A null text counts as an
    empty one: all figures are 0 and it fails. Rows are judged one by one, so
    repeated rows get equal figures and an empty table stays empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    figures = let(
        words(F.col(text)),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    measured = docs.withColumns({
        "__figures": figures,
        "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
    }).withColumns({name: F.col("__figures")[name] for name in ("n_words", "word_chars", "n_repeat_words")})
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return measured.withColumn("base_failed", failed).drop("__figures")


def host_failure_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failed, and the failure rate under an empirical beta prior.

    The prior's mean is the rate of all documents and its weight follows from
    how much the hosts' rates differ beyond chance (method of moments), so a
    host with few documents stays near the mean. Documents without a host are
    left out.
    """
    hosts = (
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    )
    hosts = reliable_checkpoint(hosts)  # the documents are measured once for it
    rate = F.col("failed") / F.col("documents")
    n, failed, squares, spread, k = hosts.agg(
        F.coalesce(F.sum("documents"), F.lit(0)),
        F.coalesce(F.sum("failed"), F.lit(0)),
        F.coalesce(F.sum(F.col("documents").cast("double") ** 2), F.lit(0.0)),
        F.coalesce(F.sum(F.col("documents") * rate * rate), F.lit(0.0)),
        F.count("*"),
    ).first()
    mean = failed / n if n else 0.0
    weight = prior_weight(n, squares, k, mean, spread - n * mean * mean)
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("documents") + weight))


def prior_weight(n: int, squares: float, hosts: int, mean: float, spread: float) -> float:
    """The beta prior's weight in documents, from the spread of host rates around their mean.

    ``spread`` is the sum of documents * (rate - mean)^2. Chance alone gives
    (hosts - 1) * mean * (1 - mean); what exceeds it is the variance of the
    hosts' true rates. Kept between 1 and 1000 documents.
    """
    chance = mean * (1 - mean)
    room = n - squares / n if n else 0.0
    variance = (spread - (hosts - 1) * chance) / (room - (hosts - 1)) if room > hosts - 1 else 0.0
    return min(1000.0, max(1.0, chance / variance - 1)) if variance > 0 else 1000.0


def judge_documents(measured: DataFrame, host: str = "source", max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Add host_failed and kept to measured documents.

    A host fails if its shrunk failure rate is above ``max_host_failure``; all
    its documents go. A document without a host is judged by itself alone.
    """
    failing = host_failure_rates(measured, host).where(F.col("rate") > max_host_failure)
    failing = broadcast_if_small(failing.select(F.col("host").alias("__host"), F.lit(True).alias("__failing")))
    joined = measured.join(failing, measured[host] == F.col("__host"), "left")
    return (
        joined.withColumn("host_failed", F.coalesce("__failing", F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
        .drop("__host", "__failing")
    )
