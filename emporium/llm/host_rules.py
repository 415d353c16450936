"""Quality rules for documents, made stricter for hosts whose documents often fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm import text_rules as rules
from emporium.llm.staging import written
from emporium.operators.lookup import bounded_broadcast

FEWEST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
MOST_SYMBOLS = 10  # percent of the characters in words
HOST_LIMIT = 0.5  # shrunk failure rate from which a host is distrusted


def with_metrics(docs: DataFrame) -> DataFrame:
    """(row, host, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, failed).

    ``row`` holds all columns of ``docs``, whatever their names.  ``base_failed``
    marks documents that no host can redeem; ``failed`` also counts documents
    of many symbols or repeated lines.
    """
    text = F.col("row.text")
    return (docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
            .select("row", F.col("row.source").alias("host"), rules.word_count(text).alias("n_words"),
                    rules.word_chars(text).alias("word_chars"), rules.symbol_count(text).alias("n_symbols"),
                    rules.repeated_lines(text).alias("n_dup_lines"), rules.repeated_words(text).alias("n_repeat_words"))
            .withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS)
                        | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
            .withColumn("failed", F.col("base_failed") | (F.col("n_dup_lines") > 0)
                        | (100 * F.col("n_symbols") > MOST_SYMBOLS * F.col("word_chars"))))


def host_rates(metrics: DataFrame) -> DataFrame:
    """(host, documents, failures, failure_rate) with rates shrunk by an empirical beta prior.

    The prior's mean is the failure rate over all hosts; its strength follows
    from how much more the hosts' rates vary than chance explains (method of
    moments).  A host of few documents thus stays near the overall rate.
    Documents without a host count for none.
    """
    hosts = (metrics.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("documents"), F.sum(F.col("failed").cast("long")).alias("failures")))
    prior = _prior(hosts)
    return hosts.withColumn("failure_rate", (F.col("failures") + prior[0]) / (F.col("documents") + prior[0] + prior[1]))


def _prior(hosts: DataFrame) -> tuple[float, float]:
    """Alpha and beta from one row of sums over the hosts."""
    n, f = F.col("documents"), F.col("failures")
    count, total, failed, squares = hosts.agg(F.count("*"), F.sum(n), F.sum(f), F.sum(f * f / n)).first()
    if not total:
        return 1.0, 1.0
    mean = min(max(failed / total, 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean)
    # Between-host share of the variance, weighted by the hosts' documents.
    between = max(0.0, (squares - total * mean * mean - (count - 1) * chance) / total)
    strength = min(1e6, max(1.0, chance / between - 1)) if between else 1e6
    return mean * strength, (1 - mean) * strength


def judge(docs: DataFrame, metrics: DataFrame | None = None) -> DataFrame:
    """Add the host's ``failure_rate`` and the verdict ``kept`` to the metrics of ``docs``.

    A document is rejected if it fails a base rule, or if its host is distrusted
    and it fails any rule.  Documents that pass every rule always stay.

    ``docs`` needs ``text`` and ``source``.  A null text has no words and fails;
    a null source is no host, so only the base rules apply; repeated rows count
    as often as they occur; an empty table gives no rows.  Hosts are joined by
    broadcast only if a count shows that they are few.
    """
    metrics = with_metrics(docs) if metrics is None else metrics
    rates = host_rates(metrics).select(F.col("host").alias("rated_host"), "failure_rate")
    joined = metrics.join(bounded_broadcast(rates), F.col("host") == F.col("rated_host"), "left").drop("rated_host")
    return joined.withColumn("kept", _kept(F.col("failure_rate")))


def _kept(rate: Column) -> Column:
    return ~F.col("base_failed") & ~(F.col("failed") & (F.coalesce(rate, F.lit(0.0)) >= HOST_LIMIT))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with the columns of ``docs``.

    The metrics are written beside the documents first: hosts and verdicts both need them.
    """
    return judge(docs, written(with_metrics(docs), "host-metrics")).where("kept").select("row.*")
