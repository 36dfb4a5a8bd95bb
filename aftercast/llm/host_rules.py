"""Document-level quality rules and host-level blocking based on failure rates.

The raw failure rate is noisy for hosts with few documents, so rates are smoothed towards a beta
prior fitted across all hosts (empirical Bayes). A host is blocked only if its smoothed rate is
high. Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftercast.llm.frames import evaluate_once, salted_left_join, settle, select_texts

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# Bounds on the prior strength, as an equivalent number of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


class QualityThresholds(NamedTuple):
    """Minimum word count and maximum percentages of repeated words, symbols and duplicate lines."""

    min_words: int = 10
    repeat_percent: int = 20
    symbol_percent: int = 10
    dup_line_percent: int = 30


class BetaPrior(NamedTuple):
    """Failure and pass pseudo-counts added to every host's observed counts."""

    failures: float
    passes: float


def measure_texts(docs: DataFrame, *carried: Column | str) -> DataFrame:
    """Compute quality metrics over each document's full text, without a shuffle.

    ``word_chars`` counts code points in words, ``n_lines`` non-blank lines, ``n_dup_lines``
    non-blank lines that duplicate an earlier one, and ``n_repeat_words`` words covered by 5-grams
    that occur more than once in the document.
    """
    tokenized_df = select_texts(docs, *carried).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
    }
    long_metrics = {name: value.cast("long") for name, value in metrics.items()}
    return tokenized_df.withColumns(long_metrics).drop("text", "words", "lines")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent.

    Most documents have no repeats, so a cheaper hash check runs first. N-gram strings are only
    built for documents with duplicate hashes.
    """

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words, start + offset) for offset in range(WINDOW_WORDS))
        )

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS))
        return F.struct(ngram.alias("words"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(ngrams, i - 1)["words"], F.get(ngrams, i + 1)["words"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.lit(WINDOW_WORDS), start - F.get(starts, i - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    num_ngrams = F.size(words) - WINDOW_WORDS + 1
    ngram_starts = F.sequence(F.lit(0), num_ngrams - 1)
    sorted_ngrams = F.sort_array(F.transform(ngram_starts, build_ngram))
    return (
        F.when(num_ngrams < 2, 0)
        .when(
            F.size(F.array_distinct(F.transform(ngram_starts, hash_ngram)))
            == num_ngrams,
            0,
        )
        .otherwise(
            evaluate_once(
                evaluate_once(sorted_ngrams, find_duplicate_starts), count_covered_words
            )
        )
    )


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to ``host_docs`` and ``host_failures`` by the method of moments.

    The prior mean is the overall failure rate. Its strength is estimated by ANOVA: the less the
    hosts vary beyond sampling noise, the stronger the prior.
    """
    size = F.col("host_docs").cast("double")
    failures = F.col("host_failures").cast("double")
    num_hosts, num_docs, num_failures, sum_sq_sizes, weighted_sq_rates = hosts_df.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(size**2),
        F.sum(failures**2 / size),
    ).first()
    mean = num_failures / num_docs if num_hosts else 0.0
    strength = _WEAKEST_PRIOR
    if 1 < num_hosts < num_docs and 0 < mean < 1:
        ms_between = (weighted_sq_rates - num_failures * mean) / (num_hosts - 1)
        ms_within = (num_failures - weighted_sq_rates) / (num_docs - num_hosts)
        effective_size = (num_docs - sum_sq_sizes / num_docs) / (num_hosts - 1)
        estimate = (
            effective_size * ms_within / (ms_between - ms_within)
            if ms_between > ms_within
            else float("inf")
        )
        strength = min(max(estimate, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return BetaPrior(mean * strength, (1 - mean) * strength)


def evaluate_hosts(
    checked_df: DataFrame, rules: Collection[str], max_failure_rate: float = 0.5
) -> DataFrame:
    """Return each ``host`` with its per-rule failure counts, smoothed rate and ``host_blocked``.

    ``rules`` names boolean columns. A document that fails several counts once in ``host_failures``.
    """
    aggregations = [
        F.count("*").alias("host_docs"),
        F.count_if(reduce(or_, map(F.col, rules))).alias("host_failures"),
        *(F.count_if(rule).alias(f"host_{rule}") for rule in rules),
    ]
    hosts_df = settle(
        checked_df.dropna(subset="host").groupBy("host").agg(*aggregations), "hosts"
    )
    prior = fit_prior(hosts_df)
    rate = (F.col("host_failures") + prior.failures) / (F.col("host_docs") + sum(prior))
    return hosts_df.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def apply_host_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return each document's metrics, ``base_failed``, ``kept``, rule flags and host status.

    A ``too_short`` or ``repetitive`` document fails outright. ``symbol_heavy`` and
    ``duplicate_lines`` only count against the host, since they are normal for occasional tables
    or lyrics. A document is kept unless it fails outright or its host is blocked.

    Empty text has no words and fails. Documents with a null host skip the host check. Values equal
    to a threshold pass. Duplicate rows are each counted and returned, and empty input produces an
    empty result.
    """
    rules = {
        "too_short": F.col("n_words") < limits.min_words,
        "repetitive": _above_percent(
            "n_repeat_words", limits.repeat_percent, "n_words"
        ),
        "symbol_heavy": _above_percent(
            "n_symbols", limits.symbol_percent, "word_chars"
        ),
        "duplicate_lines": _above_percent(
            "n_dup_lines", limits.dup_line_percent, "n_lines"
        ),
    }
    metrics_df = measure_texts(docs, F.col(host).cast("string").alias("host"))
    checked_df = settle(metrics_df.withColumns(rules), "checked")
    hosts_df = evaluate_hosts(checked_df, rules, max_failure_rate)
    joined_df = salted_left_join(checked_df, hosts_df, "host", spread_by="doc_id")
    base_failed = F.col("too_short") | F.col("repetitive")
    host_blocked = F.coalesce("host_blocked", F.lit(False))
    return joined_df.select(
        *metrics_df.drop("host", "n_lines").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~host_blocked).alias("kept"),
        *rules,
        "host",
        "host_failure_rate",
        host_blocked.alias("host_blocked"),
    )


def _above_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * F.col(count_col) > percent * F.col(total_col)
