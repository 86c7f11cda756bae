"""Rule-based document quality filtering, and blocking of hosts with high failure rates.

Text metrics are computed per row using only built-in functions. Only the metrics are
materialized and shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.documents import site_key, text_or_empty
from uptake.llm.shrinkage import (
    overall_rate,
    estimate_prior_strength,
    posterior_mean_rate,
)
from uptake.operators.skew import left_join_lookup
from uptake.workspace import stored

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
NGRAM_SIZE = 3
# Number of bits needed to hold any array index.
START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and their hosts."""

    min_words: int = 50
    max_repeated_word_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_repeated_line_percent: int = 50
    min_word_length: float = 2.0
    max_word_length: float = 20.0
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether the metrics show that a text is too short or too repetitive."""
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeated_word_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def failed(self) -> Column:
        """Return whether a text's metrics violate any rule."""
        n_words = F.col("n_words")
        word_chars = F.col("word_chars")
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (
                100 * F.col("n_dup_lines")
                > self.max_repeated_line_percent * F.col("n_lines")
            )
            | ~word_chars.between(
                self.min_word_length * n_words, self.max_word_length * n_words
            )
        )


def evaluate_documents(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the text metrics and the document and host check results for each input row.

    A document is `kept` if it passes every rule and its host is not blocked. A null or empty text
    has no words and fails. Documents without a host are evaluated on the document rules alone and
    get a null host failure rate. Duplicate rows are counted separately.
    """
    metrics = stored(compute_text_metrics(docs, host)).withColumns(
        {"base_failed": rules.base_failed(), "rule_failed": rules.failed()}
    )
    host_results = evaluate_hosts(metrics, rules).select(
        site_key("host").alias("site"), "host_failure_rate", "host_blocked"
    )
    evaluated = left_join_lookup(
        metrics.withColumn("site", site_key("host")), host_results, "site", "doc_id"
    )
    evaluated = evaluated.drop("site").fillna(False, "host_blocked")
    return evaluated.withColumn("kept", ~F.col("rule_failed") & ~F.col("host_blocked"))


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rate of `rule_failed` rows per `host`, shrunk towards the overall rate.

    The beta prior is fitted to the per-host counts. A host is blocked if its smoothed rate exceeds
    the threshold, so one bad document doesn't block a small host, but a thousand do.
    """
    host_counts = stored(
        metrics.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("size"), F.count_if("rule_failed").alias("hits"))
    )
    prior_mean = F.lit(overall_rate(host_counts))
    rate = posterior_mean_rate(
        F.col("hits"),
        F.col("size"),
        prior_mean,
        estimate_prior_strength(host_counts, prior_mean),
    )
    return host_counts.select(
        "host",
        F.col("size").alias("n_documents"),
        F.col("hits").alias("n_failed"),
        rate.alias("host_failure_rate"),
        (rate > rules.max_host_failure_rate).alias("host_blocked"),
    )


def compute_text_metrics(docs: DataFrame, host: Column) -> DataFrame:
    """Compute word, symbol, line and repetition counts for each text.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the
    words covered by any word trigram that occurs more than once in the text.
    """
    # Build each array in its own projection so it is evaluated once, not once per element.
    text = F.col("text")
    host = host.cast("string").alias("host")
    tokenized = docs.select("doc_id", host, text_or_empty().alias("text")).withColumns(
        {
            "words": F.array_remove(F.split(text, WHITESPACE_PATTERN), ""),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
            ),
        }
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.octet_length(text)
        - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
    }
    metrics = tokenized.select(
        "doc_id",
        "host",
        *[expr.cast("long").alias(name) for name, expr in count_exprs.items()],
        "words",
        _sorted_ngram_hashes(F.col("words")).alias("hashes"),
    )
    return (
        metrics.withColumn(
            "windows", _sorted_candidate_ngrams(F.col("words"), F.col("hashes"))
        )
        .withColumn("n_repeat_words", _count_repeated_words(F.col("windows")))
        .drop("words", "hashes", "windows")
    )


def _ngram_at(words: Column, start: Column) -> list[Column]:
    return [words[start], *[words[start + offset] for offset in range(1, NGRAM_SIZE)]]


def _sorted_ngram_hashes(words: Column) -> Column:
    """Return sorted n-gram (hash, start) pairs packed as longs, which sort faster than strings."""

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*_ngram_at(words, start)), START_BITS).bitwiseOR(
            start
        )

    last_start = F.size(words) - NGRAM_SIZE
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
        F.array()
    )
    return F.sort_array(F.transform(starts, pack_hash_and_start))


def _sorted_candidate_ngrams(words: Column, hashes: Column) -> Column:
    """Return `words` and `start` for n-grams that share a hash. Only these can be duplicates."""

    def has_duplicate_hash(packed: Column, index: Column) -> Column:
        prev_xor, next_xor = (
            packed.bitwiseXOR(F.get(hashes, index + offset)) for offset in (-1, 1)
        )
        return (F.shiftright(prev_xor, START_BITS) == 0) | (
            F.shiftright(next_xor, START_BITS) == 0
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << START_BITS) - 1).cast("int")
        ngram_text = F.concat_ws(" ", *_ngram_at(words, start))
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    return F.sort_array(F.transform(F.filter(hashes, has_duplicate_hash), unpack_ngram))


def _count_repeated_words(windows: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        prev_ngram = F.get(windows, index - 1)
        next_ngram = F.get(windows, index + 1)
        return (ngram["words"] == prev_ngram["words"]) | (
            ngram["words"] == next_ngram["words"]
        )

    starts = F.filter(windows, is_duplicate)["start"]
    positions = F.transform(
        starts, lambda start: F.array(*[start + n for n in range(NGRAM_SIZE)])
    )
    return F.size(F.array_distinct(F.flatten(positions))).cast("long")
