"""Quality rules over whole texts, kept as a ledger of failure bits.

Each rule is evaluated once per document and its failure stored as one bit,
next to the measurements behind it. A policy is a named, versioned set of rules:
keeping a document is one bitwise test on the stored ledger, so a new policy, or
the effect of dropping a rule, needs no second look at the texts.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. A null text counts as empty: it has no words
and fails ``too_few_words``. Repeated rows each get their own ledger entry.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.columns import free_name

MEASURES = (
    "n_words",  # words
    "word_chars",  # characters in words
    "n_symbols",  # characters out of #*$%&|<>
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words inside three-word runs that the text repeats
    "dup_line_chars",  # characters in those repeated lines
    "n_upper_words",  # words whose letters A-Z are all capitals
)

# A document fails a rule when the condition holds. A rule's position is its
# bit in ``failed_rules``: add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * dup_line_chars > 30 * word_chars",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "100 * n_upper_words > 40 * n_words",
}

# The rules of every version of every policy. Versions in use never change: to
# change a policy, add a version.
POLICIES = {
    "base": {1: ("too_few_words", "repeated_phrases")},
    "strict": {
        1: (
            "too_few_words", "repeated_phrases", "many_symbols", "repeated_lines",
            "odd_word_length", "shouting",
        ),
    },
}

_SPACES = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"


def _repeated_words(words: list[bytes]) -> int:
    """Words covered by a run of three words that occurs twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Pairs are renumbered before the third word joins, so no product overflows.
    _, pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)
    _, runs, counts = np.unique(
        pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True
    )
    repeated = counts[runs] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(repeated)] |= repeated
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = Counter(line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r"))
    repeated = {line: times - 1 for line, times in lines.items() if times > 1}
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, _SPACES))),
        len(data) - len(data.translate(None, _SYMBOLS)),
        sum(repeated.values()),
        _repeated_words(words),
        sum(len(line) * times for line, times in repeated.items()),
        sum(map(bytes.isupper, words)),
    )


def _measures(texts: Column) -> Column:
    def measured(column: pa.Array) -> pa.Array:
        rows = [measure(text) for text in column.to_pylist()]
        values = np.array(rows, np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(v) for v in values.T], list(MEASURES))

    kind = ", ".join(f"{name} bigint" for name in MEASURES)
    # Not deterministic in name only: Spark then never computes it twice.
    return F.arrow_udf(measured, f"struct<{kind}>").asNondeterministic()(texts)


def rule_ledger(docs: DataFrame, text: str = "text", ledger: str = "rule_ledger") -> DataFrame:
    """``docs`` with a last column holding the measurements and ``failed_rules``.

    The column is a struct, named ``ledger`` with underscores added if the
    name is taken.
    """
    name = free_name(docs, ledger)
    measured = docs.withColumn(name, _measures(docs[text]))
    failed = F.lit(0).cast("bigint")
    for bit, condition in enumerate(RULES.values()):
        for measure_name in MEASURES:
            condition = condition.replace(measure_name, f"`{name}`.{measure_name}")
        failed = failed + F.when(F.expr(condition), 1 << bit).otherwise(0)
    return measured.withColumn(name, measured[name].withField("failed_rules", failed))


def write_ledger(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Store the ledger of ``docs``: key, measurements and ``failed_rules``, without the texts."""
    ledger = rule_ledger(docs.select(F.col(key).alias("key"), F.col(text).alias("text")))
    rows = ledger.select(F.col("key").alias(key), f"{ledger.columns[-1]}.*")
    rows.write.mode("errorifexists").parquet(path)


def policy_rules(name: str, version: int | None = None) -> tuple[str, ...]:
    """The rules of a policy's version, by default its newest."""
    versions = POLICIES[name]
    return versions[max(versions) if version is None else version]


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    bits = {rule: 1 << bit for bit, rule in enumerate(RULES)}
    return sum(bits[rule] for rule in set(rules))


def fails(failed_rules: Column, rules: tuple[str, ...]) -> Column:
    """Whether a document fails any of the named rules."""
    return failed_rules.bitwiseAND(F.lit(policy_mask(rules)).cast("bigint")) != 0


def rule_ablation(failed_rules: DataFrame, rules: tuple[str, ...]) -> DataFrame:
    """What each rule of a policy contributes: (rule, failing, only_this_rule).

    ``failed_rules`` is a DataFrame whose first column holds the ledger's
    bits. ``only_this_rule`` counts the documents that the policy would keep
    without the rule. The documents are first counted per combination of bits.
    """
    mask = F.lit(policy_mask(rules)).cast("bigint")
    bits = F.col(failed_rules.columns[0]).bitwiseAND(mask).alias("bits")
    combinations = failed_rules.select(bits).groupBy("bits").count()
    each = F.explode(
        F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).cast("bigint").alias("bit")) for r in rules))
    )
    hit = F.col("bits").bitwiseAND(F.col("each.bit")) != 0
    return (
        combinations.select("bits", "count", each.alias("each"))
        .groupBy(F.col("each.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("each.bit"), F.col("count")).otherwise(0)).alias(
                "only_this_rule"
            ),
        )
    )


def policy_verdicts(ledger: DataFrame, name: str, version: int | None = None) -> DataFrame:
    """A stored ledger with a policy's verdict on each document.

    Adds ``kept``; ``only_rule``, the rule without which the policy would keep the
    document, if there is one; and ``only_rule_docs``, the number of documents
    that this rule alone removes.
    """
    rules = policy_rules(name, version)
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy_mask(rules)).cast("bigint"))
    only = F.coalesce(*(F.when(failed == policy_mask((rule,)), F.lit(rule)) for rule in rules))
    alone = rule_ablation(ledger.select("failed_rules"), rules).select(
        F.col("rule").alias("only_rule"), F.col("only_this_rule").alias("only_rule_docs")
    )
    judged = ledger.withColumns({"kept": failed == 0, "only_rule": only})
    # One row per rule.
    joined = judged.join(F.broadcast(alone), "only_rule", "left")
    return joined.select(*ledger.columns, "kept", "only_rule", "only_rule_docs")
