"""Quality rules as a short-circuit cascade, in built-in Spark expressions.

Each rule's cost and selectivity are estimated on a sample, and the rules are
ordered by how much they reject for their cost.  A document is tested until
the first rule rejects it, so costly rules see few documents.  The order never
changes which documents are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.llm.samples import hashed_sample

SPACE = r"[ \t-\r]+"
#: Words of the windows that are compared within a text.
WINDOW = 8


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for all its uses.

    Lambdas read a bound value; a plain column could be computed anew for each
    element once the optimizer merges projections or pushes filters down.
    """
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """Words in windows that occur twice or more.  Only texts that have such a
    window pay for the sort that finds them all."""
    windows = F.when(
        F.size(words) >= WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice(words, i, WINDOW)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def starts(ordered: Column) -> Column:
        equal = lambda w, i: F.coalesce(w["hash"] == F.get(ordered, i)["hash"], F.lit(False))
        kept = F.filter(ordered, lambda w, i: equal(w, i - 1) | equal(w, i + 1))
        return F.array_sort(F.transform(kept, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        reach = lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)))
        return F.aggregate(F.transform(at, reach), F.lit(0), lambda total, n: total + n)

    pairs = lambda hashes: F.array_sort(
        F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    )
    return _with(
        windows,
        lambda hashes: F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            _with(pairs(hashes), lambda ordered: _with(starts(ordered), covered)),
        ).otherwise(0),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``body`` (the text, null as empty) and its counts.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, any of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words in windows of 8 words that the text holds twice
    or more, first ones included.
    """
    body = F.coalesce("text", F.lit(""))
    words = F.filter(F.split("body", SPACE), lambda w: w != "")
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    by_words = _with(
        words,
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"), _repeated_words(w).cast("bigint").alias("n_repeat_words")
        ),
    )
    copies = _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return (
        docs.select("doc_id", body.alias("body"))
        .withColumn("by_words", by_words)
        .select(
            "doc_id",
            "body",
            "by_words.n_words",
            F.length(F.regexp_replace("body", SPACE, "")).cast("bigint").alias("word_chars"),
            F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
            copies.cast("bigint").alias("n_dup_lines"),
            "by_words.n_repeat_words",
        )
    )


@dataclass
class Rule:
    """A reason to reject a document, over the columns of ``text_statistics``.

    ``per_char`` is what testing a character of the text costs, in units of one
    comparison of two counts: about 1 for splitting a text, 5 for a simple
    pattern and 10 for one that collects its matches.
    """

    rejects: Callable[[], Column]
    per_char: int = 0


RULES = {
    "many symbols": Rule(lambda: 10 * F.col("n_symbols") > F.col("word_chars")),
    "words too short or long": Rule(lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words"))),
    "repeated lines": Rule(
        lambda: (F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") * 3 > F.size(F.split("body", "\n"))), 1
    ),
    "mostly capitals": Rule(
        lambda: 2 * F.length(F.regexp_replace("body", r"[^\p{Lu}]+", "")) > F.col("word_chars"), 5
    ),
    "few words with letters": Rule(
        lambda: 5 * F.size(F.regexp_extract_all("body", F.lit(r"[^ \t-\r]*\p{L}[^ \t-\r]*"), F.lit(0)))
        < 4 * F.col("n_words"),
        10,
    ),
}


def order_rules(sample: DataFrame, rules: dict[str, Rule]) -> list[str]:
    """Rule names by rejections for their cost on ``sample``, the best first.

    Costs are counted, not timed, so equal samples give equal orders.  Rules
    that reject nothing come last, the cheapest of them first.
    """
    rejected = [F.count_if(rule.rejects()) for rule in rules.values()]
    chars, rows, *found = sample.agg(F.sum(F.length("body")), F.count("*"), *rejected).first()
    costs = {name: rows + rule.per_char * (chars or 0) for name, rule in rules.items()}
    gains = {name: n / max(1, costs[name]) for name, n in zip(rules, found)}
    return sorted(rules, key=lambda name: (-gains[name], costs[name], name))


def first_failed(rules: dict[str, Rule], order: list[str]) -> Column:
    """Name of the first rule that rejects a row, null if none does.

    Rules after it are not evaluated for that row.
    """
    verdict = F.lit(None).cast("string")
    for name in reversed(order):
        verdict = F.when(rules[name].rejects(), F.lit(name)).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, sample_rows: int = 2_000) -> DataFrame:
    """Statistics of every row's whole text and the verdict of the cascade.

    Returns ``doc_id``, the columns of ``text_statistics`` without ``body``,
    ``base_failed`` (under 20 words, or over 30 % of the words in repeated
    windows), ``kept`` and ``failed_rule``, null for kept rows and for those
    that ``base_failed``.  Only ``doc_id`` and ``text`` are read.  Null texts
    count as empty and fail; repeated rows give repeated results.

    Up to ``sample_rows`` rows serve to order the rules, and for nothing else.
    """
    order = order_rules(text_statistics(hashed_sample(docs.select("doc_id", "text"), sample_rows)), RULES)
    few = F.col("n_words") < 20
    repeats = 100 * F.col("n_repeat_words") > 30 * F.col("n_words")
    return (
        text_statistics(docs)
        .withColumn("base_failed", few | repeats)
        .withColumn("failed_rule", F.when(~F.col("base_failed"), first_failed(RULES, order)))
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
        .drop("body")
    )
