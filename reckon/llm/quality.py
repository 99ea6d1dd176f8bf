"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for every text.  The ledger keeps the
measurements and one bit for each failed rule.  A policy is a versioned set of
rules; applying one, or asking what a rule costs, reads the ledger's bits and
never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.texts import SPACES, whole_text, words_of

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements; a text fails where it holds."""

    name: str
    fails: str


# The place of a rule is its bit in the ledger: add new rules at the end.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("mostly_symbols", "4 * n_symbols > word_chars"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("unlikely_word_length", "word_chars < 2 * n_words or word_chars > 40 * n_words"),
)
BASE_RULES = ("too_few_words", "repeated_phrases")
POLICIES = {
    "v1": BASE_RULES,
    "v2": BASE_RULES + ("mostly_symbols", "repeated_lines", "unlikely_word_length"),
}


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as one row of measurements each.

    n_words; word_chars, the code points in words; n_symbols; n_lines, the
    lines with a word; n_dup_lines, those equal to an earlier line;
    n_repeat_words, the words inside a window of three words that occurs twice
    or more in the text.  A null or empty text measures 0 throughout.

    Windows are compared by a 64-bit hash.  They are sorted by hash and position,
    which puts equal windows side by side in reading order.
    """
    text = whole_text()
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0)
    split = docs.select(
        "doc_id",
        words_of(text).alias("words"),
        lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        "doc_id", "n_symbols", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    measures = ("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")
    hashed = counted.select(
        *measures,
        F.expr(
            f"""sort_array(transform(slice(words, 1, greatest(size(words) - {WINDOW - 1}, 0)), (word, i) ->
                named_struct('hash', xxhash64(word, get(words, i + 1), get(words, i + 2)), 'place', cast(i as bigint))))"""
        ).alias("windows"),
    )
    repeated = hashed.select(
        *measures,
        F.expr(
            """sort_array(transform(filter(windows, (x, i) ->
                    x.hash = get(windows, i - 1).hash or x.hash = get(windows, i + 1).hash),
                x -> x.place))"""
        ).alias("starts"),
    )
    return repeated.select(
        *measures,
        F.expr(
            f"""aggregate(starts, named_struct('words', 0L, 'last', {-WINDOW}L),
                (seen, start) -> named_struct('words', seen.words + least({WINDOW}L, start - seen.last), 'last', start),
                seen -> seen.words)"""
        ).alias("n_repeat_words"),
    )


def ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measurements of every text with ``failed_bits``: bit i is set where rule i fails."""
    bits = F.lit(0).cast("long")
    for place, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << place)).otherwise(F.lit(0)).cast("long"))
    return measure(docs).withColumn("failed_bits", bits)


def policy_mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules; an unknown name is an error."""
    places = {rule.name: place for place, rule in enumerate(rules)}
    return sum(1 << places[name] for name in names)


def apply_policy(entries: DataFrame, version: str, policies: dict = POLICIES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger entries with ``kept``: no rule of the policy version fails."""
    mask = policy_mask(policies[version], rules)
    return entries.withColumn("kept", F.col("failed_bits").bitwiseAND(F.lit(mask)) == 0)


def ablation(entries: DataFrame, version: str, policies: dict = POLICIES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each rule of a policy: texts it fails, and texts that would return without it.

    Entries are first summed by their bits, so the table that is compared with
    the rules has at most one row for each combination of failures.
    """
    mask = policy_mask(policies[version], rules)
    patterns = entries.groupBy(F.col("failed_bits").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    each = F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(policy_mask((name,), rules)).cast("long").alias("bit"))
        for name in policies[version]
    ])
    return (
        patterns.select("bits", "n", F.inline(each))
        .groupBy("rule")
        .agg(
            F.sum(F.when(F.expr("bits & bit != 0"), F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.expr("bits = bit"), F.col("n")).otherwise(0)).alias("failed_alone"),
        )
    )
