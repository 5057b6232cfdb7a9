"""Quality filtering by weak supervision.

A handful of rules look at a text and vote *good*, *bad* or abstain. No rule
has to pass on its own: expectation-maximisation estimates from the votes of
the whole collection how accurate each rule is, and a text is kept when the
posterior probability that it is good reaches one half.

Defined results: a null text counts as empty; a text without words is
rejected by the minimum length; an empty table gives an empty result.
Repeated rows are judged alike. Words are runs of characters other than
space, tab, newline, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolbook.session import stable

MIN_WORDS = 50
MAX_REPEATED_SHARE = 50  # percent of the words

#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "with", "it", "as", "on", "be",
    "le", "la", "les", "des", "et", "en", "un", "du", "que", "pour", "dans", "qui", "par", "sur",
    "der", "die", "das", "und", "ist", "nicht", "mit", "von", "den", "zu", "ein", "für", "auf",
    "el", "los", "las", "de", "y", "con", "no", "una", "por", "su", "para", "al", "se",
]

RULES = ("symbols", "repetition", "lines", "capitals", "exclamation", "function_words", "word_length")


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more.

    Windows are compared by their 64-bit hash. Sorting them brings equal ones
    together, so the cost stays near linear for very long texts.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def in_ranked(r: Column) -> Column:
            twice = F.filter(r, lambda s, k: F.coalesce(
                (F.get(r, k + 1)["h"] == s["h"]) | ((k > 0) & (F.get(r, F.greatest(k - 1, F.lit(0)))["h"] == s["h"])),
                (k > 0) & (F.get(r, F.greatest(k - 1, F.lit(0)))["h"] == s["h"])))
            places = F.flatten(F.transform(twice, lambda s: F.array(s["i"], s["i"] + 1, s["i"] + 2)))
            return F.size(F.array_distinct(places))

        return _let(ranked, in_ranked)

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_signals(text: Column) -> Column:
    """A struct of the counts that the rules look at."""
    whole = F.coalesce(text, F.lit(""))

    def measure(words: Column) -> Column:
        joined = F.array_join(words, "")
        lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\r\x0b\x0c"))) > 0)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.length(F.regexp_replace(whole, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
            F.length(F.regexp_replace(whole, r"[^!]+", "")).cast("long").alias("n_exclamations"),
            F.size(F.array_intersect(words, F.array(*map(F.lit, FUNCTION_WORDS)))).cast("long").alias("n_function_words"),
        )

    return _let(F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), ""), measure)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on the signal columns: 1 good, -1 bad, 0 abstains.

    A rule that knows one kind of junk says nothing about texts free of it.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))

    def vote(bad: Column, good: Column | None = None) -> Column:
        votes = F.when(bad, -1)
        return (votes if good is None else votes.when(good, 1)).otherwise(0)

    symbols, length = F.col("n_symbols") / words, chars / words
    return {
        "symbols": vote(symbols > 0.15, symbols < 0.05),
        "function_words": vote(F.col("n_function_words") < 2, F.col("n_function_words") > 7),
        "repetition": vote(F.col("n_repeat_words") / words > 0.3),
        "lines": vote(F.col("n_dup_lines") / lines > 0.3),
        "capitals": vote(F.col("n_capitals") / chars > 0.4),
        "exclamation": vote(F.col("n_exclamations") / words > 0.15),
        "word_length": vote((length < 2.5) | (length > 12)),
    }


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of *good*: a prior and, for each rule, what each of its votes
    adds, keyed by the vote."""

    prior: float
    weights: tuple[dict[int, float], ...]

    def log_odds(self, votes: list[Column]) -> Column:
        total = F.lit(self.prior)
        for vote, w in zip(votes, self.weights, strict=True):
            total = total + F.when(vote == 1, w[1]).when(vote == -1, w[-1]).otherwise(w[0])
        return total


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], n_rules: int, rounds: int = 50) -> VoteModel:
    """Expectation-maximisation over vote patterns and how often each occurs.

    The patterns are a complete summary of the collection: there are at most
    3 ** n_rules of them, whatever its size. For good and for bad texts, each
    rule has its own chances to vote good, bad or not at all. The start trusts
    every rule alike, and a vote never counts against its own side, so a rule
    can lose its say but not turn round.
    """
    trust = math.log(4)
    model = VoteModel(0.0, ({1: trust, 0: 0.0, -1: -trust},) * n_rules)
    for _ in range(rounds):
        mass = [1.0, 1.0]  # of good and of bad texts
        seen = [{v: [1.0, 1.0] for v in (1, 0, -1)} for _ in range(n_rules)]
        for votes, n in patterns:
            odds = model.prior + sum(w[v] for v, w in zip(votes, model.weights, strict=True))
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
            for side, share in enumerate((n * p, n * (1 - p))):
                mass[side] += share
                for k, v in enumerate(votes):
                    seen[k][v][side] += share
        weights = []
        for s in seen:
            w = {v: math.log(g / (mass[0] + 2)) - math.log(b / (mass[1] + 2)) for v, (g, b) in s.items()}
            weights.append({1: max(0.0, w[1]), 0: w[0], -1: min(0.0, w[-1])})
        model = VoteModel(math.log(mass[0] / mass[1]), tuple(weights))
    return model


def _judged(signals: DataFrame) -> DataFrame:
    """``signals`` with ``base_failed``, ``p_good`` and ``kept``."""
    votes = list(rule_votes().values())
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    found = signals.where(~failed).groupBy(*(v.alias(f"v{k}") for k, v in enumerate(votes))).count().collect()
    model = fit_votes([(tuple(r[:-1]), r[-1]) for r in found], len(votes))
    return (signals.withColumn("base_failed", failed)
            .withColumn("p_good", 1 / (1 + F.exp(-model.log_odds(votes))))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (columns ``doc_id``, ``text``): the counts,
    ``base_failed``, ``p_good`` and ``kept``.

    The counts are stored once, without the texts, since both the vote model
    and the verdicts read them.
    """
    return _judged(stable(docs.select("doc_id", text_signals(F.col("text")).alias("s")).select("doc_id", "s.*")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with their own columns."""
    signals = stable(docs.select(F.struct("*").alias("row"), text_signals(F.col("text")).alias("s")).select("row", "s.*"))
    return _judged(signals).where("kept").select("row.*")
