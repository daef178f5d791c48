"""Document quality from rules that vote, weighted by how reliable they prove to be.

Each rule looks at one trait of a text and votes good, votes bad or abstains.  How
often it is right is unknown, as no document is labelled.  Expectation-maximisation
estimates it from where the rules agree: given the accuracies, each pattern of votes has a
probability of being a good document; given those probabilities, each rule has accuracies.
Documents are then kept by that probability, so one doubtful trait no longer
costs a document its place, as it would if every rule had to pass.

Only patterns of votes and their counts enter the estimation: at most three to the power of
the number of rules, whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.session import written

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: A word of letters, with hyphens or apostrophes inside and ordinary punctuation around.
PLAIN_WORD = (r"(?<![^\x20\x09-\x0D])[\"'(«„“¿¡]?[\p{L}\p{M}]+(?:['’-][\p{L}\p{M}]+)*+"
              r"[.,;:!?…)\"'»“”]*+(?![^\x20\x09-\x0D])")
WINDOW = 5
#: Texts outside these bounds fail whatever the rules say.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: Texts this short show most traits by chance: the rules on shares abstain.
FEW_WORDS = 20
GOOD, BAD, ABSTAIN = 1, 0, 2
KEPT_FROM = 0.5
#: Estimation starts from rules that rarely accuse a good document, while a bad one shows each fault only now
#: and then: the probabilities of a good vote on either.  It ends when no probability moves by more than SETTLED.
FIRST_ACCURACY = (0.98, 0.8)
SETTLED = 1e-4
MOST_STEPS = 500


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also inside other lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def count_of(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _windows(words: Column, form: Callable[[Column], Column]) -> Column:
    """``form`` of each window of ``WINDOW`` words; the array has at least that many."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda at: form(F.slice(words, at, WINDOW)))


def _covered(starts: Column) -> Column:
    """Words inside windows that begin at the ascending ``starts``."""
    step = lambda k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k) - F.get(starts, k - 1), F.lit(WINDOW)))
    return F.aggregate(F.sequence(F.lit(1), F.size(starts)), F.lit(0), lambda total, k: total + step(k))


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found more than once in the array.

    Windows with distinct hashes are distinct, which settles most texts.  Otherwise
    the windows themselves are sorted, and equal neighbours are repeats.
    """
    hashes = _windows(words, F.xxhash64)
    places = F.sort_array(F.transform(_windows(words, lambda w: w), lambda w, at: F.struct(w.alias("words"), at.alias("at"))))

    def repeats(sorted_places: Column) -> Column:
        same = lambda one, k: F.coalesce(one["words"] == F.get(sorted_places, k)["words"], F.lit(False))
        found = F.filter(sorted_places, lambda one, k: same(one, k - 1) | same(one, k + 1))
        return F.sort_array(F.transform(found, lambda one: one["at"]))

    count = lambda starts: F.when(F.size(starts) > 0, _covered(starts)).otherwise(0)
    return (F.when(F.size(words) < WINDOW, 0)
            .when(_let(hashes, lambda h: F.size(F.array_distinct(h)) == F.size(h)), 0)
            .otherwise(_let(_let(places, repeats), count)))


def with_traits(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the struct ``traits``: counts of words, characters and repeats in the whole text.

    A null text has no words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    split = docs.withColumn("__words", words).withColumn("__lines", lines)
    counts = {
        "n_words": F.size("__words"),
        "word_chars": F.char_length(F.translate(text, SPACES, "")),
        "n_symbols": count_of(text, SYMBOLS),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": repeated_words(F.col("__words")),
        "n_upper": F.char_length(F.regexp_replace(text, r"\P{Lu}+", "")),
        "n_letters": F.char_length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
        "n_letter_words": F.regexp_count(text, F.lit(r"\p{L}[^\x20\x09-\x0D]*+")),
        "n_plain_words": F.regexp_count(text, F.lit(PLAIN_WORD)),
        "n_exclaimed": count_of(text, "!！"),
        "n_stops": count_of(text, ".!?。！？।؟"),
    }
    return split.withColumn("traits", F.struct(*(c.cast("long").alias(k) for k, c in counts.items()))).drop("__words", "__lines")


def _below(share: Column, good: float, bad: float) -> Column:
    """Good up to ``good``, bad from ``bad``; in between, or if the share is null, the rule abstains."""
    return F.when(share <= good, GOOD).when(share >= bad, BAD).otherwise(ABSTAIN)


def _above(share: Column, good: float, bad: float) -> Column:
    """Good from ``good`` on, bad up to ``bad``; otherwise the rule abstains."""
    return F.when(share >= good, GOOD).when(share <= bad, BAD).otherwise(ABSTAIN)


def rules(t: Column) -> dict[str, Column]:
    """Each rule's vote from the traits ``t``."""
    words = F.when(t["n_words"] >= FEW_WORDS, t["n_words"])
    length = t["word_chars"] / words
    sentence = words / F.greatest(t["n_stops"], F.lit(1))
    return {
        "symbols": _below(t["n_symbols"] / words, 0.02, 0.1),
        "capitals": _below(t["n_upper"] / F.when(words.isNotNull(), t["word_chars"]), 0.2, 0.5),
        "exclamations": _below(t["n_exclaimed"] / words, 0.03, 0.2),
        "letters": _above(t["n_letters"] / F.when(words.isNotNull(), t["word_chars"]), 0.8, 0.65),
        "words without letters": _above(t["n_letter_words"] / words, 0.9, 0.7),
        "plain words": _above(t["n_plain_words"] / words, 0.8, 0.5),
        "repeated words": _below(t["n_repeat_words"] / words, 0.05, 0.2),
        "repeated lines": _below(t["n_dup_lines"] / F.when(t["n_lines"] >= 5, t["n_lines"]), 0.1, 0.3),
        "word length": F.when(length.between(3, 10), GOOD).when((length < 2) | (length > 15), BAD).otherwise(ABSTAIN),
        "sentences": F.when(sentence.between(4, 60), GOOD).when((sentence < 2) | (sentence > 200), BAD).otherwise(ABSTAIN),
    }


def weights(share: float, accuracy: list[tuple[float, float]]) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good document before any vote, and what each rule's vote adds to them.

    ``accuracy`` holds per rule the probabilities that it votes good on a good and on a bad document.
    """
    return math.log(share / (1 - share)), [
        {GOOD: math.log(a / b), BAD: math.log((1 - a) / (1 - b)), ABSTAIN: 0.0} for a, b in accuracy]


def estimate(patterns: list[tuple[list[int], int]], n_rules: int) -> tuple[float, list[tuple[float, float]]]:
    """Share of good documents and the accuracies of the rules, from vote patterns and their counts.

    Each count starts with one vote of either kind, so that a rule which always
    agrees or never votes still has a finite weight.
    """
    share, accuracy = 0.5, [FIRST_ACCURACY] * n_rules
    for _ in range(MOST_STEPS):
        base, added = weights(share, accuracy)
        total, good = 2.0, 1.0
        counts = [[1.0, 2.0, 1.0, 2.0] for _ in range(n_rules)]  # good votes and all votes on good, then on bad documents
        for votes, n in patterns:
            p = 1 / (1 + math.exp(-(base + sum(w[v] for w, v in zip(added, votes)))))
            total, good = total + n, good + n * p
            for c, v in zip(counts, votes):
                if v != ABSTAIN:
                    c[1], c[3] = c[1] + n * p, c[3] + n * (1 - p)
                    if v == GOOD:
                        c[0], c[2] = c[0] + n * p, c[2] + n * (1 - p)
        before = [share, *(p for pair in accuracy for p in pair)]
        share, accuracy = good / total, [(c[0] / c[1], c[2] / c[3]) for c in counts]
        if max(abs(a - b) for a, b in zip(before, [share, *(p for pair in accuracy for p in pair)])) < SETTLED:
            break
    return share, accuracy


def good_probability(votes: Column, share: float, accuracy: list[tuple[float, float]]) -> Column:
    """Posterior probability that a document with these votes is good."""
    odds, added = weights(share, accuracy)
    odds = F.lit(odds)
    for r, w in enumerate(added):
        vote = F.get(votes, F.lit(r))
        odds = odds + F.when(vote == GOOD, w[GOOD]).when(vote == BAD, w[BAD]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def verdicts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """A verdict on each document: ``traits``, ``votes`` (a vote per rule), ``p_good``, ``base_failed`` and ``kept``.

    One row per input row, repeated rows included, with all its columns but the text, which
    need not be stored again.  Texts under ``LEAST_WORDS`` words, null and empty ones
    among them, or with too many repeated words fail outright, but their votes count in the
    estimation.  A text on which all rules abstain gets the share of good documents.
    An empty table gives no rows.
    """
    t = F.col("traits")
    failed = (t["n_words"] < LEAST_WORDS) | (100 * t["n_repeat_words"] > MOST_REPEATED_PERCENT * t["n_words"])
    voted = written(with_traits(docs, text_col).withColumn("votes", F.array(*rules(t).values()))
                    .withColumn("base_failed", failed).drop(text_col), "votes")
    # At most three to the power of the number of rules, whatever the size of the corpus.
    patterns = [(r["votes"], r["count"]) for r in voted.groupBy("votes").count().collect()]
    share, accuracy = estimate(patterns, len(rules(t)))
    return (voted.withColumn("p_good", good_probability(F.col("votes"), share, accuracy))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= KEPT_FROM)))


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repeat counts of every document, and whether it is worth keeping."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return verdicts(docs.select("doc_id", "text")).select(
        "doc_id", "traits.n_words", "traits.word_chars", "traits.n_symbols", "traits.n_dup_lines", "traits.n_repeat_words",
        "base_failed", "kept", "p_good", "votes")
