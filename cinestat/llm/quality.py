"""Document quality from weak rules that vote or abstain.

No rule decides alone. Each one votes good or bad, or abstains where its
signal says nothing. Expectation-maximisation over the vote patterns estimates
how often each rule votes each way on good and on junk documents, without any
labels, and a document's posterior probability of being good decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.llm.common import SPACE, content_key, read_documents, words_of
from cinestat.session import checkpoint_dir

#: Signal, highest value that counts as good, value from which it counts as bad.
#: Between the two the rule abstains.
RULES = {
    "symbols_per_word": (0.02, 0.2),
    "upper_share": (0.15, 0.5),
    "shouts_per_word": (0.03, 0.25),
    "bars_per_word": (0.01, 0.2),
    "repeated_line_share": (0.1, 0.4),
    "repeated_word_share": (0.2, 0.45),
    "word_length_off": (2.5, 5.0),
}

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def text_signals(docs: DataFrame) -> DataFrame:
    """Counts of every whole text: words, their characters, symbols, repeated lines and words.

    Adds to ``doc_id`` and the text's key: ``n_words``, ``word_chars``,
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` and ``n_dup_lines``
    (lines with a word, and those equal to an earlier one), and
    ``n_repeat_words`` (words inside three-word windows that occur at least
    twice in the text), besides counts of capitals, exclamation marks and
    bars. A null text counts as empty and has zero everywhere. The three-word
    windows are compared by 64-bit hash within one text.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    base = docs.select(
        docs["doc_id"],
        *content_key(docs["text"]),
        words_of(text).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_upper"),
        F.regexp_count(text, F.lit("!")).alias("n_shouts"),
        F.regexp_count(text, F.lit(r"\|")).alias("n_bars"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
    )
    windows = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("window"), i.alias("at")
        ),
    )
    counted = base.select(
        "doc_id", "key_a", "key_b", "n_symbols", "n_upper", "n_shouts", "n_bars",
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.sort_array(windows).alias("windows"),
    )
    twice = F.filter(
        "windows",
        lambda x, i: (x["window"] == F.when(i > 0, F.get("windows", i - 1)["window"]))
        | (x["window"] == F.get("windows", i + 1)["window"]),
    )
    placed = counted.withColumn("at", F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("windows")
    # A repeated window covers three words, or fewer where the next repeated window begins sooner.
    covered = F.transform("at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("at", i + 1) - p, F.lit(3))))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return placed.withColumn("n_repeat_words", total).drop("at")


def rule_votes(signals: DataFrame) -> DataFrame:
    """Adds ``votes``, one digit a rule: 2 good, 1 abstains, 0 bad."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    value = {
        "symbols_per_word": F.col("n_symbols") / n,
        "upper_share": F.col("n_upper") / chars,
        "shouts_per_word": F.col("n_shouts") / n,
        "bars_per_word": F.col("n_bars") / n,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / n,
        "word_length_off": F.abs(F.col("word_chars") / n - 5.5),
    }

    def vote(rule: str) -> Column:
        good, bad = RULES[rule]
        return F.when(value[rule] <= good, "2").when(value[rule] >= bad, "0").otherwise("1")

    return signals.withColumn("votes", F.concat(*[vote(rule) for rule in RULES]))


def fit_votes(patterns: dict[str, int], rounds: int = 50) -> tuple[float, list[dict[str, tuple[float, float]]]]:
    """The share of good documents and, per rule, P(vote | good) and P(vote | junk).

    ``patterns`` counts documents by vote pattern; there are at most
    3 to the number of rules of them, whatever the size of the corpus. Two bounds
    keep the classes' meaning: a bad vote is rare among good documents and
    common enough among junk, so a corpus without junk isn't split in two.
    """
    prior, n = 0.8, len(RULES)
    start = {"2": (0.970, 0.80), "1": (0.025, 0.05), "0": (0.005, 0.15)}
    chance = [dict(start) for _ in range(n)]
    total = sum(patterns.values())
    if not total:
        return prior, chance
    for _ in range(rounds):
        good_total = 0.0
        seen = [{v: [0.1, 0.1] for v in "012"} for _ in range(n)]
        for votes, count in patterns.items():
            p = posterior(votes, prior, chance)
            good_total += p * count
            for j, v in enumerate(votes):
                seen[j][v][0] += p * count
                seen[j][v][1] += (1 - p) * count
        prior = min(max(good_total / total, 0.5), 0.99)
        for j in range(n):
            good_sum, junk_sum = (sum(seen[j][v][k] for v in "012") for k in (0, 1))
            good = {v: seen[j][v][0] / good_sum for v in "012"}
            junk = {v: seen[j][v][1] / junk_sum for v in "012"}
            good["0"], junk["0"] = min(good["0"], 0.01), max(junk["0"], 0.1)
            junk["2"] = min(junk["2"], good["2"])
            chance[j] = {v: (good[v], junk[v]) for v in "012"}
    return prior, chance


def posterior(votes: str, prior: float, chance: list[dict[str, tuple[float, float]]]) -> float:
    """The probability that a document with these votes is good."""
    logit = math.log(prior / (1 - prior)) + sum(math.log(c[v][0] / c[v][1]) for v, c in zip(votes, chance))
    return 1 / (1 + math.exp(-max(min(logit, 700), -700)))


def score_documents(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every document with its signals, ``quality`` (posterior) and whether it is ``kept``.

    One row per input row, whatever it repeats. ``base_failed`` marks texts of
    under 50 words, or with over half their words in repeated windows; they are
    never kept and don't take part in fitting. Null and empty texts fail so.
    """
    checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    # The signals are read twice, once to fit and once to decide; the texts only once.
    scored = rule_votes(text_signals(docs)).withColumn("base_failed", failed).checkpoint()
    counts = scored.filter("not base_failed").groupBy("votes").count().collect()
    prior, chance = fit_votes({r["votes"]: r["count"] for r in counts})
    logit = F.lit(math.log(prior / (1 - prior)))
    for j, c in enumerate(chance):
        v = F.substring("votes", j + 1, 1)
        gain = {k: math.log(c[k][0] / c[k][1]) for k in "012"}
        logit = logit + F.when(v == "2", gain["2"]).when(v == "0", gain["0"]).otherwise(gain["1"])
    scored = scored.withColumn("quality", 1 / (1 + F.exp(-logit)))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts are kept, with all their columns."""
    rejected = score_documents(docs).filter("not kept").select("key_a", "key_b").distinct()
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *content_key(docs["text"]))
    return packed.join(rejected, ["key_a", "key_b"], "left_anti").select("row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signals, base check and verdict of every document, for tuning a corpus filter."""
    scored = score_documents(read_documents(spark, source_dir))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *[F.col(c).cast("long").alias(c) for c in counts], "base_failed", "kept", "quality")
