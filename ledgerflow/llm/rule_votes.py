"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and votes for or against it, or
abstains where the measure tells nothing.  How reliable a rule is follows
from how it agrees with the others: expectation-maximisation alternates
between the probability that texts with the same votes are good, and how
often each rule is right.  No labels are used.  A
text stays if it is probably good, so one odd measure alone doesn't reject
it, as it would if every rule had to pass.

All of it is Spark SQL.  Texts are read once; the iterations run over the
distinct combinations of votes, at most three to the power of the rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import pick, written

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"

# Words of a window, and the limits of the basic filter: least words, and most percent of words in repeated windows.
WINDOW, LEAST_WORDS, MOST_REPEATED = 8, 20, 30

# What a rule says of its measure: bounds, and the vote (1 good, 0 bad) of texts below or above them; the first that is
# met counts, and between them the rule abstains.  Most faults are rare, so their absence is no sign of a good text.
RULES = {
    "plain_words": ((0.65, "below", 0), (0.85, "above", 1)),
    "symbols_per_word": ((0.2, "above", 0),),
    "capitals_per_letter": ((0.4, "above", 0),),
    "exclamations_per_word": ((0.2, "above", 0),),
    "words_per_sentence": ((2.0, "below", 0), (60.0, "above", 0)),
    "letters_per_word": ((2.0, "below", 0), (16.0, "above", 0)),
    "distinct_words": ((0.6, "below", 0),),
    "echoed_words": ((0.2, "above", 0),),
    "repeated_words": ((0.2, "above", 0),),
    "repeated_lines": ((0.3, "above", 0),),
}

# Iterations, and the change of a share that no longer counts.
ITERATIONS, SETTLED = 30, 1e-3

# A word of letters or digits, which may have one quotation mark or bracket before it and a few marks of punctuation behind it.
PLAIN = r"""^['"«„“(\[]?[\p{L}\p{N}]+(?:['’-][\p{L}\p{N}]+)*['"»“”)\]]?[.,;:?!…]?['"»“”)\]]?$"""

# Votes that each rule is given beforehand, the share of them that is right, and the most that any rule may be.
PRIOR_VOTES, PRIOR_RIGHT, MOST_RIGHT = 20.0, 0.9, 0.99


def share(part: Column | str, whole: Column | str) -> Column:
    """A quotient; 0 where nothing is to be divided by."""
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def repeated_window_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words`` to a table with ``words``: how many words lie in windows that occur again in the same text.

    Windows are known by a 64-bit hash, built from hashes of 1, 2 and 4 words.
    """
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    for width in (1, 2, 4):
        rows = rows.withColumn("hashes", hashes)
        hashes = F.zip_with("hashes", F.slice("hashes", 1 + width, F.greatest(F.size("hashes"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    windows = F.slice(hashes, 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
    rows = rows.withColumn("hashes", windows)
    placed = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), placed)).drop("hashes")

    def same(at: Column, item: Column) -> Column:
        return F.coalesce(F.get("placed", at)["hash"] == item["hash"], F.lit(False))

    again = F.filter("placed", lambda item, i: same(i - 1, item) | same(i + 1, item))
    covered = F.aggregate(
        F.array_sort(F.transform(again, lambda item: item["place"])),
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda seen, place: F.struct(place.alias("last"), (seen["words"] + F.least(F.lit(WINDOW), place - seen["last"])).alias("words")),
        lambda seen: seen["words"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("placed")


def measured(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of each text: ``key`` and the columns that :func:`judge_texts` describes, and the measures of the rules."""
    rows = pick(df, key=key, text=text).withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACE_CHARACTERS)) != ""))
    echoed = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda word, after: word == after)
    rows = rows.withColumn("n_plain", F.size(F.filter("words", lambda word: word.rlike(PLAIN)))).withColumn(
        "n_echoed", F.size(F.filter(echoed, lambda same: same)))
    rows = repeated_window_words(rows)
    rows = rows.select(
        "key", F.size("words").cast("long").alias("n_words"), F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words", "n_plain", "n_echoed",
        F.size("lines").alias("n_lines"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"), F.regexp_count("text", F.lit("[.!?…。](?=\\s|$)")).alias("n_sentences"),
        F.regexp_count("text", F.lit("!")).alias("n_exclamations"))
    # A long text repeats common words, so distinct words are measured against what fewer words would need.
    expected = F.pow("n_words", F.lit(0.75))
    return rows.select(
        "key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "n_words").alias("symbols_per_word"), share("n_capitals", "word_chars").alias("capitals_per_letter"),
        share("n_repeat_words", "n_words").alias("repeated_words"), share("n_dup_lines", "n_lines").alias("repeated_lines"),
        share("word_chars", "n_words").alias("letters_per_word"), share("n_distinct", expected).alias("distinct_words"),
        share("n_plain", "n_words").alias("plain_words"), share("n_echoed", "n_words").alias("echoed_words"),
        share("n_words", F.greatest("n_sentences", F.lit(1))).alias("words_per_sentence"),
        share("n_exclamations", "n_words").alias("exclamations_per_word"))


def vote(rule: str) -> Column:
    """1 for a good text, 0 for a bad one, null where the rule abstains."""
    found = None
    for bound, beyond, verdict in RULES[rule]:
        value = F.col(rule)
        met = value < bound if beyond == "below" else value > bound
        found = F.when(met, verdict) if found is None else found.when(met, verdict)
    return found


def probability(good: float, right: list[float]) -> Column:
    """Probability that a text is good, from its ``votes``, the share of ``good`` texts, and how often each rule is ``right``."""
    told = F.array(*(F.lit(math.log(share / (1 - share))) for share in right))
    evidence = F.zip_with("votes", told, lambda vote, weight: F.when(vote == 1, weight).when(vote == 0, -weight).otherwise(0.0))
    return 1 / (1 + F.exp(-F.aggregate(evidence, F.lit(math.log(good / (1 - good))), lambda odds, weight: odds + weight)))


def fit(votes: DataFrame) -> tuple[float, list[float]]:
    """Share of good texts, and how often each rule is right, from the number of ``texts`` per list of ``votes``.

    A rule counts as right at least as often as not, so good and bad can't change places.
    """
    good, right = PRIOR_RIGHT, [PRIOR_RIGHT] * len(RULES)
    for _ in range(ITERATIONS):
        weighed = votes.withColumn("p", probability(good, right)).select(
            "texts", "p", F.posexplode(F.concat("votes", F.array(F.lit(1).cast("byte")))).alias("rule", "vote"))
        agreeing = F.sum(F.col("texts") * F.when(F.col("vote") == 1, F.col("p")).otherwise(1 - F.col("p")))
        found = {r["rule"]: (r["agreeing"], r["texts"]) for r in weighed.where("vote is not null").groupBy("rule").agg(
            agreeing.alias("agreeing"), F.sum("texts").alias("texts")).collect()}
        shares = [(agree + PRIOR_VOTES * PRIOR_RIGHT) / (texts + PRIOR_VOTES)
                  for agree, texts in (found.get(i, (0.0, 0)) for i in range(len(RULES) + 1))]
        shares = [min(max(s, 0.5), MOST_RIGHT) for s in shares]
        change = max(abs(a - b) for a, b in zip(shares, [*right, good]))
        *right, good = shares  # the vote behind those of the rules is always for good, so it is right for good texts
        if change < SETTLED:
            break
    return good, right


def judge_texts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, quality and verdict of every whole text.

    Returns ``key``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters rare in prose), ``n_dup_lines`` (lines equal to
    an earlier one), ``n_repeat_words`` (words in runs of eight that occur
    again), ``base_failed`` (too few words or too many repeated),
    ``quality`` (probability that the text is good) and ``kept`` (not failed,
    and more probably good than bad).  Words are parted by ASCII white space.
    One row per input row; null counts as empty text.  Further columns are
    ignored.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = measured(df, key, text)
    rows = written(rows.select("key", *counts, F.array(*(vote(rule).cast("byte") for rule in RULES)).alias("votes")), "rule-votes")
    patterns = written(rows.groupBy("votes").agg(F.count("*").alias("texts")).coalesce(1), "vote-patterns")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("quality", probability(*fit(patterns)))
    return rows.select(F.col("key").alias(key), *counts, "base_failed", "quality", (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"))
