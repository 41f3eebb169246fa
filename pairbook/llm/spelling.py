"""Spelling variants: words one letter apart, found through PartEnum signatures.

The letters of a word, without their order, are a binary vector with one
dimension for each letter and its first, second, third ... use. A replaced letter
changes two of these, an added or missing one changes one. The alphabet is cut
into parts; whatever two dimensions differ, some two parts hold them. So every
word gets one signature for each two parts that are left out, the hash of its
letters in all others, and words one letter apart share at least one. Words meet
by equal signatures and the join itself verifies them, so only true neighbours
leave it.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairbook.llm.storage import stored

LETTERS = "A-Za-zÀ-ÿ"
PARTS = 6  # even: an added letter is looked for by leaving out every second pair of neighbouring parts
CLEARLY_MORE = 10


def letter_runs(docs: DataFrame, min_letters: int = 7) -> DataFrame:
    """`doc_id` and `word` for every run of at least `min_letters` Latin letters, repeats included.

    Only A-Z are lower-cased. A null text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select(
        "doc_id", F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    )


def alphabet_parts(words: DataFrame) -> list[str]:
    """The letters of the column `word` in `PARTS` parts of about equally many uses."""
    uses = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()
    parts, sizes = [""] * PARTS, [0] * PARTS
    for row in sorted(uses, key=lambda r: (-r["count"], r["letter"])):
        smallest = sizes.index(min(sizes))
        parts[smallest] += row["letter"]
        sizes[smallest] += row["count"]
    return parts


def _ends(longer: Column) -> list[Column]:
    """Hashes of a word's first and last letters, cut so that words one letter apart agree in either.

    `longer` is the length of the longer of the two words that are compared.
    """
    first = F.floor(longer / 2).cast("int")
    return [F.hash(F.left("word", first)).alias("head"), F.hash(F.right("word", longer - first)).alias("tail")]


def signatures(words: DataFrame, parts: list[str]) -> DataFrame:
    """Rows of `word` and `n` with a `key`; words one letter apart share a key.

    A key holds a length. Words enter under their own; those with `shorter` enter
    under the length of a word that has one letter more.
    """
    in_order = F.array_join(F.array_sort(F.split("word", "")), "")
    everything = "".join(parts)
    only = [F.xxhash64(F.translate("_letters", "".join(c for c in everything if c not in part), "")) for part in parts]
    length = F.length("word")
    keys = []
    for i, j in combinations(range(PARTS), 2):
        left = [F.col(f"_part{k}") for k in range(PARTS) if k not in (i, j)]
        for shorter in (False, True) if j == i + 1 and i % 2 == 0 else (False,):
            key = F.xxhash64(F.lit(PARTS * i + j), length + int(shorter), *left)
            keys.append(F.struct(key.alias("key"), F.lit(shorter).alias("shorter")))
    hashed = words.withColumn("_letters", in_order).select("word", "n", *(c.alias(f"_part{k}") for k, c in enumerate(only)))
    ends = F.when(F.col("shorter"), F.struct(*_ends(length + 1))).otherwise(F.struct(*_ends(length)))
    return hashed.select("word", "n", F.inline(F.array(*keys))).select("*", ends.alias("_ends")).select("key", "shorter", "word", "n", "_ends.*")


def near_words(words: DataFrame) -> DataFrame:
    """`word`, `n`, `near` and `near_n` for every two of the distinct `words` that are one letter apart, both ways round."""
    keyed = signatures(words, alphabet_parts(words))
    a, b = keyed.alias("a"), keyed.alias("b")
    # Both sides are the same rows, so Spark shuffles them once.
    once = F.when(F.col("b.shorter"), ~F.col("a.shorter")).otherwise(~F.col("a.shorter") & (F.col("a.word") < F.col("b.word")))
    ends = (F.col("a.head") == F.col("b.head")) | (F.col("a.tail") == F.col("b.tail"))
    apart = F.levenshtein("a.word", "b.word", 1) == 1
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & ends & once & apart)
    way = lambda x, y: F.struct(*(F.col(c).alias(n) for c, n in zip((f"{x}.word", f"{x}.n", f"{y}.word", f"{y}.n"), ("word", "n", "near", "near_n"), strict=True)))
    return pairs.select(F.inline(F.array(way("a", "b"), way("b", "a")))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, where following `form` from word to word ends.

    A form occurs more often than its word, so there are no circles. Every step
    doubles the distance covered.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(following, "root", "left")
        if not further.where(F.col("next").isNotNull()).limit(1).count():
            return roots
        roots = stored(further.select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(words: DataFrame) -> DataFrame:
    """For every word the more usual spelling that it probably stands for.

    `words` has a row for each occurrence or, with a column ``n``, for each word
    and a number of occurrences. Returns ``word``, ``form`` (of the words one
    letter apart the most frequent one, or the first in code-point order, if it
    is `CLEARLY_MORE` times as frequent; else null), ``root`` (where following
    forms ends; the word itself if it has none), ``n``, ``n_near`` (words one
    letter apart) and ``form_n``. Null words take no part; an empty table gives
    no rows.
    """
    count = F.sum("n") if "n" in words.columns else F.count(F.lit(1))
    return group_counted(words.where(F.col("word").isNotNull()).groupBy("word").agg(count.alias("n")))


def group_counted(words: DataFrame) -> DataFrame:
    """:func:`group_spellings` of distinct words with their number of occurrences, ``n``."""
    words = stored(words, "words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    usual = -F.col("best.n") >= CLEARLY_MORE * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n"),
    )
    found = stored(found, "spellings")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
