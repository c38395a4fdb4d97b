"""Grouping spelling variants: words that differ by one inserted, deleted or replaced letter.

Such words have nearly the same letters.  As a binary vector with one place for
every n-th occurrence of a letter, their letters differ in two places at most.
Split into ``PARTS`` = 3 parts, at least one part is then equal on both sides, so
the parts are exact signatures that near words share.  Alone they don't tell
words of the same syllables apart.  So the signature also holds the letters in
order outside the ``PIECES``-th of the word that the difference lies in.

Words are joined on the signatures and each pair is verified.  A pair is found at
its first equal part only, which keeps repeated pairs rare.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.graphs import written

PARTS, PIECES = 3, 3
#: Shorter and rarer words are left out; a form is this many times as frequent as its variant.
LENGTH, COUNT, RATIO = 7, 2, 10


def _signatures(words: DataFrame, lengths: str) -> DataFrame:
    """Rows of words with their signatures, as a word of each of the ``lengths`` with one piece left out.

    A word that is one letter longer than the stated length has the extra letter
    in the piece left out.
    """
    cut = "cast(size * piece / {0} AS int)".format(PIECES)
    end = "size - cast(size * (piece + 1) / {0} AS int)".format(PIECES)
    part = lambda p: f"hash(array_join(array_sort(filter(split(word, ''), c -> ascii(c) % {PARTS} = {p})), ''))"
    split = words.selectExpr("word", "n", f"explode(array({lengths})) AS size", f"array({', '.join(map(part, range(PARTS)))}) AS parts")
    pieces = split.selectExpr("*", f"explode(sequence(0, {PIECES - 1})) AS piece")
    rest = pieces.selectExpr("word", "n", "size", "parts", f"xxhash64(size, piece, left(word, {cut}), right(word, {end})) AS rest")
    return rest.selectExpr("word", "n", "size", "parts", "rest", f"explode(sequence(0, {PARTS - 1})) AS part").selectExpr(
        "word", "n", "size", "slice(parts, 1, part) AS before", "xxhash64(rest, part, parts[part]) AS signature")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (``word``, ``n``) that are one edit apart: word, n, near, near_n, each once per side."""
    left = _signatures(words, "char_length(word)").drop("size")
    right = _signatures(words, "char_length(word), char_length(word) - 1").selectExpr(
        "word AS near", "n AS near_n", "size AS near_size", "before AS near_before", "signature")
    # of two words of equal length, each pair once; of others, the shorter one is on the left
    first = "(near_size < char_length(near) OR word < near)"
    # an earlier part that is equal, too, has found the pair already
    new = "NOT arrays_overlap(transform(before, (x, i) -> struct(i, x)), transform(near_before, (x, i) -> struct(i, x)))"
    pairs = (left.join(right, "signature").where(f"{first} AND levenshtein(word, near, 1) = 1 AND {new}")
             .select("word", "n", "near", "near_n").distinct())
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
        .alias("p")).select("p.*")


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one; each step multiplies the count, ``most`` at the end."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log(max(2, ceil(log(max(2, most), RATIO))), 2)) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling")
    return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual form of every word of ``words`` (``word``, one row per occurrence; other columns are ignored).

    Returns each distinct word of at least ``LENGTH`` characters and ``COUNT``
    occurrences with n, n_near (how many words are one edit away), form (the most
    frequent of those, the first in code point order among equals, if at least
    ``RATIO`` times as frequent; else null), form_n, and root (the end of the chain
    of forms; without a form the word itself).  Null words are left out; letters
    count as they are, case included.  No words give no rows.
    """
    counted = written(words.where(F.char_length("word") >= LENGTH).groupBy("word").agg(F.count("*").alias("n"))
                      .where(F.col("n") >= COUNT), "spelling")
    best = F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))
    near = written(near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(best).alias("best"), F.first("n").alias("n")).select(
        "word", "n_near", *[F.when(-F.col("best.n") >= RATIO * F.col("n"), c).alias(a)
                            for c, a in ((F.col("best.word"), "form"), (-F.col("best.n"), "form_n"))]), "spelling")
    forms = near.where("form IS NOT NULL")
    roots = _roots(forms, forms.agg(F.max("form_n")).first()[0] or 1)
    return (counted.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
