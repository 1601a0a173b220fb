"""Spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Candidates come from PartEnum signatures.  A word's letters are seen as a
binary vector with a place for every letter and each of its repetitions; one
edit changes at most two places.  The letters are dealt to ``PARTS`` parts, so
two such words agree in all parts but two.  Each choice of two parts to leave
out gives a signature, and near words have one of them in common.  A signature
keeps the letters in the word's order, which one edit cannot change either:
anagrams do not meet.  Words with a common signature are compared exactly.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.llm.lineage import stored

#: Shorter words have too many near words that are no variants.
MIN_LENGTH = 7
#: Words must occur so often.
MIN_COUNT = 2
#: A near word so many times as frequent is the form of which a word is a variant.
DOMINANCE = 10
#: Parts of the alphabet; every pair of them makes a signature.
PARTS = 6
#: Different words that a task counts before it passes them on.
HELD_WORDS = 500_000

def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``word, n`` for the words of whole texts: how often each occurs.

    Needs ``text``.  Words are runs of at least ``min_length`` Latin letters (A
    to Z, U+00C0 to U+00FF), in lower case as far as A to Z go.  Null texts
    have none; repeated rows count each.
    """
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{min_length},}}")

    def table(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(runs.findall(text.as_py()))
                if len(counts) >= HELD_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    spelled = docs.where("text is not null").select("text").mapInArrow(run, "word string, n long")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return spelled.groupBy(F.translate("word", capitals, capitals.lower()).alias("word")).agg(F.sum("n").alias("n"))


def deal_letters(words: DataFrame, parts: int = PARTS) -> list[str]:
    """The letters of all words in ``parts`` groups that occur about equally often.

    Only one count per letter of the alphabet reaches the driver.
    """
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()
    dealt, load = [""] * parts, [0] * parts
    for row in sorted(letters, key=lambda r: (-r["count"], r["letter"])):
        part = load.index(min(load))
        dealt[part] += row["letter"]
        load[part] += row["count"]
    return dealt


def signatures(word: Column, parts: list[str]) -> Column:
    """The word's signatures: for every two parts, their number and the word without the letters of both."""
    pairs = enumerate(combinations(parts, 2))
    return F.array(*(F.xxhash64(F.lit(i), F.translate(word, a + b, "")) for i, (a, b) in pairs))


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """``word, n, other, other_n`` for every word and each word that is one edit away; both ways.

    Needs ``word`` (each once) and ``n``.  The edit distance is worked out
    inside the join, so candidates that fail are never written.
    """
    signed = words.select("word", "n", F.explode(signatures(F.col("word"), deal_letters(words, parts))).alias("signature"))
    a, b = signed.alias("a"), signed.alias("b")
    near = (F.col("a.word") < F.col("b.word")) & (F.levenshtein("a.word", "b.word", 1) == 1)
    pairs = (
        a.join(b, (F.col("a.signature") == F.col("b.signature")) & near)
        .select(F.struct("a.word", "a.n").alias("low"), F.struct("b.word", "b.n").alias("high"))
        .distinct()
    )
    both = F.array(F.struct(F.col("low").alias("own"), F.col("high").alias("other")), F.struct(F.col("high").alias("own"), F.col("low").alias("other")))
    ways = pairs.select(F.explode(both).alias("way"))
    return ways.select("way.own.word", "way.own.n", F.col("way.other.word").alias("other"), F.col("way.other.n").alias("other_n"))


def follow_forms(forms: DataFrame, most: int) -> DataFrame:
    """``word, root`` from ``word, form``: the last form that a word leads to, step by step.

    Each form is ``DOMINANCE`` times as frequent as its word, so with counts up
    to ``most`` a chain has few steps; every join doubles those taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    steps = max(1, int(math.log(max(most, DOMINANCE), DOMINANCE)) + 1)
    for _ in range(math.ceil(math.log2(steps))):
        roots = stored(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return roots


def spelling_variants(words: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """For every word the more frequent form of which it is a variant, if there is one.

    Needs ``word`` and ``n`` as :func:`count_words` gives them.  Returns
    ``word, form, root, n, n_near, form_n`` for each word with ``min_count``
    occurrences: ``form`` is the most frequent near word (of equals the first
    in code-point order) if that is ``DOMINANCE`` times as frequent as the
    word, else null; ``root`` is where forms of forms end, the word itself if
    it has none; ``n_near`` counts near words.  An empty table gives an empty
    result.
    """
    words = stored(words.where((F.col("n") >= min_count) & F.col("word").isNotNull()).select("word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("best")
    ranked = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(ranked, "word", "left")
    form_n = -F.col("best.rank")
    leads = form_n >= DOMINANCE * F.col("n")
    found = stored(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, F.col("best.form")).alias("form"), F.when(leads, form_n).alias("form_n"),
        )
    )
    most = found.agg(F.max("form_n")).first()[0] or 0
    roots = follow_forms(found.where("form is not null").select("word", "form"), most)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
