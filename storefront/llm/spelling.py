"""Words that are one edit apart, found with an index of variable-length grams.

At every character of a word begins one gram: it grows from `SHORT` characters for as
long as it is among the frequent grams, up to `LONGEST`.  Where a gram ends depends on
its own characters only, so an edit changes just the grams that cover its place: these
bound what two words one edit apart can lack of each other.  For every place, the grams
that an edit there leaves, in order, make up one key.  Words meet only if they share all
of them, which merges the grams' lists at once; the edit distance then decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.common import stored

# Characters of grams.
SHORT, LONGEST = 3, 4

# A gram is frequent if more than one word in so many holds it, but `FEW` at least.  Words hold
# only some tens of grams, so that the dictionary stays within some ten thousands.
ONE_IN, FEW = 1000, 20

# Stands before and behind words.
MARK = "\n"

# Letters of the shortest words that take part, unless asked otherwise.
LEAST = 7

# Hashes are taken modulo a prime.
PRIME, BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E687

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(documents: DataFrame, least: int = LEAST, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every word (``key``, word) of at least ``least`` letters of ``documents``, with A-Z as lower case.

    Letters are A-Z, a-z and the characters U+00C0 to U+00FF.  NULL texts have none.
    """
    runs = F.regexp_extract_all(text, F.lit(rf"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    rows = documents.select(key, F.explode(runs).alias("word"))
    ascii_ = F.length("word") == F.octet_length("word")
    return rows.withColumn("word", F.when(ascii_, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


def frequent_grams(words: DataFrame) -> DataFrame:
    """The frequent grams shorter than `LONGEST` of distinct ``words`` (word), with the number of words they occur in."""
    least = max(FEW, words.count() // ONE_IN)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[str] = Counter()
            for word in batch["word"]:
                found.update({word[at : at + size] for size in range(SHORT, LONGEST) for at in range(len(word) - size + 1)})
            yield pd.DataFrame(found.items(), columns=["gram", "count"])

    counted = words.select("word").mapInPandas(count, "gram string, count long")
    return counted.groupBy("gram").agg(F.sum("count").alias("count")).filter(F.col("count") > least)


def gram_ends(word: str, frequent: set[str]) -> Iterator[int]:
    """Where the gram that begins at each character of a word ends.

    Grams also begin at the marks before the word, and the mark behind it counts as a character.
    """
    marked = MARK * (SHORT - 1) + word + MARK
    for start in range(len(marked) - 1):
        end = min(start + SHORT, len(marked))
        while end < min(start + LONGEST, len(marked)) and marked[start:end] in frequent:
            end += 1
        yield end - SHORT + 1


def edit_keys(word: str, frequent: set[str]) -> tuple[list[int], list[int]]:
    """Hashes of the grams that remain when each letter changes, and when one is put in before each letter or at the end."""
    before, after = [0], [0]
    for letter in word:
        before.append((before[-1] * BASE + ord(letter)) % PRIME)
    for letter in reversed(word):
        after.append((after[-1] * BASE + ord(letter)) % PRIME)
    after.reverse()
    ended = [0] * (len(word) + 2)  # the characters that grams up to each place cover
    for end in gram_ends(word, frequent):
        ended[end] = end
    left = [before[at] for at in accumulate(ended[: len(word) + 1], max)]
    # What remains has one letter less, or all; words of other lengths must not meet.
    changed = [(a * 3 + b * 5 + len(word) - 1) % PRIME for a, b in zip(left, after[1:])]
    return changed, [(a * 3 + b * 5 + len(word)) % PRIME for a, b in zip(left, after)]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near), in both directions, of distinct ``words`` (word) that differ by one inserted, deleted or replaced character."""
    # The last bit of an id tells in a key whether a letter of the word has changed (1) or one is to be put in (0).
    named = words.select(F.xxhash64("word").bitwiseAND(F.lit(-2)).alias("id"), "word")
    frequent = {row.gram for row in frequent_grams(words).collect()}  # few by `ONE_IN`
    shared = words.sparkSession.sparkContext.broadcast(frequent)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for word_id, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                changed, widened = map(set, edit_keys(word, shared.value))
                keys += [*changed, *widened]
                ids += [word_id + 1] * len(changed) + [word_id] * len(widened)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.int64())], ["key", "id"])

    # Nearly all keys are those of one word: rows are dealt out as they are, not aggregated first.
    keys = named.mapInArrow(work, "key long, id long").repartition("key")
    # The words of a key differ only where a few characters stand.
    groups = keys.groupBy("key").agg(F.collect_list("id").alias("ids")).filter(F.size("ids") > 1)
    one = groups.select(F.explode(F.filter("ids", lambda i: i.bitwiseAND(1) == 1)).alias("one"), "ids")
    others = F.filter("ids", lambda i: (i.bitwiseAND(1) == 0) | (i > F.col("one")))
    met = one.select("one", F.explode(others).alias("other")).select(*[F.col(c).bitwiseAND(F.lit(-2)).alias(n) for c, n in (("one", "id"), ("other", "near_id"))]).distinct()
    pairs = met.join(named, "id").join(named.select(F.col("id").alias("near_id"), F.col("word").alias("near")), "near_id")
    pairs = stored(pairs.filter(F.levenshtein("word", "near", 1) == 1).select("word", "near"), "near-words")
    return pairs.unionAll(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def variants(occurrences: DataFrame, least: int = LEAST, least_count: int = 2, times: int = 10) -> DataFrame:
    """The distinct words of ``occurrences`` (word) with the usual form that each seems to be a misspelling of.

    Words of ``least`` characters or more that occur ``least_count`` times or more
    take part.  ``form`` is the most frequent word one edit away (the first in code-point
    order of equally frequent ones), if it is ``times`` as frequent or more, else NULL;
    ``root`` is where following the forms leads.  Also returns n, the number of
    occurrences, n_near, that of words one edit away, and form_n, that of the form.
    NULL words are skipped.
    """
    usable = occurrences.filter(F.length("word") >= least)
    counts = stored(usable.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count), "words")
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near"))).alias("top"))
    rows = counts.join(best, "word", "left").withColumn("is_form", F.coalesce(-F.col("top.minus") >= times * F.col("n"), F.lit(False)))
    rows = rows.select(
        "word",
        F.when(F.col("is_form"), F.col("top.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("is_form"), -F.col("top.minus")).alias("form_n"),
    )
    rows = stored(rows, "forms")
    steps = rows.filter("form is not null").select(F.col("word").alias("at"), F.col("form").alias("next"))
    # Frequencies grow by `times` with every step, so that there are few of them.
    moving, roots = steps.select(F.col("at").alias("word"), F.col("next").alias("at")), []
    while not moving.isEmpty():
        moved = moving.join(steps, "at", "left")
        roots.append(moved.filter("next is null").select("word", F.col("at").alias("root")))
        moving = stored(moved.filter("next is not null").select("word", F.col("next").alias("at")), "roots")
    found = reduce(DataFrame.unionAll, roots, rows.filter("form is null").select("word", F.col("word").alias("root")))
    return rows.join(found, "word").select("word", "form", "root", "n", "n_near", "form_n")
