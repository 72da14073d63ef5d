"""Finding words by pattern or by similar spelling, through joins on equal keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Marks for the beginning and end of a word, which no token holds.
BEGIN, END = "\x02", "\x03"
# Words up to this length are found by leaving out letters, longer ones by what stays whole.
LONGEST_VARIED = 16
FARTHEST = 2


def _groups(text: Column) -> Column:
    """The groups of three neighbouring letters."""
    return F.when(F.length(text) > 2, F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substr(text, i, F.lit(3)))).otherwise(
        F.array().cast("array<string>")
    )


def _word_groups(word: Column) -> Column:
    """Every group that a pattern could share with the word; the empty one is for patterns without any."""
    marked = F.concat(F.lit(BEGIN), word, F.lit(END))
    return F.array_distinct(F.concat(_groups(marked), F.array(F.left(marked, F.lit(2)), F.right(marked, F.lit(2)), F.lit(""))))


def _pattern_groups(pattern: Column) -> Column:
    parts = F.split(F.concat(F.lit(BEGIN), pattern, F.lit(END)), r"\*")
    whole = F.flatten(F.transform(parts, _groups))
    ends = F.filter(F.array(parts[0], F.element_at(parts, -1)), lambda part: F.length(part) == 2)
    return F.array_distinct(F.concat(whole, ends, F.array(F.lit(""))))


def match_patterns(patterns: DataFrame, words: DataFrame) -> DataFrame:
    """(pattern, word) for the words that a pattern covers, where ``*`` stands for any characters.

    Words are looked up by the rarest of the letter groups that a pattern
    demands, then compared with it. ``words`` is read twice.
    """
    asked = patterns.where("pattern is not null").select("pattern").distinct()
    demanded = asked.select("pattern", F.explode(_pattern_groups(F.col("pattern"))).alias("group"))
    index = words.select("word", F.explode(_word_groups(F.col("word"))).alias("group"))
    counts = index.join(demanded.select("group").distinct(), "group", "left_semi").groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    rarest = demanded.join(counts, "group", "left").groupBy("pattern").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "group"))["group"].alias("group")
    )
    like = F.regexp_replace(F.regexp_replace("pattern", r"([\\_%])", r"\\$1"), r"\*", "%")
    return rarest.join(index, "group").where(F.like("word", like)).select("pattern", "word")


def _one_less(word: Column) -> Column:
    """The word without each of its letters in turn."""
    return F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.left(word, i - 1), F.substr(word, i + 1)))


def _variants(word: Column, distance: int) -> Column:
    """The word with up to ``distance`` letters left out."""
    made = [F.array(word), _one_less(word)]
    if distance == 2:
        made.append(F.flatten(F.transform(F.filter(_one_less(word), lambda w: F.length(w) > 0), _one_less)))
    return F.array_distinct(F.concat(*made))


def _thirds(word: Column, size: Column, shift: Column) -> Column:
    """What stands where the thirds of a word of ``size`` letters would, moved by ``shift``."""

    def third(j: Column) -> Column:
        start, end = F.floor(j * size / 3), F.floor((j + 1) * size / 3)
        text = F.when(start + shift >= 0, F.substr(word, (start + shift + 1).cast("int"), (end - start).cast("int")))
        return F.struct(size.alias("size"), j.alias("third"), text.alias("text"))

    return F.transform(F.array(*[F.lit(j) for j in range(3)]), third)


def close_words(typed: DataFrame, words: DataFrame, distance: int) -> DataFrame:
    """(typed, word, distance) for all pairs within ``distance`` (1 or 2) insertions, deletions and replacements.

    Two words that near share a variant with as many letters left out. Of a
    long word, whose variants are too many, at least one third stays whole.
    """
    word, length = F.col("word"), F.length("word")
    short = typed.where(F.length("typed") <= LONGEST_VARIED + distance).select("typed", F.explode(_variants(F.col("typed"), distance)).alias("key"))
    by_variant = words.where(length <= LONGEST_VARIED).select("word", F.explode(_variants(word, distance)).alias("key")).join(short, "key")

    whole = words.where(length > LONGEST_VARIED).select("word", F.explode(_thirds(word, length, F.lit(0))).alias("key"))
    near = typed.where(F.length("typed") > LONGEST_VARIED - distance).select(
        "typed", F.explode(F.sequence(F.length("typed") - distance, F.length("typed") + distance)).alias("size")
    )
    moved = near.select("typed", "size", F.explode(F.sequence(F.lit(-distance), F.lit(distance))).alias("shift"))
    by_third = whole.join(moved.select("typed", F.explode(_thirds(F.col("typed"), F.col("size"), F.col("shift"))).alias("key")), "key")

    pairs = by_variant.select("typed", "word").union(by_third.select("typed", "word")).distinct()
    return pairs.withColumn("distance", F.levenshtein("typed", "word", distance)).where("distance >= 0")


def suggest(typed: DataFrame, counts: DataFrame) -> DataFrame:
    """The nearest known words of each unknown one, at most two edits away: typed, word, distance, n, rank.

    Words of ``counts`` (word, n) are known. Only the smallest distance found
    counts; suggestions are ranked by how often they occur, then by name.
    """
    known = counts.select("word")
    unknown = typed.where("typed is not null").select("typed").distinct().join(known.withColumnRenamed("word", "typed"), "typed", "left_anti").checkpoint()
    near = close_words(unknown, known, 1).checkpoint()
    rest = unknown.join(near.select("typed").distinct(), "typed", "left_anti")
    found = near.union(close_words(rest, known, FARTHEST)).join(counts, "word")
    order = Window.partitionBy("typed").orderBy(F.desc("n"), "word")
    return found.select("typed", "word", F.col("distance").cast("bigint"), "n", F.row_number().over(order).cast("bigint").alias("rank"))
