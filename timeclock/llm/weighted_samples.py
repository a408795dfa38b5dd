"""Fingerprints of weighted words by consistent weighted sampling.

Each sample of a text picks one of its words together with a level of the word's weight,
in such a way that two texts pick the same with a probability equal to their generalised
Jaccard similarity: the sum over all words of the smaller number of occurrences, divided
by the sum of the larger one.

For every word and sample, two gamma-distributed numbers r and c and a uniform number b
come from a hash of the word.  With the level t = floor(ln(occurrences) / r + b), the word
that makes ln(c) - r * (t - b + 1) smallest is picked.  A fingerprint keeps 16 bits of each
picked word and level.

Everything is built-in column functions.  A text's words become rows only within the task
that holds the text, and are reduced to a few rows per text before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Samples of a fingerprint, and how many of them one row works out at once: longer
#: generated code would not be compiled.
SAMPLES, AT_ONCE = 64, 8


def gamma_table(spark: SparkSession) -> tuple[Column, Column]:
    """65,536 equally likely values of a gamma distribution of shape 2, and their logarithms.

    A value is the negative logarithm of the product of two uniform numbers, each one of
    256 evenly spaced ones.
    """
    number = F.col("id")
    first, second = (F.expr("id div 256") + F.lit(0.5)) / 256, (number % 256 + F.lit(0.5)) / 256
    values = spark.range(1 << 16).select("id", (-F.log(first * second)).alias("gamma"))

    def column(value: Column) -> Column:
        listed = F.array_sort(F.collect_list(F.struct("id", value.cast("float").alias("value"))))
        return values.agg(listed.getField("value")).scalar()

    return column(F.col("gamma")), column(F.log("gamma"))


def word_counts(docs: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys``, ``content`` (a hash of the text) and, for every different word of the text,
    ``word`` (its hash) and ``level``, the logarithm of its number of occurrences.

    A text without words gives one row with a null word.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.filter(F.split(body, r"[ \t-\r]+"), lambda w: w != "")
    hashes = F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))
    rows = docs.select(*keys, F.xxhash64(body).alias("content"), hashes.alias("hashes"))
    # Equal words stand together: the places where one ends give its occurrences.
    ends = F.filter(F.sequence(F.lit(0), F.size("hashes")), lambda i: (i > 0) & ~F.get("hashes", i).eqNullSafe(F.get("hashes", i - 1)))
    rows = rows.withColumn("stop", ends).withColumn("start", F.expr("slice(concat(array(0), stop), 1, size(stop))"))
    rows = rows.withColumn("word", F.transform("stop", lambda i: F.get("hashes", i - 1)))
    found = rows.select(*keys, "content", F.inline_outer(F.arrays_zip("word", "start", "stop")))
    return found.select(*keys, "content", "word", F.log((F.col("stop") - F.col("start")).cast("double")).alias("level"))


def weighted_fingerprints(docs: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys``, ``content`` and ``samples``, an array of whole numbers, for every text.

    Texts with the same words, equally often, have equal fingerprints; words are what
    white space separates.  Null, empty and blank texts have no words, and every sample
    of theirs is -1.  Rows that repeat both keys and text give one row; rows that share
    only the keys give one each, told apart by ``content``, a hash of the text.  Other
    columns are ignored.  If ``docs`` is already partitioned by some of the keys, no
    shuffle is needed.
    """
    if samples < AT_ONCE or samples % AT_ONCE:
        raise ValueError(f"samples must be a positive multiple of {AT_ONCE}")
    gammas, logarithms = gamma_table(docs.sparkSession)
    each = range(AT_ONCE)

    def bits(sample: int, place: int) -> Column:
        return F.shiftrightunsigned(f"hash{sample}", place).bitwiseAND(0xFFFF)

    groups = F.array(*(F.lit(group) for group in range(samples // AT_ONCE)))
    rows = word_counts(docs, keys, text).select("*", F.explode(groups).alias("group")).withColumn("base", F.xxhash64("word", "group"))
    rows = rows.select(*keys, "content", "group", "word", "level", *(F.xxhash64(F.col("base").bitwiseXOR(F.lit(i))).alias(f"hash{i}") for i in each))
    rows = rows.withColumns({f"r{i}": F.get(gammas, bits(i, 0).cast("int")).cast("double") for i in each})
    rows = rows.withColumns({f"b{i}": (bits(i, 16) + F.lit(0.5)) * F.lit(2.0**-16) for i in each})
    rows = rows.withColumns({f"t{i}": F.floor(F.col("level") / F.col(f"r{i}") + F.col(f"b{i}")) for i in each})

    def smallest(i: int) -> Column:
        # The value, between -128 and 128, in the upper 46 bits and the picked word and level in the lower 16.
        value = F.get(logarithms, bits(i, 32).cast("int")) - F.col(f"r{i}") * (F.col(f"t{i}") - F.col(f"b{i}") + 1)
        picked = bits(i, 48).bitwiseXOR(F.col(f"t{i}")).bitwiseAND(0xFFFF)
        packed = F.shiftleft(((value + 128) * F.lit(2.0**38)).cast("long"), 16).bitwiseOR(picked)
        return F.min(F.when(F.col("word").isNotNull(), packed)).alias(f"s{i}")

    few = rows.groupBy(*keys, "content", "group").agg(*map(smallest, each))
    picks = F.array(*(F.coalesce(F.col(f"s{i}").bitwiseAND(0xFFFF), F.lit(-1)).cast("int") for i in each))
    whole = few.groupBy(*keys, "content").agg(F.array_sort(F.collect_list(F.struct("group", picks.alias("picks")))).alias("groups"))
    return whole.select(*keys, "content", F.flatten("groups.picks").alias("samples"))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples: an estimate of the generalised Jaccard similarity, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def fingerprint_text(samples: str) -> Column:
    """The samples as lowercase hex digits, four each."""
    return F.lower(F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s.bitwiseAND(0xFFFF)), 4, "0")), ""))
