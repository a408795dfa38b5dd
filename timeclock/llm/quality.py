"""Quality rules for documents: repetition counts and n-gram perplexity bands.

Perplexity comes from a character model per language, so unseen words do not
count against a text.  Every character stands for itself: Spark counts the
n-grams of all texts and estimates them (modified Kneser-Ney) with joins and
windows, so the model may grow with the texts.  What a text adds to the counts
itself is left out when it is judged; otherwise rare noise would vouch for itself.
The most frequent n-grams are sent to all tasks; all others are joined to the texts
that hold them.  Documents far below or above the usual perplexity of their language
are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeclock.llm.common import WordIds, ranks, text_blocks, utf8, write_and_read
from timeclock.sources.storage import new_run_dir

#: An n-gram is four characters in two numbers, ``hi`` and ``lo``, of two characters each.
#: A character is its code point plus one; 0 stands before the start of a text.
ORDER, BITS = 4, 21
LAST = (1 << BITS) - 1
WHITE_SPACE = b" \t\n\v\f\r"
NOT_SYMBOLS = bytes(b for b in range(256) if b not in b"#*$%&|<>")

#: About how many n-grams are sent to every task.
SENT = 1 << 19

#: How far a text may lie below and above its language's median, in robust standard
#: deviations; the least such deviation in bits per word; and the number of words at
#: which chance doubles the variance that is allowed.
BELOW, ABOVE, LEAST_BITS, SHORT_WORDS = 2.5, 6.0, 0.3, 60

COUNTED = "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
RARE = "array<struct<hi: long, lo: long, times: long>>"


def distinct(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different values below ``size`` in order, and the place of each value among them."""
    if size > 1 << 24:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(size, bool)
    seen[values] = True
    found, place = np.flatnonzero(seen), np.empty(size, np.int32)
    place[found] = np.arange(len(found))
    return found, place[values]


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``hi`` and ``lo`` of the different n-grams, which of them ends at each character
    of the texts in a row, and the texts' lengths."""
    chars = [np.frombuffer(t.decode(errors="replace").encode("utf-32-le", "replace"), "<u4") for t in texts]
    lengths = np.array([len(c) for c in chars], np.int64)
    before = ORDER - 1  # empty places in front of each text
    places = np.arange(lengths.sum()) + before * np.repeat(np.arange(1, len(texts) + 1), lengths)
    symbols = np.zeros(lengths.sum() + before * len(texts) + before, np.int64)
    symbols[places] = np.concatenate(chars).astype(np.int64) + 1
    letters, at = distinct(symbols, 0x110001)
    pairs, at = distinct(at[:-1].astype(np.int64) * len(letters) + at[1:], len(letters) ** 2)
    codes, at = distinct(at[places - 3].astype(np.int64) * len(pairs) + at[places - 1], len(pairs) ** 2)
    pairs = letters[pairs // len(letters)] << BITS | letters[pairs % len(letters)]
    return pairs[codes // len(pairs)], pairs[codes % len(pairs)], at, lengths


def by_language(batch: pa.RecordBatch, texts: list[bytes]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    langs = batch.column("lang").to_numpy(zero_copy_only=False)
    for lang in pd.unique(langs):
        rows = np.flatnonzero(langs == lang)
        yield lang, rows, [texts[i] for i in rows]


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang, hi, lo, n`` over all characters of all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            for lang, _, texts in by_language(batch, utf8(batch, "text")):
                hi, lo, at, _ = ngrams(texts)
                n = np.bincount(at, minlength=len(hi))
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(hi), pa.string()), "hi": hi, "lo": lo, "n": n})

    counted = docs.select("lang", "text").mapInArrow(run, "lang string, hi long, lo long, n long")
    return counted.groupBy("lang", "hi", "lo").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> DataFrame:
    """``lang, size, off``: how many n-grams there are, and what is taken off a count of 0, 1, 2, and 3 or more."""
    few = [F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]
    y = F.col("n1") / F.greatest(F.lit(1), F.col("n1") + 2 * F.col("n2"))
    off = [F.lit(0.0)]
    for k in (1, 2, 3):
        best = k - (k + 1) * y * F.col(f"n{k + 1}") / F.nullif(F.col(f"n{k}"), F.lit(0))
        off.append(F.when(F.col(f"n{k}") == 0, 0.5 * k).otherwise(F.least(F.lit(float(k)), F.greatest(F.lit(0.1), best))))
    return counts.groupBy("lang").agg(F.count("*").alias("size"), *few).select("lang", "size", F.array(*off).alias("off"))


def shorten(order: int) -> list[Column]:
    """``hi`` and ``lo`` of an n-gram of ``order`` characters without its first one."""
    hi, lo = F.col("hi"), F.col("lo")
    return [hi.bitwiseAND(LAST) if order == 4 else F.lit(0).cast("long"), lo.bitwiseAND(LAST) if order == 2 else lo]


def estimate(counts: DataFrame, folder: str) -> DataFrame:
    """``lang, hi, lo, n`` with ``p``, the probability of each n-gram's last character after
    the ones before it, and ``p_others``, the same with one occurrence left out.

    Shorter n-grams count the different characters that stand before them.
    """
    levels = [counts]
    for order in range(ORDER, 1, -1):
        hi, lo = shorten(order)
        shorter = levels[0].groupBy("lang", hi.alias("short_hi"), lo.alias("short_lo")).agg(F.count("*").alias("n"))
        levels.insert(0, write_and_read(shorter.withColumnsRenamed({"short_hi": "hi", "short_lo": "lo"}), f"{folder}/counts-{order - 1}"))

    def off(n: Column) -> Column:
        return F.get("off", F.least(n, F.lit(3)).cast("int"))

    n, lower = F.col("n"), None
    context = Window.partitionBy("lang", "hi", F.shiftright("lo", BITS))
    for order, level in enumerate(levels, 1):
        rows = level.join(F.broadcast(discounts(level)), "lang")
        if lower is None:
            rows = rows.withColumns({"below": 1 / F.col("size"), "below_others": 1 / F.col("size")})
        else:
            hi, lo = shorten(order)
            names = {"hi": "short_hi", "lo": "short_lo", "p": "below", "p_others": "below_others"}
            rows = rows.withColumns({"short_hi": hi, "short_lo": lo}).join(lower.drop("n").withColumnsRenamed(names), ["lang", "short_hi", "short_lo"])
        rows = rows.withColumns({"total": F.sum("n").over(context), "left": F.sum(off(n)).over(context)})
        left = F.col("left") - off(n) + off(n - 1)
        below = F.when(n == 1, F.col("below_others")).otherwise(F.col("below"))
        others = (n - 1 - off(n - 1) + left * below) / F.nullif(F.col("total") - 1, F.lit(0))
        lower = rows.select(
            *("lang", "hi", "lo", "n"),
            ((n - off(n) + F.col("left") * F.col("below")) / F.col("total")).alias("p"),
            F.coalesce(others, below).alias("p_others"),
        )
    return lower


def train(docs: DataFrame, folder: str) -> DataFrame:
    """``lang, hi, lo, n, bits``: every n-gram with what its last character costs."""
    counts = write_and_read(count_ngrams(docs), f"{folder}/counts-{ORDER}")
    return write_and_read(estimate(counts, folder).select("lang", "hi", "lo", "n", (-F.log2("p_others")).alias("bits")), f"{folder}/model")


def mixed(hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
    """One number for an n-gram; two n-grams seldom share it."""
    return hi * np.int64(0x1E3779B97F4A7C15) ^ lo * np.int64(0x42B2AE3D27D4EB4F)


def frequent(model: DataFrame, sent: int) -> dict[str, tuple[np.ndarray, ...]]:
    """About the ``sent`` most frequent n-grams: for each language ``mixed``, ``hi``, ``lo`` and ``bits``, sorted."""
    power = F.floor(F.log2("n"))
    least, room = 64, sent
    for r in model.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        room -= r["count"]
        if room < 0:
            break
        least = r.power
    found = model.where(power >= least).select("lang", "hi", "lo", "bits").toArrow().to_pandas()
    out = {}
    for lang, rows in found.groupby("lang"):
        hi, lo, bits = (rows[c].to_numpy() for c in ("hi", "lo", "bits"))
        order = np.argsort(mixed(hi, lo))
        out[lang] = tuple(x[order] for x in (mixed(hi, lo), hi, lo, bits))
    return out


def repetition(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and those inside three-word windows that occur twice or more in it."""
    number = WordIds()
    docs = [number(t.split()) for t in texts]
    lengths = np.array([len(d) for d in docs], np.int64)
    words, doc = np.concatenate(docs), np.repeat(np.arange(len(docs)), lengths)
    repeated = np.zeros(len(words) + 3, bool)
    if len(words) > 2:
        size = len(number.ids) + 1
        pairs, n, _ = ranks(words[:-2] * size + words[1:-1])
        keys = pairs * size + words[2:]
        starts = np.flatnonzero(doc[:-2] == doc[2:])
        starts = starts[np.argsort(keys[starts], kind="stable")]  # a text's equal windows stand side by side
        same = (keys[starts[1:]] == keys[starts[:-1]]) & (doc[starts[1:]] == doc[starts[:-1]])
        twice = starts[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(starts) else starts
        for step in range(3):
            repeated[twice + step] = True
    return lengths, np.bincount(doc, repeated[: len(words)], len(docs)).astype(np.int64)


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, model: DataFrame, folder: str, sent: int = SENT) -> DataFrame:
    """Repetition counts and bits per word (log2 of the perplexity) of every text.

    A text without words has no bits.  N-grams that were not sent to the tasks are
    noted with the text and looked up in the whole model by a join.
    """
    known = docs.sparkSession.sparkContext.broadcast(frequent(model, sent))

    def score(batch: pa.RecordBatch, texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
        bits, rare = np.zeros(len(texts)), [np.empty((4, 0), np.int64)]
        for lang, rows, chosen in by_language(batch, texts):
            hi, lo, at, lengths = ngrams(chosen)
            cost = np.full(len(hi), np.nan)
            if lang in known.value:
                keys, his, los, costs = known.value[lang]
                place = np.minimum(np.searchsorted(keys, mixed(hi, lo)), len(keys) - 1)
                cost = np.where((his[place] == hi) & (los[place] == lo), costs[place], np.nan)
            missing = np.isnan(cost)
            sums = np.concatenate([[0], np.cumsum(np.where(missing, 0, cost)[at])])
            ends = np.cumsum(lengths)
            bits[rows] = sums[ends] - sums[ends - lengths]
            if missing.any():
                where = np.flatnonzero(missing[at])
                text = np.searchsorted(ends, where, side="right")
                pairs, times = np.unique(text * len(hi) + at[where], return_counts=True)
                rare.append(np.stack([rows[pairs // len(hi)], hi[pairs % len(hi)], lo[pairs % len(hi)], times]))
        row, *fields = np.concatenate(rare, axis=1)
        order = np.argsort(row, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))])
        found = pa.StructArray.from_arrays([pa.array(x[order]) for x in fields], ["hi", "lo", "times"])
        return bits, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), found)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            texts = utf8(batch, "text")
            n_words, n_repeat = repetition(texts)
            chars = np.array([len(t.decode(errors="replace")) for t in texts], np.int64)
            spaces = np.array([len(t) - len(t.translate(None, WHITE_SPACE)) for t in texts], np.int64)
            symbols = [len(t.translate(None, NOT_SYMBOLS)) for t in texts]
            counted = [n_words, chars - spaces, symbols, [duplicate_lines(t) for t in texts], n_repeat]
            bits, rare = score(batch, texts)
            columns = [batch.column("doc_id"), batch.column("lang"), *(pa.array(x, pa.int64()) for x in counted), pa.array(bits), rare]
            yield pa.RecordBatch.from_arrays(columns, [*(x.split()[0] for x in COUNTED.split(", ")), "known", "rare"])

    rows = docs.mapInArrow(run, f"{COUNTED}, known double, rare {RARE}").withColumn("row", F.monotonically_increasing_id())
    rows = write_and_read(rows, f"{folder}/measured")
    looked_up = rows.select("row", "lang", F.inline("rare")).join(model.drop("n"), ["lang", "hi", "lo"])
    rest = write_and_read(looked_up.groupBy("row").agg(F.sum(F.col("times") * F.col("bits")).alias("rest")), f"{folder}/rest")
    bits = (F.col("known") + F.coalesce("rest", F.lit(0.0))) / F.nullif(F.col("n_words"), F.lit(0))
    return rows.drop("rare").join(rest, "row", "left").withColumn("bits", bits).drop("row", "known", "rest")


def bands(measured: DataFrame) -> DataFrame:
    """Median and robust deviation of the bits per word, for each language."""
    quarter = F.percentile_approx("bits", [0.25, 0.5, 0.75], 10_000)
    found = measured.filter("n_words > 0").groupBy("lang").agg(quarter.alias("q"))
    deviation = F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(LEAST_BITS))
    return found.select("lang", F.col("q")[1].alias("usual"), deviation.alias("deviation"))


def language(lang: Column) -> Column:
    """Two- and three-letter codes in lower case; all else counts as undetermined."""
    code = F.lower(F.trim(lang.cast("string")))
    return F.when(code.rlike("^[a-z]{2,3}$"), code).otherwise("und")


def rate_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``perplexity``, the band's ``lower`` and
    ``upper`` limit for it, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.  A
    document fails the base rule with fewer than 50 words or if more than half of
    them stand in repeated three-word windows.  The band is wider for short texts,
    whose perplexity varies by chance.  Null and empty texts have no words and
    fail; repeated rows come back as often as they occur.
    """
    folder = new_run_dir(docs.sparkSession, "quality")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), language(F.col("lang")).alias("lang"))
    measured = measure(rows, train(rows, folder), folder)
    room = F.col("deviation") * F.sqrt(1 + SHORT_WORDS / F.greatest("n_words", F.lit(1)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rated = measured.join(F.broadcast(bands(measured)), "lang", "left").withColumns({
        "perplexity": F.pow(2.0, "bits"),
        "lower": F.pow(2.0, F.col("usual") - BELOW * room),
        "upper": F.pow(2.0, F.col("usual") + ABOVE * room),
        "base_failed": failed,
    })
    return rated.withColumn("kept", F.coalesce(~failed & F.col("perplexity").between(F.col("lower"), F.col("upper")), F.lit(False))).drop("bits", "usual", "deviation")
