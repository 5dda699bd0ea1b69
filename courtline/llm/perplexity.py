"""Quality rules for text: counts, repetition and n-gram perplexity.

The language model is a modified Kneser-Ney model of character 4-grams.
Characters are folded into 64 classes, so there are at most 2**24 different
4-grams however large the corpus: Spark counts them over all texts, and what
reaches the driver and every task is bounded. The model is kept as sorted
arrays of n-gram codes with their log probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import parts as P
from courtline.llm import textarrays as T
from courtline.session import scratch_path

ORDER, BITS = 4, 6
COUNTED = 8 << 20
#: Known good texts from which a language's band is drawn.
ENOUGH = 20
RULES = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
         "n_repeat_words long, n_grams long, log_perplexity double")

#: Classes: a-z one each; capitals, digits, line breaks and other white space
#: one for all; ASCII punctuation and the bytes of other characters 16 each.
_CLASS = np.zeros(256, np.uint32)
_CLASS[:128] = 30 + np.arange(128) % 16
_CLASS[128:] = 48 + np.arange(128) % 16
_CLASS[97:123] = np.arange(26)
_CLASS[65:91], _CLASS[48:58], _CLASS[10], _CLASS[[9, 11, 12, 13, 32]] = 26, 27, 28, 29
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def gram_codes(t: T.Texts) -> tuple[np.ndarray, np.ndarray]:
    """The code of every n-gram and the positions at which they start."""
    kinds, starts = _CLASS[t.data], T.window_starts(t.bounds, ORDER)
    codes = np.zeros(len(starts), np.uint32)
    for k in range(ORDER):
        codes = codes << np.uint32(BITS) | kinds[starts + k]
    return codes, starts


def count_grams(docs: DataFrame) -> DataFrame:
    """(code, n) of all n-grams in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = np.zeros(1 << ORDER * BITS, np.int64), [], 0
        for batch in batches:
            for t in T.texts(batch["text"], 1 << 20):
                waiting.append(gram_codes(t)[0])
                size += len(waiting[-1])
                if size > COUNTED:
                    total += np.bincount(np.concatenate(waiting), minlength=len(total))
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        found = np.flatnonzero(total)
        for i in range(0, len(found), 1 << 16):
            own = found[i:i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(total[own])], ["code", "n"])

    return docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order from 1 on: sorted codes, log probabilities, and the log
    weight that each n-gram as a context leaves to the order below.

    Orders below the highest count in how many contexts an n-gram occurs, and
    each order discounts counts of one, two, and more by what the numbers of
    n-grams seen one to four times tell.
    """
    levels = [(codes.astype(np.uint32), counts.astype(np.float64))]
    for order in range(ORDER - 1, 0, -1):
        lower, n = np.unique(levels[0][0] & np.uint32((1 << order * BITS) - 1), return_counts=True)
        levels.insert(0, (lower, n.astype(np.float64)))
    model, below = [], None
    for keys, n in levels:
        seen = [max(1, int((n == k).sum())) for k in range(1, 5)]
        rate = seen[0] / (seen[0] + 2 * seen[1])
        off = np.clip([k - (k + 1) * rate * seen[k] / seen[k - 1] for k in (1, 2, 3)], 0.1, [0.9, 1.8, 2.7])
        cut = off[np.minimum(n, 3).astype(int) - 1]
        context, at = np.unique(keys >> np.uint32(BITS), return_inverse=True)
        total, left = np.bincount(at, n), np.bincount(at, cut)
        if below is None:
            base = np.full(len(keys), 1 / (1 << BITS))
        else:
            base = np.exp(below[1][np.searchsorted(below[0], keys & np.uint32((1 << BITS * len(model)) - 1))])
            weight = np.zeros(len(below[0]))
            known = T.member(context, below[0])
            weight[np.searchsorted(below[0], context[known])] = np.log(left / total)[known]
            model[-1] = (*below, weight)
        below = keys, np.log((n - cut) / total[at] + (left / total)[at] * base)
        model.append(below)
    model[-1] = (*below, np.zeros(len(below[0])))
    return model


def log_probabilities(model: list, codes: np.ndarray) -> np.ndarray:
    """Of the last character of each n-gram, given those before it."""
    out, open_at, weight = np.zeros(len(codes)), np.arange(len(codes)), np.zeros(len(codes))
    if not len(codes):
        return out
    for order in range(ORDER, 0, -1):
        keys, logs, _ = model[order - 1]
        own = codes[open_at] & np.uint32((1 << order * BITS) - 1)
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        hit = keys[at] == own
        out[open_at[hit]] = logs[at[hit]] + weight[open_at[hit]]
        open_at, own = open_at[~hit], own[~hit]
        if not len(open_at):
            return out
        if order > 1:
            contexts, _, weights = model[order - 2]
            context = own >> np.uint32(BITS)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            weight[open_at] += np.where(contexts[at] == context, weights[at], 0)
    out[open_at] = weight[open_at] - BITS * np.log(2)
    return out


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[bounds])


def _repeats_in_row(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    return hashes ^ T.mix(row.astype(np.uint64) + np.uint64(1))


def _rules(t: T.Texts, model: list) -> list[np.ndarray]:
    w, sums = T.words(t), T.byte_sums(t.data)
    solid = np.zeros(len(t.data) + 1, np.int8)
    np.add.at(solid, w.start, 1)
    np.add.at(solid, w.end, -1)
    solid = np.cumsum(solid[:-1]).astype(bool)
    # lines: each row starts one, and so does each byte after a line break
    breaks = np.flatnonzero(t.data == 10)
    start = np.concatenate([t.bounds[:-1], breaks + 1])
    row = np.concatenate([np.arange(len(t)), np.searchsorted(t.bounds, breaks, "right") - 1])
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    end = np.append(start[1:] - 1, len(t.data))
    last = np.append(row[1:] != row[:-1], True)
    end[last] = t.bounds[row[last] + 1]
    spoken = np.append(0, np.cumsum(solid))
    full = spoken[end] > spoken[start]
    lines = _repeats_in_row(T.span_hash(sums, start[full], end[full]), row[full])
    again = np.ones(len(lines), bool)
    again[np.unique(lines, return_index=True)[1]] = False
    windows = T.window_starts(w.bounds, 8)
    word_sums = T.prefix_sums(T.span_hash(sums, w.start, w.end))
    twice = P.repeated(_repeats_in_row(T.span_hash(word_sums, windows, windows + 8), w.row[windows]))
    codes, at = gram_codes(t)
    logs = np.append(0, np.cumsum(log_probabilities(model, codes)))
    edges = np.searchsorted(at, t.bounds)
    grams = np.diff(edges)
    return [np.diff(w.bounds), _sums(solid & ((t.data & 0xC0) != 0x80), t.bounds), _sums(_SYMBOL[t.data], t.bounds),
            np.bincount(row[full][again], minlength=len(t)),
            _sums(T.covered(windows[twice], 8, len(w.start)), w.bounds), grams,
            np.where(grams > 0, -np.diff(logs[edges]) / np.maximum(grams, 1), np.nan)]


def measure(docs: DataFrame) -> DataFrame:
    """The counts and the log perplexity of every text, as RULES."""
    spark = docs.sparkSession
    table = count_grams(docs).toArrow()
    codes, counts = table["code"].to_numpy(), table["n"].to_numpy()
    order = np.argsort(codes)
    model = spark.sparkContext.broadcast(kneser_ney(codes[order], counts[order]) if len(codes) else [])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_rules(t, model.value) for t in T.texts(batch["text"])]
            if found:
                columns = [np.concatenate(x) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].cast(pa.int64()), batch["lang"],
                     *(pa.array(x.astype(np.int64)) for x in columns[:-1]), pa.array(columns[-1], from_pandas=True)],
                    [x.split()[0] for x in RULES.split(", ")])

    path = scratch_path(spark, "quality")
    docs.select("doc_id", "text", "lang").mapInArrow(run, RULES).write.parquet(path)
    return spark.read.schema(RULES).parquet(path)


def quality_rules(docs: DataFrame, clean: DataFrame | None = None, width: float = 5.0) -> DataFrame:
    """Judge every text by its counts and by its language's perplexity bands.

    ``clean`` holds the doc_id of texts that are known to be good. A language's
    band reaches from their median, down and up, ``width`` times as far as the
    wider half of their middle two thirds does, so noise does not widen it, however frequent
    it is. Shorter texts scatter more, and their band is wider. A language with
    fewer than ENOUGH such texts takes its band from all its texts. Texts
    without a language share one band.

    Returns a row for each row of ``docs``: doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed (under 20 words, or
    over 30 % of them in repeated 8-word windows), kept, log_perplexity (missing
    under four bytes), low and high. A missing text has no words.
    """
    rows = measure(docs)
    known = rows.where("log_perplexity is not null and n_words >= 20").select("doc_id", "lang", "log_perplexity")
    if clean is None:
        known = known.withColumn("good", F.lit(None).cast("double"))
    else:
        good = clean.select(F.col("doc_id").alias("id")).distinct()
        known = known.join(good, F.col("doc_id") == F.col("id"), "left") \
            .withColumn("good", F.when(F.col("id").isNotNull(), F.col("log_perplexity")))
    middle = lambda name: F.percentile_approx(name, [0.17, 0.5, 0.83], 2000)
    bands = known.groupBy(F.col("lang").alias("name")).agg(
        F.when(F.count("good") >= ENOUGH, middle("good")).otherwise(middle("log_perplexity")).alias("p"))
    part = lambda k: F.get("p", F.lit(k))
    wide = F.lit(width) * F.greatest(part(1) - part(0), part(2) - part(1), F.lit(0.01)) * F.sqrt(1 + 500 / F.greatest("n_grams", F.lit(1)))
    judged = rows.join(bands, F.col("lang").eqNullSafe(F.col("name")), "left") \
        .withColumn("low", part(1) - wide) \
        .withColumn("high", part(1) + wide) \
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & inside).alias("kept"), "log_perplexity", "low", "high")


def labelled_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that people marked as good and not toxic."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, perplexity and verdict for every document."""
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"), labelled_clean(spark, folder))
