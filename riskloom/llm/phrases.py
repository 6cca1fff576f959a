"""Phrases whose words occur together far more often than apart.

Texts repeat themselves: copies, quoted passages, boilerplate.  So they are
parsed into chunks first, and phrases are counted once in every distinct chunk,
weighted by how often it occurs.  A chunk ends where a window of adjoining words
has a trigger hash, which depends on these words alone, so that equal passages
are cut alike wherever they stand.  Neighbouring chunks overlap by that window;
a phrase belongs to the chunk in which it begins before the window.

Phrases are first counted by hash: words, then pairs of frequent words, then longer
ones made of frequent pairs.  Bit maps of fixed size keep which are frequent, and only
these are counted by their words.  One that shares its bit costs time, never a wrong count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import words
from riskloom.session import cut_lineage, work_dir

SLICE_BYTES = 4 << 20
#: One window of words in so many ends a chunk.
TRIGGER = 16
#: Bits of the map of frequent phrases; 8 MB.
MAP_BITS = 1 << 26
#: Parts into which a language's phrases are dealt before its first ones are chosen.
DEALS = 64

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", 10, 11, 12, 13]] = True
GAPS = np.zeros(256, bool)
GAPS[[9, 32]] = True


def parse(docs: DataFrame, overlap: int) -> DataFrame:
    """The distinct chunks of each ``lang``: lang, chunk, cut, n_words, n.

    ``cut`` says that the last ``overlap`` words also begin the next chunk,
    n_words counts those before them, and n is how often the chunk occurs.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch, "text", SLICE_BYTES):
                raw, starts, stops, row, first = words.spaced_words(*words.text_bytes(rows.column("text")), BREAKS, GAPS)
                n = len(starts)
                head = np.flatnonzero(first)
                left = np.repeat(np.append(head[1:], n)[: len(head)], np.diff(np.append(head, n))) - np.arange(n)
                hashed, window = words.word_hashes(raw, starts, stops), np.zeros(n, np.uint64)
                for k in range(overlap):
                    window = words.mixed(window * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashed, -k))
                begin = np.flatnonzero(first | ((left >= overlap) & (window % np.uint64(TRIGGER) == 0)))
                after = np.append(begin[1:], n)[: len(begin)]
                cut = ~np.append(first, True)[after]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("lang").take(pa.array(row[begin])),
                        words.strings(raw, starts[begin], stops[after + overlap * cut - 1]),
                        pa.array(cut),
                        pa.array(after - begin),
                    ],
                    ["lang", "chunk", "cut", "n_words"],
                )

    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    chunks = texts.mapInArrow(work, "lang string, chunk string, cut boolean, n_words long")
    return chunks.groupBy("lang", "chunk", "cut", "n_words").agg(F.count("*").alias("n"))


def marked(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit set in the map."""
    at = hashes % np.uint64(MAP_BITS)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def word_places(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chunks' bytes, and each word's start, end and row."""
    raw, ends = words.text_bytes(rows.column("chunk"))
    return raw, *words.word_spans(raw, ends)


def phrase_hashes(rows: pa.RecordBatch, raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, row: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each size up to ``longest``: every word's hash of its language and the phrase
    of so many words that begins there.

    Bytes are hashed once; a phrase is made of its words' hashes.  Words without enough
    others behind them in their row get zero.
    """
    langs, bounds = words.text_bytes(rows.column("lang"))
    each = words.word_hashes(raw, starts, stops)
    value, out = words.word_hashes(langs, bounds[:-1], bounds[1:])[row], []
    for size in range(1, min(longest, len(row)) + 1):
        value = value[: len(row) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + each[size - 1 :]
        found = np.zeros(len(row), np.uint64)
        found[: len(value)] = np.where(row[size - 1 :] == row[: len(value)], words.mixed(value), np.uint64(0))
        out.append(found)
    return out + [np.zeros(len(row), np.uint64)] * (longest - len(out))


def in_own_part(rows: pa.RecordBatch, row: np.ndarray) -> np.ndarray:
    """Whether each word stands before the part that the next chunk repeats."""
    first = np.searchsorted(row, np.arange(rows.num_rows))
    return np.arange(len(row)) < (first + rows.column("n_words").to_numpy())[row]


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about SLICE_BYTES, so that more repeated phrases meet in one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= SLICE_BYTES:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def map_of_frequent(chunks: DataFrame, sizes: list[int], least: int, part: int = 1, shorter: Broadcast | None = None) -> Broadcast:
    """A map of MAP_BITS bits with one for every phrase of these ``sizes`` that occurs
    ``least`` times in a language.

    Phrases are counted by their hashes, which is enough for a map that may have bits
    too many.  ``shorter`` is the map of phrases of ``part`` words; all of those in a
    phrase must be in it.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch, "chunk", SLICE_BYTES):
                places = word_places(rows)
                row = places[3]
                begins = in_own_part(rows, row)
                hashes = phrase_hashes(rows, *places, max(sizes))
                if shorter is not None:
                    known = np.append(marked(hashes[part - 1], shorter.value), np.zeros(max(sizes), bool))
                for size in sizes:
                    found = hashes[size - 1]
                    fits = begins & (found != 0)
                    for k in range(size - part + 1 if shorter is not None else 0):
                        fits &= known[k : k + len(row)]
                    yield pa.RecordBatch.from_arrays([pa.array(found[fits].view(np.int64)), rows.column("n").take(pa.array(row[fits]))], ["phrase", "n"])

    found = chunks.select("lang", "chunk", "n_words", "n").mapInArrow(work, "phrase long, n long")
    frequent = found.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    at = F.col("phrase").bitwiseAND(MAP_BITS - 1)
    slots = frequent.select(F.shiftright(at, 6).alias("slot"), F.expr("shiftleft(1L, cast(phrase & 63 as int))").alias("mask"))
    # At most MAP_BITS / 64 rows, however many phrases there are.
    table = slots.groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(MAP_BITS // 64, np.uint64)
    bits[table.column("slot").to_numpy()] = table.column("mask").to_numpy().view(np.uint64)
    return chunks.sparkSession.sparkContext.broadcast(bits)


def count(chunks: DataFrame, least: int, maps: list[Broadcast]) -> DataFrame:
    """Phrases that occur ``least`` times: lang, phrase, size, n.

    ``maps`` has the map of frequent phrases for each size from one word on; only
    phrases in it are counted.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            for rows in words.slices(batch, "chunk", SLICE_BYTES):
                places = word_places(rows)
                raw, starts, stops, row = places
                langs = rows.column("lang").dictionary_encode()
                begins = in_own_part(rows, row)
                for size, (hashes, held) in enumerate(zip(phrase_hashes(rows, *places, len(maps)), maps), 1):
                    own = np.flatnonzero(begins & (hashes != 0) & marked(hashes, held.value))
                    found = pa.table(
                        {
                            "lang": langs.indices.take(pa.array(row[own])),
                            "phrase": words.strings(raw, starts[own], stops[own + size - 1]),
                            "n": rows.column("n").take(pa.array(row[own])),
                        }
                    )
                    summed = found.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).combine_chunks()
                    named = pa.table({"lang": langs.dictionary.take(summed.column("lang")), "phrase": summed.column("phrase"), "n": summed.column("n_sum")})
                    yield from named.to_batches()

    found = chunks.select("lang", "chunk", "n_words", "n").mapInArrow(work, "lang string, phrase string, n long")
    frequent = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return frequent.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "n")


def joined(parts: Column, start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(parts, start, length), " ")


def mine_phrases(docs: DataFrame, longest: int = 4, least: int = 30, absorbed: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language, from docs (text, lang).

    A phrase that occurs a times is cut in two where this gives the lowest score,
    floor(2000000 * a / (l + r)) with the counts l and r of its parts; the
    first such cut counts.  Phrases below ``least`` occurrences are left out, and so
    are those within a longer one that has ``absorbed`` percent of their occurrences
    or more.  Returns lang, rank, phrase, a, l, r, n (all words of the language)
    and score.

    A null language is ``und``; null and empty texts have no words.  Repeated rows
    count as often as they occur.  Words of any length are kept whole.
    """
    # Read several times: a compressed table takes a third of a checkpoint's space.
    parsed, path = parse(docs, longest - 1), work_dir(docs.sparkSession, "phrases")
    parsed.write.option("compression", "zstd").parquet(path)
    chunks = docs.sparkSession.read.schema(parsed.schema).parquet(path)
    maps = [map_of_frequent(chunks, [1], least)]
    maps.append(map_of_frequent(chunks, [2], least, 1, maps[0]))
    if longest > 2:
        maps += [map_of_frequent(chunks, list(range(3, longest + 1)), least, 2, maps[1])] * (longest - 2)
    known = cut_lineage(count(chunks, least, maps))
    phrases = known.where("size > 1")

    parts = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": joined(parts, 1, F.col("k")), "right": joined(parts, F.col("k") + 1, F.col("size") - F.col("k"))})
    side = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    # Decimals, as the product may need more than 64 bits.
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda length: F.transform(F.sequence(F.lit(1), F.col("size") - length + 1), lambda at: joined(parts, at, length)),
        )
    )
    around = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    free = weakest.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * wide("longer") < absorbed * wide("a")))

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases: each deal of them gives its first ones before all meet.
    dealt = free.withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(DEALS)))
    ahead = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*order))).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    sizes = chunks.groupBy("lang").agg(F.sum(F.col("n") * F.col("n_words")).alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
