"""Secret scans: patterns of known credentials, and strings that look random.

Text in any language costs few tokens for its length under a byte-level BPE
vocabulary, while keys and passwords break into tokens of one or two
characters.  Long unbroken strings with a low number of characters a token are
therefore reported, unless they are well-known harmless kinds: digests of
standard length, UUIDs and plain numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm import tokens

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Strings long enough to judge by their tokens.
UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: A digit, or three changes of case after the first letter: rare in words.
MIXED = re.compile(r"[^0-9]*[0-9]|.(?:.*?(?:[a-z](?=[A-Z])|[A-Z](?=[a-z]))){3}")
DIGEST_OR_ID = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)"
)
SPANS = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
KINDS = ("assign", "access", "hex", "random")


def spans_of(text: str, encode, max_chars_per_token: float, max_in_words: float) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of every finding, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base = found[:]
    for m in UNBROKEN.finditer(text):
        if any(s <= m.start() and m.end() <= e for s, _, e in base):
            continue
        most = max_chars_per_token if MIXED.match(m[0]) else max_in_words
        if not DIGEST_OR_ID.fullmatch(m[0]) and len(m[0]) <= most * len(encode(m[0])):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_secrets(docs: DataFrame, vocabulary: str, max_chars_per_token: float = 2.2, max_in_words: float = 1.85) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end) for each row of ``docs``.

    Positions count code points of ``text``; ends are exclusive.  Kinds are
    assign (a value given to a password, token or key), access (a cloud access
    key), hex (32 or more hexadecimal digits) and random (a string of at most
    ``max_chars_per_token`` characters a token under ``vocabulary``, the path
    of a rank file, and not within a span of another kind).  Strings that could be
    words, without a digit and with fewer than three changes of case, are random
    only up to ``max_in_words`` characters a token; some random keys in letters of
    one case are above that.  Spans are in order of their start, then of these
    kinds, and may overlap.  Null and empty texts have none.  Every row and column of
    ``docs`` is kept, whatever else it holds; a column ``secrets`` is replaced.
    """
    shared = tokens.SharedRanks(docs.sparkSession, vocabulary)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.encoder().encoding.encode_ordinary
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans_of(t, encode, max_chars_per_token, max_in_words)] if (t := text.as_py()) else []
                for text in batch.column("text")
            ]
            kept = [i for i, name in enumerate(batch.schema.names) if name != "secrets"]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), pa.array(found, pa.list_(span))], [*(batch.schema.names[i] for i in kept), "secrets"])

    rest = docs.drop("secrets")
    return rest.mapInArrow(scan, T.StructType([*rest.schema, T.StructField("secrets", SPANS)]))


def listed(secrets: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of every span of ``secrets``; overlapping ones get one.

    Null texts stay null.  The column ``secrets`` is dropped.
    """
    # A fold over the ordered spans keeps the text written so far and where to go on.
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))

    def step(done, s):
        fresh = s["start"] >= done["at"]
        between = F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"])
        return F.struct(
            F.when(fresh, F.concat(done["parts"], F.array(between, F.lit(mark)))).otherwise(done["parts"]).alias("parts"),
            F.greatest(done["at"], s["end"]).alias("at"),
        )

    def finish(done):
        return F.concat(F.array_join(done["parts"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text")))

    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, step, finish)).otherwise(F.col("text"))
    return docs.withColumn("text", clean).drop("secrets")
