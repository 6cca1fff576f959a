"""Document fingerprints that tell which passages two versions differ in.

A passage is a short line, or a piece of a long one that ends with a sentence
where it can, so that an edit changes only the pieces around it.

A fingerprint is an invertible Bloom lookup table: every distinct passage adds
its digest to one cell in each of three parts.  A cell keeps the number of its
digests, their exclusive or, and that of their checksums.  Subtracting two tables
cancels what both texts share; cells left with a single digest give it away, and
removing it from its other cells frees more.  The number of cells in use tells whether
the table is too small for the difference; then, or if peeling gets stuck, the texts are
compared again in larger ones.  All tables are peeled at once, as grouped rows.

Everything here is built of DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import bound

PARTS = 3
#: Cells in each part of the fingerprint.
CELLS = 8
#: A larger difference is dealt out by digest to tables for about so many digests.
SHARE = 24
#: Cells of the fingerprint's difference that may be in use for it to be peeled.
FULL = 18
#: Steps of peeling; tables with this much room are nearly always empty before.
STEPS = 9
#: Place of the cell that counts what was found, and the count of a table that got stuck.
FOUND = -1
STUCK = -1
#: A passage ends with a sentence or its line, and after 96 characters at the latest.
MARKS = ".!?;"
#: Ellipsis, and the marks of Chinese and Japanese, Arabic, Urdu and Hindi.
OTHER_MARKS = "\u2026\u3002\uFF01\uFF1F\u061F\u06D4\u0964"


def passages(text: Column) -> Column:
    """Digests of the distinct passages of a text; null has none."""
    text = F.coalesce(text, F.lit(""))
    cut = lambda marks: F.regexp_extract_all(text, F.lit(rf"[^\n{marks}]{{1,96}}[{marks}]*|[{marks}]+"), F.lit(0))
    # Both cut alike, but patterns of ASCII characters alone are several times faster.
    others = reduce(Column.__or__, (F.contains(text, F.lit(mark)) for mark in OTHER_MARKS))
    return F.array_distinct(F.transform(F.when(others, cut(MARKS + OTHER_MARKS)).otherwise(cut(MARKS)), lambda x: F.xxhash64(x)))


def slot(digest: Column, part: int, cells: Column) -> Column:
    """The digest's cell in a part of a table with so many cells a part."""
    return (F.pmod(F.xxhash64(digest, F.lit(part)), cells) + part * cells).cast("int")


def checksum(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(PARTS))


def items(digests: Column, n: int = 1) -> Column:
    """What the digests add to a table, ``n`` times each."""
    return F.transform(digests, lambda d: F.struct(F.lit(n).alias("n"), d.alias("key"), checksum(d).alias("check")))


def added(a: Column, b: Column, sign: int = 1) -> Column:
    """Two cells, or a cell and an item, as one; a negative ``sign`` takes the second away."""
    return F.struct((a["n"] + sign * b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"), a["check"].bitwiseXOR(b["check"]).alias("check"))


def runs(values: Column, numbers: Column, count: Column, use: Callable[[Column], Column], none: Column) -> Column:
    """``use`` of the values with each number from 0 to count - 1, or ``none``.

    Equal ``numbers`` stand together, so each run is one slice of ``values``.
    """

    def each(back: Column) -> Column:
        def run(k: Column) -> Column:
            taken = lambda begin: F.slice(values, begin, F.size(numbers) + 2 - begin - F.array_position(back, k).cast("int"))
            return bound(F.array_position(numbers, k).cast("int"), lambda begin: F.when(begin == 0, none).otherwise(bound(taken(begin), use)))

        return F.transform(F.sequence(F.lit(0), count - 1), run)

    return bound(F.reverse(numbers), each)


def table(added_items: Column, cells: Column) -> Column:
    """The cells of all parts in a row, each with n, key and check."""
    place = lambda x, p: F.struct(slot(x["key"], p, cells).alias("at"), x["n"].alias("n"), x["key"].alias("key"), x["check"].alias("check"))
    placed = F.sort_array(F.flatten(F.transform(added_items, lambda x: F.array(*(place(x, p) for p in range(PARTS))))))
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    return bound(placed, lambda s: bound(s["at"], lambda at: runs(s, at, PARTS * cells, lambda run: F.aggregate(run, empty, lambda a, b: added(a, b)), empty)))


def as_text(cells: Column) -> Column:
    """A table as text: each cell's count and keys in hexadecimal digits."""
    return F.array_join(F.transform(cells, lambda s: F.concat_ws(".", F.hex(s["n"]), F.hex(s["key"]), F.hex(s["check"]))), " ")


def peeled(less: Column, cells: Column) -> Column:
    """Number of digests in a difference of tables, or null if peeling got stuck."""
    start = F.struct(less.alias("cells"), F.lit(0).alias("found"), F.lit(True).alias("going"))

    def peel(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda s: (F.abs(s["n"]) == 1) & (s["check"] == checksum(s["key"])))

        def remove(pure: Column) -> Column:
            left = F.zip_with(state["cells"], table(pure, cells), lambda a, b: added(a, b, -1))
            rest = F.struct(left.alias("cells"), (state["found"] + F.size(pure)).alias("found"), F.lit(True).alias("going"))
            return F.when(F.size(pure) > 0, rest).otherwise(F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(False).alias("going")))

        return F.when(state["going"], bound(F.array_distinct(single), remove)).otherwise(state)

    # Tables of this size that can be emptied are so after far fewer rounds.
    return F.aggregate(F.sequence(F.lit(1), F.lit(30)), start, peel, lambda s: F.when(~F.exists(s["cells"], held), s["found"]))


def differing(left: Column, right: Column) -> Column:
    """Number of digests in only one of two arrays, from tables that hold them all.

    Digests are dealt to tables of a bounded load, so the work grows with their
    number.  What both arrays hold cancels in its cell.  A table in which peeling gets
    stuck is built again with twice the cells.
    """
    signed = F.concat(items(left), items(right, -1))
    deals = F.floor((F.size(left) + F.size(right)) / SHARE).cast("int") + 1
    dealt = F.sort_array(F.transform(signed, lambda x: F.struct(F.pmod(x["check"], deals).cast("int").alias("deal"), x.alias("x"))))

    def recovered(held: Column) -> Column:
        cells = lambda times: (F.floor(F.size(held) / 2).cast("int") + 3) * times
        again = lambda found, times: F.when(found.isNotNull(), found).otherwise(bound(cells(times), lambda c: peeled(table(held, c), c)))
        return F.aggregate(F.array(*(F.lit(1 << k) for k in range(12))), F.lit(None).cast("int"), again)

    counts = bound(dealt, lambda s: bound(s["x"], lambda x: bound(s["deal"], lambda deal: runs(x, deal, deals, recovered, F.lit(0)))))
    return F.aggregate(counts, F.lit(0), lambda a, b: a + b)


def fixed_table(digests: Column) -> Column:
    """The fingerprint's table of a text's digests, CELLS cells a part."""
    placed = F.transform(digests, lambda d: F.struct(*(slot(d, p, F.lit(CELLS)).alias(f"at{p}") for p in range(PARTS)), d.alias("key"), checksum(d).alias("check")))

    def cell(found: Column) -> Column:
        xor = lambda name: F.aggregate(found, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x[name]))
        return F.struct(F.size(found).alias("n"), xor("key").alias("key"), xor("check").alias("check"))

    part = lambda items, p: F.transform(F.sequence(F.lit(p * CELLS), F.lit((p + 1) * CELLS - 1)), lambda k: bound(F.filter(items, lambda x: x[f"at{p}"] == k), cell))
    return bound(placed, lambda items: F.concat(*(part(items, p) for p in range(PARTS))))


def held(cell: Column) -> Column:
    return (cell["n"] != 0) | (cell["key"] != 0) | (cell["check"] != 0)


def recovered(cells: DataFrame) -> DataFrame:
    """Peel many tables at once: row, pair and found, the number of their digests.

    ``cells`` has the cells that aren't empty: row, pair, size (cells in a part), at, n,
    key, check.  A step takes the single digests of one part, where each has only one
    cell, out of the other two.  ``found`` is null for a table that isn't empty after
    the last step.  Rows that are partitioned by ``row`` aren't shuffled.
    """
    keys, at = ["row", "pair", "size"], F.col("at")
    for step in range(STEPS):
        part = step % PARTS
        single = (F.floor(at / F.col("size")) == part) & (F.abs("n") == 1) & (F.col("check") == checksum(F.col("key")))
        entry = lambda place, n, key, check: F.struct(place.cast("int").alias("at"), n.cast("long").alias("n"), key.alias("key"), check.alias("check"))
        none = F.lit(0).cast("long")
        others = [entry(slot(F.col("key"), p, F.col("size")), -F.col("n"), F.col("key"), F.col("check")) for p in range(PARTS) if p != part]
        # What has been found is counted in a cell of its own.
        moved = F.when(single, F.array(entry(F.lit(FOUND), F.lit(1), none, none), *others)).otherwise(F.array(entry(at, F.col("n"), F.col("key"), F.col("check"))))
        cells = summed(cells.select(*keys, F.inline_outer(moved)))
    left = F.count(F.when(at != FOUND, 1))
    return cells.groupBy("row", "pair").agg(F.when(left == 0, F.coalesce(F.sum("n"), F.lit(0))).alias("found"))


def summed(cells: DataFrame) -> DataFrame:
    """Cells with all that was added to them, without those that are empty."""
    total = cells.groupBy("row", "pair", "size", "at").agg(F.sum("n").alias("n"), F.bit_xor("key").alias("key"), F.bit_xor("check").alias("check"))
    return total.where((F.col("n") != 0) | (F.col("key") != 0) | (F.col("check") != 0))


def with_likeness(docs: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add for each name in ``pairs`` the share of passages that two texts have in common.

    ``docs`` has a unique ``row`` and c_digests of each text column c that ``pairs``
    names.  The texts' fingerprints are subtracted first.  If so few of their cells
    differ that these can be told apart, they are peeled; otherwise, the texts are compared
    in a table that fits all of their digests.  Should a table get stuck, larger ones are
    made of the digests.  Texts without passages are alike.
    """
    # So many parts that the tables of one fit in memory; they read all columns of one shuffle.
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.repartition(parts, "row")
    columns = sorted({c for pair in pairs.values() for c in pair})
    tabled = docs.withColumns({f"{c}_table": fixed_table(F.col(f"{c}_digests")) for c in columns})

    def compared(number: int, left: str, right: str) -> Column:
        less = F.zip_with(f"{left}_table", f"{right}_table", lambda a, b: added(a, b, -1))
        digests = F.concat(f"{left}_digests", f"{right}_digests")
        return F.struct(F.lit(number).alias("pair"), less.alias("less"), digests.alias("digests"), F.size(f"{left}_digests").alias("n_left"))

    each = tabled.select("row", F.inline_outer(F.array(*(compared(i, *pair) for i, pair in enumerate(pairs.values())))))
    fits = F.size(F.filter("less", held)) <= FULL
    entry = lambda at, n, key, check: F.struct(at.cast("int").alias("at"), n.cast("long").alias("n"), key.alias("key"), check.alias("check"))
    kept = F.filter(F.transform("less", lambda cell, at: entry(at, cell["n"], cell["key"], cell["check"])), held)
    placed_later = F.transform("digests", lambda d, nth: entry(F.lit(None), F.when(nth < F.col("n_left"), 1).otherwise(-1), d, checksum(d)))
    size = F.when(fits, F.lit(CELLS)).otherwise(2 * F.size("digests") + 16)
    entries = each.select("row", "pair", size.alias("size"), F.inline_outer(F.when(fits, kept).otherwise(placed_later))).where("n is not null")
    places = F.when(F.col("at").isNotNull(), F.array("at")).otherwise(F.array(*(slot(F.col("key"), p, F.col("size")) for p in range(PARTS))))
    peeled_tables = recovered(summed(entries.select("row", "pair", "size", F.explode_outer(places).alias("at"), "n", "key", "check")))
    number = lambda i: F.max(F.when(F.col("pair") == i, F.coalesce("found", F.lit(STUCK)))).alias(f"_apart{i}")
    docs = docs.join(peeled_tables.groupBy("row").agg(*map(number, range(len(pairs)))), "row", "left")

    def share(i: int, left: str, right: str) -> Column:
        a, b = F.col(f"{left}_digests"), F.col(f"{right}_digests")
        # Tables without any cell left hold no difference.
        known = F.coalesce(f"_apart{i}", F.lit(0))
        apart = F.when(known == STUCK, differing(a, b)).otherwise(known)
        both = F.size(a) + F.size(b)
        return bound(apart, lambda n: F.when(both == 0, F.lit(1.0)).otherwise((both - n) / (both + n)))

    near = docs.withColumns({name: share(i, *pair) for i, (name, pair) in enumerate(pairs.items())})
    return near.drop(*(f"_apart{i}" for i in range(len(pairs))))


def with_next(docs: DataFrame, blocks: int) -> DataFrame:
    """Add ``next_text``, the text of the row with the next doc_id, and a unique ``row``
    to docs (doc_id, text).

    After the last row comes the first.  Rows are dealt to blocks by bounds on
    doc_id, and each block also gets the first row of the one after it, so that
    no task sees more than its block.  Rows without doc_id come first; rows that
    share one are ordered by a hash of their text.
    """
    points = [k / blocks for k in range(1, blocks)]
    cuts = docs.agg(F.percentile_approx("doc_id", points, 100 * blocks)).first()[0] if points else None
    cuts = sorted(set(cuts or []))
    stride = 1
    while stride <= len(cuts):
        stride *= 2
    strides = []
    while stride > 1:
        stride //= 2
        strides.append(stride)
    bounds, doc = F.array(*map(F.lit, cuts)).cast("array<long>"), F.col("doc_id")
    # Binary search for the number of bounds below doc_id.
    search = F.aggregate(F.array(*map(F.lit, strides)).cast("array<int>"), F.lit(0), lambda at, s: F.when(F.get(bounds, at + s - 1) < doc, at + s).otherwise(at))
    placed = docs.withColumn("block", search if cuts else F.lit(0))
    firsts = placed.groupBy("block").agg(F.count("*").alias("n"), F.min(F.struct(doc.isNotNull().alias("known"), doc.alias("id")))["id"].alias("id")).orderBy("block").collect()
    # As many rows as blocks: each block's first doc_id also belongs behind the block before.
    behind = [(r["id"], firsts[i - 1]["block"]) for i, r in enumerate(firsts)] or [(None, 0)]
    copies = docs.sparkSession.createDataFrame(behind, "first_id long, back int")
    tagged = placed.join(F.broadcast(copies), doc.eqNullSafe(F.col("first_id")), "left").drop("first_id")
    own = F.struct(F.lit(0).alias("copy"), F.col("block").alias("block"))
    spread = tagged.withColumn("_to", F.explode(F.when(F.col("back").isNull(), F.array(own)).otherwise(F.array(own, F.struct(F.lit(1).alias("copy"), F.col("back").alias("block"))))))
    dealt = spread.select("doc_id", "text", F.col("_to.copy").alias("copy"), F.col("_to.block").alias("block"))
    order = Window.partitionBy("block").orderBy("copy", "doc_id", F.xxhash64("text"))
    row = F.coalesce(F.shiftleft(F.col("block").cast("long"), 40) + F.row_number().over(order), F.lit(0))
    return dealt.withColumns({"next_text": F.lead(F.coalesce("text", F.lit(""))).over(order), "row": row}).where("copy = 0").drop("copy", "block")


def half_edited(text: Column, other: Column) -> Column:
    """``text`` with its last half replaced by as much of the start of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def fingerprint(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add digests and fingerprint of each text column: c_digests, c_table.

    Texts that are null or empty have no passages and an empty table.
    """
    digested = docs.withColumns({f"{c}_digests": passages(F.col(c)) for c in columns})
    return digested.withColumns({f"{c}_table": fixed_table(F.col(f"{c}_digests")) for c in columns})
