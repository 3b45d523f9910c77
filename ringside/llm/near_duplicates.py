"""Near-duplicate documents by DartMinHash signatures, banded joins and an exact check.

A document is the bag of its five-word shingles.  Each shingle, as often as
it occurs, is a region of unit weight at which hashed darts arrive at random
times; the longer the document, the earlier its darts stop being needed.
Every dart falls on one coordinate, and a coordinate keeps its earliest.  Two
documents agree on a coordinate with the probability of their weighted Jaccard
similarity, at a cost that hardly grows with the number of coordinates.

Documents that agree on a whole band of coordinates are compared exactly.
Exact copies count as one text from the start, and within a band a text first
meets the band's most connected text and a few neighbours.  That joins most
groups, however large.  Where a band still holds several groups, an exact
prefix filter finds every similar pair between them: two similar texts share
one of their rarest shingles, which boilerplate common to many texts is not.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringside.llm.arrow import map_texts, words
from ringside.session import work_dir

SHINGLE = 5
BANDS, ROWS = 25, 5
COORDINATES = BANDS * ROWS
#: Darts thrown per coordinate at first; texts with an empty coordinate throw twice as many.
DARTS = 6
#: Neighbours a text is first compared with in each band, and the texts of a band that are put in order together.
NEIGHBOURS, TOGETHER = 3, 1000
#: Hashes of ids by which texts that need no exact comparison are left out early.
PLACES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(owner, cell)``: a hash for every occurrence of every shingle, ordered by text.

    The n-th occurrence of a shingle has the same hash in every text.  A text
    of fewer than five words is one shingle; one without words has none.
    """
    codes, distinct, offsets = words(texts, "")
    raw = [int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8).digest(), "little") for w in distinct.to_pylist()]
    hashed = np.array(raw, np.uint64)[codes] if raw else np.zeros(0, np.uint64)
    count = np.diff(offsets)
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(owner)) - np.repeat(offsets[:-1], count)
    left = np.repeat(count, count) - place  # words from here to the end
    total = np.zeros(len(owner), np.uint64)
    for i in range(SHINGLE):
        here = np.flatnonzero(left > i)
        total[here] = _mix(total[here] * _ODD + hashed[here + i])
    keep = (left >= SHINGLE) | (place == 0)
    owner, total = owner[keep], total[keep]
    # Number repeated shingles of a text: equal ones stand together once sorted.
    own = _mix(total + owner.astype(np.uint64) * _ODD)
    order = np.argsort(own, kind="stable")
    at = np.arange(len(own))
    fresh = np.append(True, own[order][1:] != own[order][:-1])[:len(own)]
    nth = np.empty(len(own), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return owner, _mix(total + nth * _ODD)


def signatures(owner: np.ndarray, cell: np.ndarray, texts: int) -> np.ndarray:
    """The earliest dart on every coordinate by text, zeros for texts without cells."""
    out = np.zeros((texts, COORDINATES), np.uint64)
    weight = np.bincount(owner, minlength=texts)
    todo, darts = weight > 0, DARTS
    while todo.any():
        mine = todo[owner]
        who, what, until = owner[mine], cell[mine], (COORDINATES * darts / np.maximum(weight, 1))[owner[mine]]
        time, hits = np.zeros(len(who)), []
        while len(who):
            # The next dart at each cell arrives after an exponential wait.
            what = _mix(what + _ODD)
            time = time - np.log(((what >> np.uint64(11)).astype(np.float64) + 0.5) / 2 ** 53)
            soon = time < until
            who, what, time, until = who[soon], what[soon], time[soon], until[soon]
            hits.append((who, what, time))
        who, what, time = (np.concatenate(x) for x in zip(*hits))
        dart = _mix(what ^ _ODD)
        slot = who * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64)
        late_first = np.argsort(-time, kind="stable")
        flat = np.zeros(texts * COORDINATES, np.uint64)
        flat[slot[late_first]] = dart[late_first] | np.uint64(1)  # the earliest is written last
        found = flat.reshape(texts, COORDINATES)
        full = todo & (found > 0).all(1)
        out[full] = found[full]
        todo, darts = todo & ~full, darts * 2
    return out


def _sign() -> Callable[[pa.Array], list]:
    def sign(texts: pa.Array) -> list:
        owner, cell = cells(texts)
        found = signatures(owner, cell, len(texts)).reshape(len(texts), BANDS, ROWS)
        band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), BANDS)).copy()
        for i in range(ROWS):
            band = _mix(band * _ODD + found[:, :, i])
        size = np.bincount(owner, minlength=len(texts))
        ends = np.concatenate([[0], np.cumsum(np.where(size > 0, BANDS, 0))])
        keys = [hashlib.md5(t.as_py()).digest() for t in texts.cast(pa.binary())]
        short = (cell >> np.uint64(32)).astype(np.uint32).view(np.int32)
        return [pa.array(keys, pa.binary()), size.astype(np.int64),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(band[size > 0].ravel().view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(short))]

    return sign


def crowded(texts: DataFrame) -> DataFrame:
    """``id, size, band, other, texts``: the bands of each text that others share, with the number of their texts."""
    following = F.expr(f"transform(bands, (b, i) -> struct(b as band, bands[(i + 1) % {BANDS}] as other))")
    members = texts.select("id", "size", F.explode(following).alias("m")).select("id", "size", "m.band", "m.other")
    shared = members.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    return members.join(shared, "band")


def candidates(live: DataFrame) -> DataFrame:
    """Pairs ``a < b`` that join most groups: texts of a band with its hub and their neighbours, if near enough in size."""
    known = live.groupBy("id").agg(F.sum("texts").alias("known"))
    hubs = (live.join(known, "id").groupBy("band").agg(F.max(F.struct("known", "id", "size")).alias("hub"))
            .select("band", F.col("hub.id").alias("to"), F.col("hub.size").alias("to_size")))
    starred = live.join(hubs, "band").select("id", "size", "to", "to_size")
    # A crowded band is ordered in parts that another band decides, as similar texts agree there too.
    part = F.pmod(F.col("other"), F.ceil(F.col("texts") / TOGETHER))
    order = Window.partitionBy("band", "part").orderBy("other", "id")
    beside = [F.lag(F.struct(F.col("id").alias("to"), F.col("size").alias("to_size")), i).over(order)
              for i in range(1, NEIGHBOURS + 1)]
    near = (live.withColumn("part", part).select("id", "size", F.array(*beside).alias("n"))
            .select("id", "size", F.explode("n").alias("n")).where("n is not null").select("id", "size", "n.*"))
    return (starred.unionByName(near).where("id <> to and least(size, to_size) >= 0.8 * greatest(size, to_size)")
            .select(F.least("id", "to").alias("a"), F.greatest("id", "to").alias("b")).distinct())


def cells_of(sets: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``id, cells`` of at least the texts named in a column of ``ids``.

    Most others stay behind before any shuffle: a table of bounded size, which
    every task can hold, has the hashes of the wanted ids.
    """
    wanted = ids.select(F.pmod(F.xxhash64(column), F.lit(PLACES)).alias("place")).distinct()
    return (sets.withColumn("place", F.pmod(F.xxhash64("id"), F.lit(PLACES)))
            .join(F.broadcast(wanted), "place", "left_semi").select("id", "cells"))


def between_groups(live: DataFrame, linked: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b, a_root, b_root`` of texts in different groups that may be similar, from bands that hold several groups.

    With cells in one order for all texts, the first cell that two texts share
    leaves room for their whole overlap behind it in both.  Rare cells come
    first, so only those have to be joined.  No similar pair is missed.
    """
    placed = live.join(linked, "id", "left").withColumn("root", F.coalesce("root", "id"))
    # Smaller bands have had all their pairs compared.
    mixed = (placed.where(F.col("texts") > NEIGHBOURS + 1).groupBy("band")
             .agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band"))
    apart = placed.join(mixed, "band").select("id", "size", "root").distinct().checkpoint()
    held = apart.join(cells_of(sets, apart, "id"), "id").checkpoint()
    cell = held.select("id", F.explode("cells").alias("cell"))
    spread = cell.groupBy("cell").agg(F.count("*").alias("n"))
    rare_first = F.sort_array(F.collect_list(F.struct("n", "cell")))
    # What is left from a cell on must hold the overlap with the shortest text that can be similar; of the shorter
    # text of a pair, so must the overlap with one as short as itself.
    enough = F.expr(f"slice(c, 1, cast(size - ceil({similarity}D * size) + 1 as int))")
    leads = F.col("pos") < F.col("size") - F.ceil(2 * similarity / (1 + similarity) * F.col("size") - 1e-9) + 1
    first = (cell.join(spread, "cell").groupBy("id").agg(rare_first.alias("c")).join(apart, "id")
             .select("id", "size", "root", F.posexplode(enough)).where("col.n > 1")
             .select("id", "root", "size", (F.col("size") - F.col("pos")).alias("rest"), leads.alias("leads"), "col.cell")
             .checkpoint())
    # Texts of one group needn't meet: of each cell's largest group, only the others' pairs with it count.
    groups = first.groupBy("cell", "root").agg(F.count("*").alias("n")).groupBy("cell")
    main = groups.agg(F.max(F.struct("n", "root")).alias("m"), F.count("*").alias("groups")).where("groups > 1")
    met = first.join(main.select("cell", F.col("m.root").alias("main")), "cell")
    x, y = F.col("x.rest"), F.col("y.rest")
    room = F.least(x, y)

    def pairs(shorter: DataFrame, longer: DataFrame) -> DataFrame:
        return (shorter.where("leads").alias("x").join(
            longer.alias("y"), (F.col("x.cell") == F.col("y.cell")) & (F.col("x.root") != F.col("y.root"))
            & (F.struct("x.size", "x.id") < F.struct("y.size", "y.id"))
            & (room >= similarity * (F.col("x.size") + F.col("y.size") - room)))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"),
                    F.when(F.col("x.id") < F.col("y.id"), F.col("x.root")).otherwise(F.col("y.root")).alias("a_root"),
                    F.when(F.col("x.id") < F.col("y.id"), F.col("y.root")).otherwise(F.col("x.root")).alias("b_root")))

    others = met.where("root <> main")
    return pairs(others, met).unionByName(pairs(met.where("root = main"), others)).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id, root`` for every end of the edges ``a, b``: the smallest id it is connected with.

    Alternates two steps that hang each node's neighbours below its smallest
    one, until only stars are left; groups are never collected.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = wide.groupBy("a").agg(F.min("b").alias("m"))
        now = (wide.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
               .unionByName(low.withColumnRenamed("m", "b")).distinct().checkpoint())
        new = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if new == state:
            return now.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("id"), F.col("b").alias("root"))).distinct()
        state = new


def _grouped(docs: DataFrame, similarity: float, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``(signed, texts)``: ``own, same`` of each row, and ``same, root, own`` of each different text.

    ``same`` is equal where texts are, ``root`` where their groups are; ``own`` is the smallest id of a text.
    """
    spark = docs.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/signatures-{uuid.uuid4().hex}"
    # Rows are numbered as they are stored, since ids may be missing or shared.
    key = F.struct(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("own"))
    # The shingles are stored with the signatures, so that texts are read once and never shuffled.
    made = map_texts(docs.select(key.alias("key"), F.col(text_col).alias("text")), _sign,
                     "same binary, size long, bands array<long>, cells array<int>", id_col="key").select(
                         F.col("key.row").alias("id"), "key.own", "same", "size", "bands", "cells")
    made.write.parquet(path)
    signed = spark.read.schema(made.schema).parquet(path)
    texts = signed.groupBy("same", "size", "bands").agg(F.min("id").alias("id"), F.min("own").alias("own"))
    live = crowded(texts.select("id", "size", "bands")).checkpoint()
    sets = signed.select("id", "cells")
    common = F.size(F.array_intersect("a_cells", "b_cells"))

    def alike(pairs: DataFrame) -> DataFrame:
        return (pairs.join(cells_of(sets, pairs, "a").toDF("a", "a_cells"), "a")
                .join(cells_of(sets, pairs, "b").toDF("b", "b_cells"), "b")
                .where(common >= similarity * (F.size("a_cells") + F.size("b_cells") - common)))

    linked = components(alike(candidates(live).checkpoint()).select("a", "b"))
    rest = alike(between_groups(live, linked, sets, similarity).checkpoint())
    joined = components(rest.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
    rooted = (texts.select("same", "own", "id").join(linked, "id", "left")
              .select("same", "own", F.coalesce("root", "id").alias("id")).join(joined, "id", "left")
              .select("same", F.coalesce("root", "id").alias("root"), "own"))
    return signed.select("own", "same"), rooted


def near_duplicates(docs: DataFrame, *, similarity: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col, group_id`` for every row: the smallest id among the documents it is linked with.

    Documents are linked by equal texts or a weighted Jaccard similarity of
    their shingles of at least ``similarity`` (0.8 or more), directly or over
    others.  A document without a link is its own group.  Null texts count as
    empty, and empty texts are equal.  Rows without an id are linked as others
    are; a group of only such rows has no id either.
    """
    signed, texts = _grouped(docs, similarity, id_col, text_col)
    named = texts.join(texts.groupBy("root").agg(F.min("own").alias("group_id")), "root").select("same", "group_id")
    return signed.join(named, "same").select(F.col("own").alias(id_col), "group_id")


def one_of_each(docs: DataFrame, *, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of :func:`near_duplicates`, in the columns of ``docs``: that with the smallest id.

    Ids may be missing or shared by different texts; every group keeps exactly one row.
    """
    _, texts = _grouped(docs, similarity, id_col, text_col)
    first = F.min(F.struct(F.col("own").isNull().alias("none"), "own", "same")).alias("first")
    pick = lambda row, same: F.struct(F.col(row).alias("id"), F.col(same).alias("same")).alias("pick")
    kept = texts.groupBy("root").agg(first).select(pick("first.own", "first.same"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("id"),
                       F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))).alias("same"))
    # A merge join leaves the rows where repeated ones are dropped, so that texts are shuffled once.
    return (rows.select("row", pick("id", "same")).join(kept.hint("merge"), "pick", "left_semi")
            .dropDuplicates(["pick"]).select("row.*"))
