"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A grouped prefix join. In an order with rare shingles first, two sets that are
similar enough share one of their first shingles, their prefix. Documents with
the same prefix and size form one group, and only groups are dealt out by
shingle. Groups that can't be similar to another one in a list, by their sizes and the
shingle's places, are dropped from it, the others are expanded into their members and verified on the full sets.

Large families of near copies don't become all their pairs: in each list every
member is compared with one other, then with eight at a time as long as that joins
much, and only members that are still in different components are then compared with
each other, in blocks of bounded size. No link between components is lost, so the
components are exact.

Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.words import Words, hash_words, in_pieces, mix, shingle_hashes
from tillroll.session import new_work_dir, read_table

# Sets are linked when 100 * common >= PERCENT * all of their shingles.
PERCENT = 75
# Shingles are counted in so many cells, which only decide their order: those in
# full cells come last. The order needs no more cells on more data.
CELLS = 1 << 22
# Bits of the maps that spare most sets without a partner a shuffle.
MAP_BITS = 1 << 23
# Members of each list that all others are compared with in one round after the first.
# Some of them have a partner, even in a family where half of the members have none.
CENTRES = 8
# A further round has to join so many pairs for each row it makes. Blocks compare pairs
# without making rows, so a round that joins little costs more than it saves them.
PAIRS_PER_ROW = 20
# Members of long lists are compared in blocks of about so many on each side.
BLOCK_MEMBERS = 2000
# Lists with more members than this are compared by the wider parities, which rule out
# more pairs; in shorter lists they would cost more to shuffle than they save.
NARROW_MEMBERS = 50
# Pairs of members whose parities are compared at once.
PAIRS_AT_ONCE = 1 << 16
# What a list says of each member, and its name for the second one of a pair.
OTHER = {"set_id": "other_id", "n_shingles": "other", "rest": "other_rest", "root": "other_root"}


def stored(frame: DataFrame, folder: str, compression: str = "snappy") -> DataFrame:
    """``frame`` written as a table of its own under ``folder``, and read from there:
    its rows are computed once, and don't depend on earlier stages any more."""
    path = f"{folder}/{uuid.uuid4().hex}"
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def distinct_shingles(texts: pa.Array) -> Words:
    """The distinct shingle hashes of each text in ascending order."""
    hashes, bounds = shingle_hashes(hash_words(texts))
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return Words(hashes[first], np.searchsorted(row[first], np.arange(len(bounds))))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _total_cells(packed: Iterator[bytes]) -> np.ndarray:
    total = np.zeros(CELLS, np.int64)
    for cells in packed:
        total += np.frombuffer(zlib.decompress(cells), np.int64)
    return total


def count_cells(docs: DataFrame) -> np.ndarray:
    """How many documents' shingles fall into each cell. Tasks add up their own
    documents side by side, and further tasks the sums of 32 others each."""
    def packed(total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([zlib.compress(total, 1)])], ["cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in in_pieces(batches):
            np.add.at(total, (distinct_shingles(batch.column("text")).hashes % np.uint64(CELLS)).astype(np.int64), 1)
        yield packed(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed(_total_cells(x.as_py() for batch in batches for x in batch.column("cells")))

    sums = docs.select("text").mapInArrow(count, "cells binary")
    parts = sums.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // 32)
        sums = sums.repartition(parts).mapInArrow(add, "cells binary")
    total = _total_cells(row.cells for row in sums.toLocalIterator())
    return np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)


def _prefixes(words: Words, cells: np.ndarray, percent: int) -> Words:
    """The first shingles of each set, those in the least full cells: as many as a
    similar set can't all lack."""
    hashes, bounds = words
    sizes = np.diff(bounds)
    row = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((hashes, cells[(hashes % np.uint64(CELLS)).astype(np.int64)], row))
    lengths = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
    kept = np.arange(len(hashes)) - bounds[row] < lengths[row]
    return Words(hashes[order][kept], np.concatenate(([0], np.cumsum(lengths))))


def _parities(words: Words, per_shingle: int = 1) -> pa.Array:
    """Bits per set, each saying whether an odd number of shingles fell on it. Two
    sets differ in at least as many shingles as their bits do. There are at least
    ``per_shingle`` bits for each shingle, so that long sets are told apart as well as
    short ones; a power of two lets the bits of the larger set be folded."""
    sizes = np.diff(words.bounds)
    bits = np.maximum(256, 1 << np.ceil(np.log2(np.maximum(sizes * per_shingle, 1))).astype(np.int64))
    starts = np.concatenate(([0], np.cumsum(bits)))
    at = (words.hashes % np.repeat(bits, sizes).astype(np.uint64)).astype(np.int64) + np.repeat(starts[:-1], sizes)
    odd = np.bincount(at, minlength=starts[-1]) & 1
    return _lists(np.packbits(odd.astype(np.uint8)).view(np.int64), starts // 64)


def _apart(a: str, b: str) -> Column:
    """In how many bits two parities differ, after folding the longer one once; 0 when
    their lengths are further apart than that."""
    def folded(x: str, y: str) -> Column:
        half = (F.size(x) / 2).cast("int")
        return F.when(F.size(x) > F.size(y), F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half),
                                                        lambda p, q: p.bitwiseXOR(q))).otherwise(F.col(x))

    differing = F.aggregate(F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, x: total + x)
    return F.when(F.greatest(F.size(a), F.size(b)) <= 2 * F.least(F.size(a), F.size(b)), differing).otherwise(0)


def _numbers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).fill_null(0).to_numpy()


def bit_map(rows: DataFrame, *columns: str) -> np.ndarray:
    """A map of fixed size with a bit for the exclusive or of each row's columns.
    It lets tasks drop most rows that no one will ask for before a shuffle."""
    key = F.lit(0).cast("long")
    for column in columns:
        key = key.bitwiseXOR(F.coalesce(column, F.lit(0)))
    bits = rows.select(F.pmod(key, F.lit(MAP_BITS)).alias("bit")).groupBy(
        F.floor(F.col("bit") / 32).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit % 32))")).alias("bits")).toArrow()
    table = np.zeros(MAP_BITS // 32, np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return table


def _marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys % MAP_BITS
    return (table[bit // 32] >> (bit % 32)) & 1 == 1


def find_sets(docs: DataFrame, cells: Broadcast, percent: int) -> DataFrame:
    """doc_id, set_id (a hash of the set), n_shingles, group_id (a hash of prefix and
    size), parity and a wider parity of every document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            words = distinct_shingles(batch.column("text"))
            prefixes, sizes = _prefixes(words, cells.value, percent), np.diff(words.bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_sums(mix(words.hashes), words.bounds)), pa.array(sizes),
                 pa.array(_sums(mix(prefixes.hashes), prefixes.bounds) ^ sizes), _parities(words),
                 _parities(words, 4)],
                ["doc_id", "set_id", "n_shingles", "group_id", "parity", "wide"])

    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, set_id long, n_shingles long, group_id long, parity array<long>, wide array<long>")


def deal_prefixes(docs: DataFrame, table: Broadcast, cells: Broadcast, percent: int) -> DataFrame:
    """token, group_id and place: the prefix of each group, from the documents that
    ``table``, a bit map of group_id and doc_id, names for it. A place holds the set's size
    in its upper half, and in its lower half how many shingles come before this one."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            words = distinct_shingles(batch.column("text"))
            (hashes, bounds), sizes = _prefixes(words, cells.value, percent), np.diff(words.bounds)
            group = _sums(mix(hashes), bounds) ^ sizes
            row = np.repeat(np.arange(len(sizes)), np.diff(bounds))
            own = _marked(table.value, group ^ _numbers(batch, "doc_id"))[row]
            place = (sizes[row] << 32) + np.arange(len(hashes)) - bounds[row]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)[own]), pa.array(group[row][own]),
                                              pa.array(place[own])], ["token", "group_id", "place"])

    return docs.select("doc_id", "text").mapInArrow(deal, "token long, group_id long, place long")


def with_partner(dealt: DataFrame, percent: int) -> DataFrame:
    """token, group_id and before (how many shingles come before this one) of the groups
    that may have a similar one in their list.

    Where two sets first meet, they share at most what is left of either from there on. So
    the place in a set limits how large a similar one can be: both have to fit the other."""
    in_list = Window.partitionBy("token").orderBy("place", "group_id")
    earlier = in_list.rowsBetween(Window.unboundedPreceding, -1)
    size, before = F.shiftright("place", 32), F.col("place").bitwiseAND(0xFFFFFFFF)
    # Both are multiples of ``percent``, so that nothing is rounded.
    placed = dealt.select("token", "group_id", "place", before.alias("before"), (percent * size).alias("size"),
                          ((100 + percent) * (size - before) - percent * size).alias("fits"))
    fits_smaller = (F.max("fits").over(earlier) >= F.col("size")) & (F.min("size").over(earlier) <= F.col("fits"))
    fits_larger = (F.lead("size").over(in_list) <= F.col("fits")) & (
        F.max("fits").over(Window.partitionBy("token")) >= F.col("size"))
    return placed.select("token", "group_id", "before", (fits_smaller | fits_larger).alias("partner")).where(
        "partner").drop("partner")


def one_of_equal(lists: DataFrame) -> DataFrame:
    """``lists`` (token, group_id, before) without those that hold a single row or the same
    groups as another. Similar texts share many shingles and would meet in a list of each. The first
    of these shingles is kept: the bounds on what two sets share hold there."""
    group = F.xxhash64("group_id")
    held = lists.groupBy("token").agg(
        F.min("before").alias("before"), F.count("*").alias("n"), F.sum(group.bitwiseAND(0xFFFFFFFF)).alias("low"),
        F.sum(F.shiftrightunsigned(group, 32)).alias("high"))
    first = held.where("n > 1").groupBy("n", "low", "high").agg(F.min(F.struct("before", "token"))["token"].alias("token"))
    return lists.join(first.select("token"), "token", "left_semi")


def read_sets(docs: DataFrame, table: Broadcast) -> DataFrame:
    """set_id and shingles of the documents whose doc_id is in the bit map ``table``; a few
    others come along. Only their texts are hashed, and each task gives a set once."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in batches:
            for piece in in_pieces([batch.filter(pa.array(_marked(table.value, _numbers(batch, "doc_id"))))]):
                words = distinct_shingles(piece.column("text"))
                ids = _sums(mix(words.hashes), words.bounds)
                new = np.zeros(len(ids), bool)
                new[np.unique(ids, return_index=True)[1]] = True
                new &= [x not in given for x in ids.tolist()]
                given.update(ids[new].tolist())
                yield pa.RecordBatch.from_arrays([pa.array(ids), _lists(*words)], ["set_id", "shingles"]).filter(pa.array(new))

    return docs.select("doc_id", "text").mapInArrow(read, "set_id long, shingles array<long>")


def verify(pairs: DataFrame, parities: DataFrame, docs: DataFrame, folder: str, percent: int = PERCENT) -> DataFrame:
    """The pairs (a, b) of set ids whose full sets are similar enough, as a table in
    ``folder``. ``pairs`` also has total, the sum of their sizes. ``parities`` (set_id,
    doc_id, parity) rule most others out first, so only the sets of likely pairs are
    read and shuffled."""
    def side(name: str, frame: DataFrame) -> DataFrame:
        return frame.select(*(F.col(c).alias(name if c == "set_id" else f"{name}_{c}") for c in frame.columns))

    likely = stored(pairs.join(side("a", parities), "a").join(side("b", parities), "b").where(
        (100 + percent) * _apart("a_parity", "b_parity") <= (100 - percent) * F.col("total")).select(
        "a", "b", "a_doc_id", "b_doc_id"), folder)
    table = docs.sparkSession.sparkContext.broadcast(
        bit_map(likely.select(F.explode(F.array("a_doc_id", "b_doc_id")).alias("doc_id")), "doc_id"))
    sets = read_sets(docs, table)
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    links = stored(likely.select("a", "b").join(side("a", sets), "a").join(side("b", sets), "b").select(
        "a", "b", common.alias("common"), (F.size("a_shingles") + F.size("b_shingles") - common).alias("all")).where(
        F.col("common") * 100 >= F.col("all") * percent).select("a", "b"), folder)
    table.destroy()
    return links


def _folded(bits: np.ndarray, starts: np.ndarray, width: int, to: int) -> np.ndarray:
    """The parities of ``width`` words from each start, folded to ``to`` words."""
    return np.bitwise_xor.reduce(bits[starts[:, None] + np.arange(width)].reshape(len(starts), width // to, to), axis=1)


def _similar_members(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """a, b and total of the pairs in whole blocks of ``rows`` that may be similar enough:
    of a member on the first side with one on the second, in another component."""
    block, first, joined, ids, sizes, rest, root = (
        rows.column(c).to_numpy() for c in ("block", "first", "joined", "set_id", "n_shingles", "rest", "root"))
    parities = rows.column("bits").combine_chunks()
    bits, bounds = parities.flatten().to_numpy().view(np.uint64), np.concatenate(([0], np.cumsum(parities.value_lengths().to_numpy())))
    widths = np.diff(bounds)
    left, right = np.flatnonzero(first), np.flatnonzero(~first)
    low, high = (np.searchsorted(block[right], block[left], side) for side in ("left", "right"))
    ends, at, found = np.cumsum(high - low), 0, [np.zeros((2, 0), np.int64)]
    while at < len(left):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        counts = (high - low)[at:to]
        a = np.repeat(left[at:to], counts)
        b = right[np.repeat(low[at:to] - np.cumsum(counts) + counts, counts) + np.arange(len(a))]
        total = sizes[a] + sizes[b]
        # Where the first common shingle stands, the rest bounds what two sets share.
        open_ = (root[a] != root[b]) & (joined[b] | (root[a] < root[b])) & (
            (100 + percent) * np.minimum(rest[a], rest[b]) >= percent * total)
        a, b, total = a[open_], b[open_], total[open_]
        for x, y in np.unique(np.stack((widths[a], widths[b])), axis=1).T.tolist():
            own = np.flatnonzero((widths[a] == x) & (widths[b] == y))
            apart = np.bitwise_count(_folded(bits, bounds[a[own]], x, min(x, y)) ^ _folded(bits, bounds[b[own]], y, min(x, y)))
            own = own[(100 + percent) * apart.sum(axis=1, dtype=np.int64) <= (100 - percent) * total[own]]
            found.append(np.stack((a[own], b[own])))
        at = to
    a, b = np.concatenate(found, axis=1)
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(ids[a], ids[b])), pa.array(np.minimum(ids[a], ids[b])),
                                       pa.array(sizes[a] + sizes[b])], ["a", "b", "total"])


def compare_members(members: DataFrame, percent: int) -> DataFrame:
    """a, b and total of the pairs in each list that are still in different components
    and may be similar enough. Members outside the list's largest component meet all
    others. Long lists are cut into blocks, so a task holds a bounded part of a list.

    ``members`` has token, set_id, n_shingles, rest, root, bits (its parity), joined (whether it is
    in the largest component), outside and members (how many aren't, and how many there are).
    """
    rows, columns = (F.ceil(F.col(c) / BLOCK_MEMBERS).cast("int") for c in ("outside", "members"))
    part = F.abs(F.xxhash64("set_id", "n_shingles") % 1_000_000_007)

    def side(frame: DataFrame, first: bool) -> DataFrame:
        own, across = (rows, columns) if first else (columns, rows)
        met = frame.withColumn("own", (part % own).cast("int")).withColumn("across", F.explode(F.sequence(F.lit(0), across - 1)))
        block = F.xxhash64("token", *(("own", "across") if first else ("across", "own")))
        return met.select(block.alias("block"), F.lit(first).alias("first"), "joined", "set_id", "n_shingles", "rest", "root", "bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last block of a batch may go on in the next one.
            block = batch.column("block").to_numpy()
            cut = int(np.searchsorted(block, block[-1]))
            if cut or waiting and waiting[-1].column("block")[-1].as_py() != block[0]:
                yield _similar_members(pa.Table.from_batches([*waiting, batch.slice(0, cut)]), percent)
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield _similar_members(pa.Table.from_batches(waiting), percent)

    return side(members.where("not joined"), True).unionByName(side(members, False)).repartition("block").sortWithinPartitions(
        "block").mapInArrow(compare, "a long, b long, total long")


def _roots_by_list(placed: DataFrame) -> DataFrame:
    """For each list with members of several components: the largest of these, how
    many members there are and how many outside of it, and how many pairs of them are
    still in different ones."""
    return placed.groupBy("token", "root").agg(F.count("*").cast("double").alias("n")).groupBy("token").agg(
        F.max(F.struct("n", "root"))["root"].alias("largest"), F.sum("n").alias("members"), (F.sum("n") - F.max("n")).alias("outside"), ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs")).where(
        "pairs > 0")


def still_apart(placed: DataFrame) -> DataFrame:
    """The lists with members of several components. In the others nothing is left to
    compare, as members of one component stay together."""
    in_list = Window.partitionBy("token")
    return placed.select("*", (F.min("root").over(in_list) < F.max("root").over(in_list)).alias("apart")).where(
        "apart").drop("apart")


def _unjoined(apart: DataFrame) -> tuple[float, float]:
    """How many pairs are still in different components, and the members of their lists."""
    pairs, members = apart.agg(F.sum("pairs"), F.sum("members")).first()
    return pairs or 0.0, members or 0.0


def link_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    A text with fewer than five words has its whole sequence as one shingle; a
    missing text, or one without words, has none and is linked with nothing.
    Repeated rows each get a row.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-copies")
    cells = spark.sparkContext.broadcast(count_cells(docs))
    found = stored(find_sets(docs, cells, percent), folder)
    filled = found.where("n_shingles > 0")
    sets = filled.select("set_id", "n_shingles", "group_id").distinct()
    parities = stored(filled.select("set_id", "doc_id", "parity", "wide").dropDuplicates(["set_id"]), folder)
    groups = spark.sparkContext.broadcast(
        bit_map(filled.groupBy("group_id").agg(F.min("doc_id").alias("doc_id")), "group_id", "doc_id"))
    shared = with_partner(deal_prefixes(docs, groups, cells, percent), percent)
    several = sets.groupBy("group_id").count().where("count > 1").select(
        F.col("group_id").alias("token"), "group_id", F.lit(0).cast("long").alias("before"))
    lists = stored(one_of_equal(stored(shared, folder)).unionByName(several).join(sets, "group_id").select(
        "token", "set_id", "n_shingles", (F.col("n_shingles") - F.col("before")).alias("rest")), folder)
    cells.destroy()
    groups.destroy()

    roots, placed, turn = None, lists.withColumn("root", F.col("set_id")), 0
    apart = _roots_by_list(placed)
    (unjoined, _), star = _unjoined(apart), True
    while True:
        if star:
            rank = F.xxhash64("set_id", F.lit(turn)).alias("rank")
            centres = placed.groupBy("token", F.pmod(F.xxhash64("set_id"), F.lit(CENTRES if turn else 1))).agg(F.min(F.struct(rank, *OTHER)).alias("centre")).select(
                "token", *(F.col(f"centre.{c}").alias(name) for c, name in OTHER.items()))
            total = F.col("n_shingles") + F.col("other")
            pairs = placed.join(centres, "token").where("root <> other_root").where(
                (100 + percent) * F.least("rest", "other_rest") >= percent * total).select(
                F.greatest("set_id", "other_id").alias("a"), F.least("set_id", "other_id").alias("b"), total.alias("total"))
        else:
            pairs = compare_members(placed.join(apart, "token").withColumn("joined", F.expr("root = largest")).join(
                parities, "set_id").withColumn("bits", F.when(F.col("members") > NARROW_MEMBERS, F.col("wide")).otherwise(F.col("parity"))), percent)
        links = verify(pairs.distinct(), parities.drop("wide"), docs, folder, percent)
        # What earlier rounds joined stays so: each set is linked with its root.
        roots = connected_components(links if roots is None else links.unionByName(
            roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))
        if not star:
            break
        placed = stored(still_apart(placed.drop("root").join(roots, F.col("set_id") == F.col("node"), "left").select(
            *lists.columns, F.coalesce("root", "set_id").alias("root"))), folder)
        apart, before, turn = _roots_by_list(placed), unjoined, turn + 1
        unjoined, members = _unjoined(apart)
        if not unjoined:
            break
        # A round joins each member with all centres. What the first of these rounds will
        # join isn't known yet.
        star = unjoined > CENTRES * members if turn == 1 else before - unjoined > PAIRS_PER_ROW * CENTRES * members

    rooted = found.select("doc_id", "n_shingles", "set_id").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    smallest = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest doc_id;
    rows without a doc_id stay, and repeated rows become one."""
    kept = link_documents(docs, percent).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document of the ``documents`` table."""
    return link_documents(read_table(spark, tables_dir, "documents"))
