"""Near-duplicate documents by an exact n-gram Jaccard join over prefix trees.

A document is the set of its five-word shingles. Two link when their sets have a Jaccard similarity
of at least 0.75, and linked documents form components. Texts with the same words count as one from
the start. A set can only have a partner if three quarters of its shingles occur in other texts,
which rules most texts out after a count over part of the shingles. That part comes first in a
global order, rare shingles before common ones; partners must share one of the first shingles. Many sets
share one by chance, so their sketches are compared first, which rules out most of these without
losing a partner. The rest fall into groups and are joined inside each: sets are stored in a prefix
tree, a search carries the overlap down shared paths, and leaves out subtrees that are too short to
reach the similarity or already linked.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tablesmith.llm.tables import discard, stored
from tablesmith.llm.words import ascii_lower, column, let, plain_words, shingle_hashes
from tablesmith.session import run_dir
from tablesmith.sources import read_table

SHINGLE = 5
#: Share of all shingles that are counted.
COUNTED = 0.4
#: Sets, and shingles in them, that one task joins with each other; larger groups are joined block by block.
BLOCK, BLOCK_SHINGLES = 4000, 4_000_000
#: Bits of a set's sketch.
SKETCH = 2048
#: Sets with a common first shingle whose sketches are compared; more are taken as one group.
COMPARED = 200


def least_overlap(a: int, b: int) -> int:
    """Shingles that sets of these sizes must share for a Jaccard similarity of 0.75."""
    return -(-3 * (a + b) // 7)


class _Node:
    """A run of tokens that all sets below share, the lengths below, and the component if it is one."""

    __slots__ = ("tokens", "children", "ends", "deepest", "smallest", "group")

    def __init__(self, tokens: tuple[int, ...], deepest: int, smallest: int, group: int | None):
        self.tokens, self.deepest, self.smallest, self.group = tokens, deepest, smallest, group
        self.children: dict[int, _Node] = {}
        self.ends: list[int] = []


class PrefixTree:
    """Sets of ordered tokens, linked to similar ones as they are added.

    ``size`` is the whole size of a set; tokens that no other set has may be left out of ``tokens``.
    """

    def __init__(self) -> None:
        self.root = _Node((), 0, 1 << 60, None)
        self.sizes: list[int] = []
        self.parent: list[int] = []

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def link(self, tokens: tuple[int, ...], size: int, me: int | None = None) -> list[int]:
        """Places of sets similar to this one, at least one of every component it is similar to."""
        own, found, done = set(tokens), [], set() if me is None else {self.find(me)}
        stack = [(child, 0) for child in self.root.children.values()]
        while stack:
            node, overlap = stack.pop()
            if node.group is not None and self.find(node.group) in done:
                continue
            overlap += len(own.intersection(node.tokens))
            left = min(node.deepest, len(tokens) - bisect_right(tokens, node.tokens[-1]))
            if overlap + left < least_overlap(size, max(node.smallest, -(-3 * size // 4))):
                continue
            for i in node.ends:
                if overlap >= least_overlap(size, self.sizes[i]) and self.find(i) not in done:
                    found.append(i)
                    done.add(self.find(i))
            stack += [(child, overlap) for child in node.children.values()]
        return found

    def add(self, tokens: tuple[int, ...], size: int) -> list[int]:
        """Store a set after linking it; returns what it was linked to."""
        me = len(self.sizes)
        self.sizes.append(size)
        self.parent.append(me)
        linked = self.link(tokens, size)
        for i in linked:
            self.parent[self.find(i)] = me
        node, at = self.root, 0
        while at < len(tokens):
            child = node.children.get(tokens[at])
            if child is None:
                child = node.children[tokens[at]] = _Node(tokens[at:], 0, size, me)
                node, at = child, len(tokens)
                break
            same = 0
            for a, b in zip(child.tokens, tokens[at:]):
                if a != b:
                    break
                same += 1
            if same < len(child.tokens):  # part the run where the sets part
                upper = _Node(child.tokens[:same], child.deepest + len(child.tokens) - same, child.smallest, child.group)
                child.tokens = child.tokens[same:]
                upper.children[child.tokens[0]] = child
                node.children[tokens[at]] = child = upper
            at += same
            child.deepest = max(child.deepest, len(tokens) - at)
            child.smallest = min(child.smallest, size)
            if child.group is not None and self.find(child.group) != self.find(me):
                child.group = None
            node = child
        node.ends.append(me)
        return linked


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); the component is its smallest node.

    Alternates two star contractions: neighbours above a node, then those below it, are handed to
    the smallest neighbour, until only stars are left. Each step is two joins over the edges, with
    minima combined before the shuffle; the state is a table in the shared folder.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), folder, "edges-0")
    state, step = None, 0
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        below = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(below, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        step += 1
        edges = stored(small.union(below).distinct(), folder, f"edges-{step}")
        discard(edges.sparkSession, folder, f"edges-{step - 1}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _words(text: Column) -> Column:
    return plain_words(ascii_lower(text))


def _key_of(words: Column) -> Column:
    return F.when(F.size(words) > 0, F.xxhash64(words))


def _key(text: Column) -> Column:
    """A hash of the lower-cased words of a text, null without words."""
    return let(_words(text), _key_of)


def _shingles(words: Column) -> Column:
    whole = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<long>"))
    return F.when(F.size(words) < SHINGLE, whole).otherwise(F.array_distinct(shingle_hashes(words, SHINGLE)))


def shingle_set(text: Column) -> Column:
    """The distinct shingles of a text as hashes. A shorter text is one shingle, an empty one has none."""
    return let(_words(text), _shingles)


def _is_counted(shingle: Column) -> Column:
    return F.pmod(shingle, F.lit(1000)) < int(1000 * COUNTED)


def _most_unshared(n: Column) -> Column:
    """Shingles of a set of ``n`` that may be missing in a partner."""
    return n - F.ceil(n * 0.75)


def _open_texts(sets: DataFrame, rows: DataFrame) -> DataFrame:
    """Keys of the texts that may have a partner: few enough of the counted shingles are theirs alone."""
    each = sets.select(F.col("set.key").alias("key"), F.explode(F.filter("set.shingles", _is_counted)).alias("h"))
    owners = each.groupBy("h").agg(F.min("key").alias("key"), F.max("key").alias("other"))
    alone = owners.where("key = other").groupBy("key").agg(F.count(F.lit(1)).alias("alone"))
    return rows.where("key is not null").select("key", "n").distinct().join(alone, "key", "left").where(
        F.coalesce("alone", F.lit(0)) <= _most_unshared(F.col("n"))).select("key")


def _first_shingles(sets: DataFrame) -> DataFrame:
    """``key, h``: of each set, the first shingles in the global order, one of which any partner shares.

    Counted shingles come first, by the number of sets that have them; the others follow by their hash.
    """
    sets = sets.withColumn("counted", F.size(F.filter("shingles", _is_counted)))
    length = (_most_unshared(F.col("n")) + 1).cast("int")
    each = sets.select("key", "n", "counted", F.explode(F.filter("shingles", _is_counted)).alias("h"))
    common = each.groupBy("h").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    shared = each.join(common, "h").groupBy("key", "n", "counted").agg(F.sort_array(F.collect_list(F.struct("df", "h"))).alias("s"))
    left = length - (F.col("counted") - F.size("s"))  # shingles of one set only are the rarest
    inside = shared.where(left > 0).select("key", F.explode(F.slice("s", F.lit(1), left)["h"]).alias("h"))
    others = F.slice(F.filter("shingles", lambda h: ~_is_counted(h)), F.lit(1), length - F.col("counted"))
    return inside.union(sets.where(length > F.col("counted")).select("key", F.explode(others).alias("h")))


def _join_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the sets of one block, or between two blocks."""
    keys: list[int] = []
    later: list[bool] = []
    sets: list[np.ndarray] = []
    for batch in batches:
        keys += batch["key"].to_pylist()
        later += batch["second"].to_pylist()
        sets += [value.values.to_numpy() for value in batch["shingles"]]
    # places in the order of the tree, common shingles first; those of one set only lead nowhere
    each, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.empty(len(each), np.int64)
    order[np.argsort(-count, kind="stable")] = np.arange(len(each))
    shared = int((count > 1).sum())
    tree, ids = PrefixTree(), []
    a: list[int] = []
    b: list[int] = []
    ends = np.cumsum([len(tokens) for tokens in sets])
    for second in (False, True):
        for key, is_second, size, end in zip(keys, later, map(len, sets), ends):
            if is_second != second:
                continue
            tokens = np.sort(order[place[end - size:end]])
            tokens = tuple(tokens[:np.searchsorted(tokens, shared)].tolist())
            linked = tree.link(tokens, size) if second else tree.add(tokens, size)
            a += [key] * len(linked)
            b += [ids[k] for k in linked]
            if not second:
                ids.append(key)
    yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def sketches(sets: Iterable[np.ndarray]) -> np.ndarray:
    """A row per set, with a bit for each of ``SKETCH`` classes of shingles: whether the set has an odd number of them."""
    count = [np.bincount(shingles & (SKETCH - 1), minlength=SKETCH) & 1 for shingles in sets]
    return np.packbits(np.array(count, np.uint8).reshape(-1, SKETCH), axis=1).view(np.uint64)


@F.arrow_udf(BinaryType())
def _sketch(shingles: pa.Array) -> pa.Array:
    return pa.array([bits.tobytes() for value in shingles for bits in sketches([value.values.to_numpy()])], pa.binary())


def may_be_similar(bits: np.ndarray, sizes: np.ndarray, other_bits: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Whether sets may reach the similarity by their sketches, which differ in no more bits than the sets in shingles."""
    total = sizes + other_sizes
    return np.bitwise_count(bits ^ other_bits).sum(axis=-1, dtype=np.int64) <= total - 2 * -(-3 * total // 7)


def _tie(keys: np.ndarray, bits: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of keys that connect all sets of a group that may be similar, directly or over others."""
    left = np.arange(len(keys))
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            one, reached = reached[0], reached[1:]
            near = may_be_similar(bits[left], sizes[left], bits[one], sizes[one])
            yield np.full(near.sum(), keys[one]), keys[left[near]]
            reached, left = np.concatenate([reached, left[near]]), left[~near]


def _ties_of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a, b`` for groups of sets, one in a row as lists of their keys, sizes and sketches."""
    for batch in batches:
        members = batch["members"]
        each = members.flatten()
        keys, sizes = each.field("key").to_numpy(), each.field("n").to_numpy().astype(np.int64)
        bits = np.frombuffer(b"".join(each.field("sketch").to_pylist()), np.uint64).reshape(len(keys), SKETCH // 64)
        ends = np.cumsum(members.value_lengths().to_numpy())
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        pairs = starts[ends - starts == 2]  # most groups
        near = pairs[may_be_similar(bits[pairs], sizes[pairs], bits[pairs + 1], sizes[pairs + 1])]
        found = [(keys[near], keys[near + 1])]
        for start, end in zip(starts, ends):
            if end - start > 2:
                found += _tie(keys[start:end], bits[start:end], sizes[start:end])
        a, b = map(np.concatenate, zip(*found))
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _ties(sets: DataFrame, folder: str) -> DataFrame:
    """Pairs ``a, b`` of keys that connect all sets which share a first shingle and may be similar."""
    first = stored(_first_shingles(sets), folder, "first")
    owners = first.groupBy("h").agg(F.min("key").alias("a"), F.count(F.lit(1)).alias("c")).where("c > 1")
    shared = stored(first.join(owners.hint("merge"), "h"), folder, "shared")
    # near copies share many shingles, so the same group comes up again and again
    groups = shared.where(F.col("c") <= COMPARED).groupBy("h").agg(F.array_sort(F.collect_list("key")).alias("keys"))
    groups = groups.select("keys").distinct().select(F.xxhash64("keys").alias("group"), F.explode("keys").alias("key"))
    sketches = sets.select("key", "n", _sketch("shingles").alias("sketch"))
    members = groups.join(sketches.hint("merge"), "key").groupBy("group").agg(
        F.collect_list(F.struct("key", "n", "sketch")).alias("members"))
    near = members.select("members").mapInArrow(_ties_of_groups, "a long, b long")
    return near.union(shared.where(F.col("c") > COMPARED).select("a", F.col("key").alias("b")))


def similar_sets(sets: DataFrame, folder: str) -> DataFrame:
    """Links ``a, b`` between the keys of sets (``key, n, shingles``) that join every component of similar sets."""
    groups = components(_ties(sets, folder), f"{folder}/groups")
    for name in ("first", "shared"):
        discard(sets.sparkSession, folder, name)
    # only the ids of sets are joined to the long ones, and never broadcast, as they grow with the input
    placed = sets.join(groups.hint("merge"), F.col("key") == F.col("node"))
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    sizes = sets.select("key", "n").join(groups, F.col("key") == F.col("node")).groupBy("component").agg(blocks.alias("blocks"))
    placed = placed.join(sizes, "component").withColumn("mine", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least(k, "mine").alias("i"), F.greatest(k, "mine").alias("j")))
    tasks = placed.select("component", "key", "shingles", "mine", F.explode(others).alias("t")).select(
        "component", "t.i", "t.j", "key", (F.col("t.i") < F.col("mine")).alias("second"), "shingles")
    return tasks.groupBy("component", "i", "j").applyInArrow(_join_group, "a long, b long")


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``docs``: ``id``, ``key``, ``n`` shingles and ``group``, a key that the texts of a
    component share; key and group are null for texts without words."""
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    both = let(_words(column(text_col)), lambda words: F.struct(_key_of(words).alias("key"), _shingles(words).alias("shingles")))
    measured = docs.select(column(id_col).cast("long").alias("id"), both.alias("set"))
    rows = stored(measured.select("id", F.col("set.key").alias("key"), F.size("set.shingles").alias("n")), folder, "rows")
    open_ = stored(_open_texts(measured, rows), folder, "open")
    texts = docs.select(column(text_col).alias("text"), _key(column(text_col)).alias("key"))
    # copies go in their own task already, so a text that many documents have is sent once a task
    left = texts.where("key is not null").groupBy("key").agg(F.first("text").alias("text")).join(open_.hint("merge"), "key", "left_semi")
    sets = stored(left.select("key", F.array_sort(shingle_set(F.col("text"))).alias("shingles")).withColumn("n", F.size("shingles")), folder, "sets")
    linked = stored(components(similar_sets(sets, folder), f"{folder}/links"), folder, "linked")
    for name in ("open", "sets", "groups", "links"):
        discard(spark, folder, name)
    return rows.join(linked, F.col("key") == F.col("node"), "left").select("id", "key", "n", F.coalesce("component", "key").alias("group"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id it
    reaches over links.

    Ids are whole numbers. Documents without words link with nothing. Rows without an id are linked,
    but lend no id to a component, and texts that share an id are documents of their own.
    """
    rows = _grouped(docs, id_col, text_col)
    least = rows.where("group is not null").groupBy("group").agg(F.min("id").alias("least"))
    return rows.join(least, "group", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("least")).alias("component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its number of shingles and the component of near duplicates it is in."""
    return near_duplicates(read_table(spark, root, "documents"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component of near duplicates, that with the smallest id; columns unchanged.

    A row without an id stays only if none of the component has one, and of texts that share the
    smallest id one stays. Texts without words are no duplicates of each other and all stay. Rows
    that repeat both id and words can't be told apart, so they stay or go together.
    """
    rows = _grouped(docs, id_col, text_col).where("group is not null")
    best = rows.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("b"))
    later = rows.join(best, "group").where(~(F.col("id").eqNullSafe(F.col("b.id")) & (F.col("key") == F.col("b.key")))).select(
        F.col("id").alias("_later"), F.col("key").alias("_key")).distinct()
    same = column(id_col).cast("long").eqNullSafe(F.col("_later")) & (_key(column(text_col)) == F.col("_key"))
    return docs.join(later.hint("merge"), same, "left_anti")
