"""Join texts whose word shingles overlap, with signature trees.

A tree node holds the OR of its members' token bitmaps and the range of their set sizes.
Two trees are walked together: a pair of nodes whose largest possible overlap is too small
for the threshold is dropped with everything below it, and leaf pairs that remain are
compared exactly.

Which texts meet in one tree is decided by a partition signature: the hash space is cut into
more parts than two similar sets can differ in, so some part is equal in both. Each set has
signatures for two neighbouring size levels, and similar sets share a level. Families of sets
that may be similar are formed within a level, so common phrases can't chain texts of all
sizes together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callframe.llm.components import components
from callframe.llm.tables import possible_matches, with_results, written
from callframe.llm.wordhash import mix, shingles_of, text_groups, words_of

#: Most parts compared per text and size level. Texts that allow few differences have all
#: their parts compared, and miss no link. Beyond that, two sets at the threshold share a
#: filled part with probability 0.47 or more each, so all differ about once in 10**11 pairs.
PARTS = 40
PARTS_PER_DIFFERENCE = 1.5
#: Shingles that one tree holds; a larger family is cut into blocks that meet pairwise.
TREE_SHINGLES = 2_000_000
LEAF = 16
#: The lowest bits of a set's key give way to the size level of its family.
LEVEL_BITS = 0xFF


def _signatures(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part signatures of every set, with the number of the set they belong to and their size level.

    Parts without shingles agree in unrelated sets, so they are left out. With more parts than
    differences and empty parts together, some filled part still agrees; only a set with too
    many empty parts for that lists them too.
    """
    sizes = np.diff(bounds)
    out, owner, levels = [], [], []
    filled = np.flatnonzero(sizes)
    # Level L holds sets of up to (100/percent)**L shingles; similar sets share one at least.
    ratio = 100 / percent
    level = np.ceil(np.log(sizes[filled]) / math.log(ratio) - 1e-9).astype(np.int64)
    for up in (0, 1):
        largest = ratio ** (level + up + 1e-9)
        differ = np.floor(2 * largest * (100 - percent) / (100 + percent)).astype(np.int64)
        spare = np.where(differ > 0, differ // 3 + 3, 0)
        complete = differ + 1 + spare <= PARTS
        parts = np.where(complete, differ + 1 + spare, np.ceil(differ * PARTS_PER_DIFFERENCE).astype(np.int64))
        used = np.minimum(parts, PARTS)
        mine = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in filled]) if len(filled) else filled
        place = ((shingles[mine] >> np.uint64(32)) * np.repeat(parts, sizes[filled]).astype(np.uint64)) >> np.uint64(32)
        first = np.cumsum(used) - used
        live = place < np.repeat(used, sizes[filled]).astype(np.uint64)
        slot = np.repeat(first, sizes[filled])[live] + place[live].astype(np.int64)
        sums = np.zeros(int(used.sum()), np.uint64)
        # Shingles ascend, so each slot's shingles are neighbours.
        opens = np.flatnonzero(np.diff(slot, prepend=-1))
        if len(opens):
            sums[slot[opens]] = np.add.reduceat(mix(shingles[mine][live]), opens)
        number = np.arange(len(sums)) - np.repeat(first, used)
        listed = np.zeros(len(sums), bool)
        listed[slot[opens]] = True
        empty = used - (np.add.reduceat(listed.astype(np.int64), first) if len(first) else 0)
        listed |= np.repeat(complete & (empty > spare), used)
        signature = mix(sums + mix((np.repeat(level + up, used) * 100_000 + number).astype(np.uint64) + np.uint64(1)))
        out.append(signature[listed])
        owner.append(np.repeat(filled, used)[listed])
        levels.append(np.repeat(level + up, used)[listed])
    return np.concatenate(out), np.concatenate(owner), np.concatenate(levels)


def _map_sets(docs: DataFrame, text: str, words: int, schema: str, make) -> DataFrame:
    """Apply ``make(shingles, bounds, ids)`` to the shingle sets of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(0)):
                shingles, bounds = shingles_of(words_of(group), words)
                yield from make(shingles, bounds, batch.slice(group.first, group.rows))

    return docs.mapInArrow(run, schema)


def _set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each whole set; 0 for an empty one."""
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(3))))
    return np.where(np.diff(bounds) > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]]) | np.uint64(1), np.uint64(0)).view(np.int64)


#: Widest bitmap. Up to this many shared shingles in a cell, bitmaps give exact overlaps.
MOST_BITS = 1 << 17


def _shared_slots(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Bit numbers of each set's shingles that other sets have too, and the bitmap width."""
    ends = np.cumsum([len(s) for s in sets])
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    slots = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[places]
    width = min(-(-max(int(slots.max()) + 1, 1) // 64) * 64, MOST_BITS)
    return [part[part >= 0] for part in np.split(slots, ends[:-1])], width


class SignatureTree:
    """Sets in a balanced binary tree, each node with its OR-ed bitmap and size range."""

    def __init__(self, sets: list[np.ndarray], slots: list[np.ndarray], bits: int):
        self.order = sorted(range(len(sets)), key=lambda i: tuple(sets[i][:4].tolist()))
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.maps = np.zeros((len(sets), bits // 64), np.uint64)
        for i, place in enumerate(self.order):
            flags = np.zeros(bits, bool)
            flags[slots[place] % bits] = True
            self.maps[i] = np.packbits(flags, bitorder="little").view(np.uint64)
        # Shared shingles that meet another of the same set in one bit; none in a small cell.
        self.hidden = np.array([len(slots[i]) for i in self.order]) - np.bitwise_count(self.maps).sum(1).astype(np.int64)
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int, int, int]] = {}
        self._build(0, len(sets))

    def _build(self, a: int, b: int) -> None:
        if b - a > LEAF:
            middle = (a + b) // 2
            self._build(a, middle), self._build(middle, b)
            left, right = self.nodes[a, middle], self.nodes[middle, b]
            self.nodes[a, b] = (left[0] | right[0], min(left[1], right[1]), max(left[2], right[2]), max(left[3], right[3]))
        elif b > a:
            part = slice(a, b)
            self.nodes[a, b] = (
                np.bitwise_or.reduce(self.maps[part]), int(self.sizes[part].min()), int(self.sizes[part].max()), int(self.hidden[part].max())
            )


def joined_pairs(left: SignatureTree, right: SignatureTree, percent: int, joined: list[int], shift: int) -> Iterator[tuple[int, int]]:
    """Linked pairs that connect sets not connected yet; ``joined`` holds each set's parent.

    Right-hand sets count from ``shift`` in ``joined``; for one tree against itself it is 0.
    """

    def root(i: int) -> int:
        while joined[i] != i:
            joined[i] = joined[joined[i]]
            i = joined[i]
        return i

    stack = [((0, len(left.sets)), (0, len(right.sets)))]
    while stack:
        u, v = stack.pop()
        if left is right and v[1] <= u[0]:
            continue  # the mirror image is visited instead
        (map_u, low_u, high_u, hidden_u), (map_v, low_v, high_v, hidden_v) = left.nodes[u], right.nodes[v]
        if high_u * 100 < percent * low_v or high_v * 100 < percent * low_u:
            continue
        most = int(np.bitwise_count(map_u & map_v).sum()) + min(hidden_u, hidden_v)
        if most * (100 + percent) < percent * (low_u + low_v):
            continue
        halves = lambda n: [n] if n[1] - n[0] <= LEAF else [(n[0], sum(n) // 2), (sum(n) // 2, n[1])]
        below = [(x, y) for x in halves(u) for y in halves(v)]
        if len(below) > 1:
            stack += below
            continue
        a, b = np.arange(*u), np.arange(*v)
        most = np.bitwise_count(left.maps[a][:, None] & right.maps[b]).sum(2).astype(np.int64) + np.minimum(left.hidden[a][:, None], right.hidden[b])
        maybe = most * (100 + percent) >= percent * (left.sizes[a][:, None] + right.sizes[b])
        roots = [np.array([root(t.order[i] + n) for i in part]) for t, part, n in ((left, a, 0), (right, b, shift))]
        maybe &= roots[0][:, None] != roots[1]
        exact = not left.hidden[a].any() and not right.hidden[b].any()
        for x, y in np.argwhere(maybe):
            i, j = int(a[x]), int(b[y])
            if left is right and j <= i:
                continue
            one, two = root(left.order[i]), root(right.order[j] + shift)
            if one == two:
                continue
            both = int(most[x, y]) if exact else len(np.intersect1d(left.sets[i], right.sets[j], assume_unique=True))
            if 100 * both >= percent * (len(left.sets[i]) + len(right.sets[j]) - both):
                joined[two] = one
                yield left.order[i], right.order[j]


def _join_trees(percent: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")  # repeated rows of one document
        sides = [rows[rows["block"] == b].reset_index(drop=True) for b in sorted(rows["block"].unique())]
        sets = [[np.frombuffer(s, np.uint64) for s in side["shingles"]] for side in sides]
        slots, bits = _shared_slots([s for side in sets for s in side])
        cut = len(sets[0])
        trees = [SignatureTree(side, part, bits) for side, part in zip(sets, (slots[:cut], slots[cut:]))]
        ids = np.concatenate([side["id"].to_numpy() for side in sides])
        joined = list(range(len(ids)))
        links = []
        # Pairs inside one block matter here too: they save comparisons across the blocks.
        shift = 0
        for tree in trees:
            own = list(range(len(tree.sets)))
            for i, j in joined_pairs(tree, tree, percent, own, 0):
                links.append((ids[i + shift], ids[j + shift]))
            joined[shift : shift + len(own)] = [p + shift for p in own]
            shift += len(own)
        if len(trees) == 2:
            n = len(trees[0].sets)
            links += [(ids[i], ids[j + n]) for i, j in joined_pairs(trees[0], trees[1], percent, joined, n)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def similar_components(docs: DataFrame, text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to every row.

    Texts link when ``100 * shared >= percent * all`` of their distinct ``words``-word
    shingles (A-Z as a-z); ``component_id`` is the smallest ``doc_id`` reachable by links. A
    text with fewer words counts as one shingle; a null or wordless one links with nothing.
    Rows with a null id take part in no link. Rows repeated with one id are one text if equal.
    Input columns named like a result are replaced; an empty table gives an empty result.
    """
    body = docs.select(F.col(text).cast("string").alias("text"), F.col("doc_id").cast("long").alias("id"))

    def summary(shingles, bounds, batch):
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array(np.diff(bounds)), pa.array(_set_keys(shingles, bounds))], ["id", "n", "key"]
        )

    sets = written(_map_sets(body, text, words, "id long, n long, key long", summary), "jaccard-sets")

    # Equal sets stand together behind one text, the one with the smallest id.
    stands = sets.where("n > 0 AND id IS NOT NULL").groupBy("key").agg(F.min("id").alias("stand"), F.max("n").alias("n"))

    def signed(shingles, bounds, batch):
        signature, owner, level = _signatures(shingles, bounds, percent)
        keys = _set_keys(shingles, bounds)
        first = np.zeros(len(keys), bool)  # equal sets have equal signatures
        first[np.unique(keys, return_index=True)[1]] = True
        signature, owner, level = signature[first[owner]], owner[first[owner]], level[first[owner]]
        node = keys[owner] & ~LEVEL_BITS | level & LEVEL_BITS
        yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(node)], ["signature", "node"])

    signatures = _map_sets(body.where("id IS NOT NULL"), text, words, "signature long, node long", signed)
    # Signatures outweigh all else here, so they are shuffled once only.
    meets = signatures.withColumn("hub", F.min("node").over(Window.partitionBy("signature"))).where("node != hub")
    families = components(meets.select(F.col("node").alias("a"), F.col("hub").alias("b"))).select(
        F.col("node").bitwiseAND(F.lit(~LEVEL_BITS)).alias("set"), F.col("component").alias("family")
    )
    # Large families are cut into blocks by a hash; each pair of blocks meets in one task.
    placed = written(families.join(stands.withColumn("set", F.col("key").bitwiseAND(F.lit(~LEVEL_BITS))), "set"), "jaccard-families")
    blocks = placed.groupBy("family").agg(F.ceil(F.sum("n") / TREE_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int").alias("block")
    # One row per text with its families, one for each of two levels at most.
    members = placed.join(blocks, "family").groupBy(F.col("stand").alias("id"), "key").agg(
        F.collect_list(F.struct("family", "blocks", block)).alias("places")
    )

    def whole(shingles, bounds, batch):
        parts = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        match = pa.array(_set_keys(shingles, bounds)).to_numpy() == batch.column(3).to_numpy()
        rows = [batch.column(1), batch.column(2), pa.array(parts, pa.binary())]
        yield pa.RecordBatch.from_arrays(rows, ["id", "places", "shingles"]).filter(pa.array(match))

    texts = possible_matches(body, "id", members).join(members, "id").select("text", "id", "places", "key")
    place = "struct<family: long, blocks: int, block: int>"
    full = _map_sets(texts, text, words, f"id long, places array<{place}>, shingles binary", whole).select(
        "id", "shingles", F.inline("places")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = full.withColumn("other", other).withColumn(
        "low", F.least("block", "other")
    ).withColumn("high", F.greatest("block", "other"))
    links = cells.groupBy("family", "low", "high").applyInPandas(_join_trees(percent), "a long, b long")
    found = components(links).select(F.col("node").alias("stand"), F.col("component").alias("_component"))
    # From the standing texts back to all texts with the same set.
    classes = stands.join(found, "stand", "left").select(
        F.col("key").alias("_key"), F.coalesce("_component", "stand").alias("_component")
    )
    ids = sets.join(classes, F.col("key") == F.col("_key"), "left").groupBy("id").agg(
        F.max("n").alias("_n"), F.min("_component").alias("_component")
    )
    ids = ids.withColumnRenamed("id", "_id")
    joined = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return with_results(
        joined, n_shingles=F.col("_n"), component_id=F.coalesce("_component", F.col("doc_id"))
    ).drop("_id", "_n", "_component")
