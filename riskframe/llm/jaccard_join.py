"""Link texts whose sets of word shingles are alike, by prefixes of token combinations.

Tokens (hashed shingles) have one global order: rare ones first, then those that many documents
share. If two sets are alike enough, few tokens of either lack in the other, so the first tokens
of both must share something: one rare token, or, where the prefix has to be extended into the
frequent tokens, a pair of frequent tokens of the same class. Those are the signatures that are
indexed. Requiring pairs keeps documents that only share a common passage apart.

Documents with equal sets are one node from the start. Nodes with a signature in common are first
compared with one of them, their hub: the one with the fewest rare tokens, which is nearest to the
text that the others were copied from. What that leaves in different components is compared pair by
pair where at most SMALL_GROUP nodes share the signature. In a larger group each node is described by its
difference from the hub. Two alike nodes, one of which is not alike the hub, differ from the hub in
the same way in part, so that only nodes that share such a difference meet. No link is lost, and
neither a common passage nor a text with many loose copies makes all its documents meet.

What two prefixes share bounds what their sets can share, which settles most pairs before any
whole set is fetched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.components import components
from riskframe.llm.storage import sized, written
from riskframe.llm.text_arrays import LOWER, SPACED, SpanHasher, find_words, mix, shingle_hashes, text_chunks

MAP_BITS = 1 << 26
CELL_PARTS = 1024
PART_CELLS = (1 << 32) // CELL_PARTS
HELD_TOKENS = 1 << 20
FREQUENT_FROM = 40
SMALL_GROUP = 100
_FREQUENT = np.uint64(1 << 63)


def token_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Distinct tokens, 63 bits each and sorted, of the lower-cased words of each row."""
    for _, data, offsets in text_chunks(column):
        data = LOWER[data]
        words = find_words(data, offsets, SPACED)
        rows, hashes = shingle_hashes(SpanHasher(data)(words.start, words.end), words, size)
        order = np.argsort(rows, kind="stable")
        bounds = np.searchsorted(rows[order], np.arange(len(offsets)))
        hashes = hashes[order] >> np.uint64(1)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[a:b])


def set_key(tokens: np.ndarray) -> int:
    """A number for the whole set; equal for equal sets."""
    return int(mix(np.array([mix(tokens + np.uint64(len(tokens))).sum(dtype=np.uint64)]))[0].astype(np.int64))


def least_overlap(size: int, percent: int) -> int:
    """Fewest tokens that a set of `size` shares with any set that is at least `percent` alike."""
    return -(-size * percent // 100)


def signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """What two alike sets have in common at least once. Frequent tokens have the highest bit set.

    The prefix is long enough when it holds one more token than may be missing from the other
    set; in a class of frequent tokens the first one does not count, as only pairs are indexed.
    The number of classes follows the size of the set, in steps within which alike sets differ by
    one at most, and each set is indexed for its own step and the next.
    """
    size = len(tokens)
    needed = size - least_overlap(size, percent) + 1
    rare = int(np.searchsorted(tokens, _FREQUENT))
    if size < 3 or rare >= needed:
        return tokens[: needed if size >= 3 else 0]
    found = [tokens[:rare]]
    own = int(np.floor(np.log(size) / np.log(100 / percent) + 1e-9))
    frequent = tokens[rare:]
    for step in (own, own + 1):
        classes = max(1, int((100 / percent) ** step / 16))
        members: dict[int, list[int]] = {}
        firsts, seconds, counted = [], [], rare
        for place, kind in enumerate((frequent % np.uint64(classes)).tolist()):
            earlier = members.setdefault(kind, [])
            firsts += earlier
            seconds += [place] * len(earlier)
            counted += bool(earlier)
            earlier.append(place)
            if counted >= needed:
                break
        found.append(mix(frequent[firsts] * np.uint64(3) + frequent[seconds] + np.uint64(step)))
    return np.concatenate(found)


def _marked(bits: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Which tokens have their bit set in a bit map."""
    place = tokens % np.uint64(MAP_BITS)
    return (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _index(frequent: np.ndarray, size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, rare, plain, found = [], [], [], [], []
            for tokens in token_sets(batch.column("text"), size):
                counts.append(len(tokens))
                keys.append(set_key(tokens))
                ordered = np.sort(tokens | np.where(_marked(frequent, tokens), _FREQUENT, np.uint64(0)))
                rare.append(int(np.searchsorted(ordered, _FREQUENT)))
                found.append(signatures(ordered, percent).view(np.int64))
                plain.append(len(found[-1]) > 0 and np.array_equal(found[-1], ordered[: len(found[-1])].view(np.int64)))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))
            columns = [batch.column("id"), batch.column("text_key"), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()), pa.array(rare, pa.int64()), pa.array(plain, pa.bool_()), lists]
            yield pa.record_batch(columns, names=["id", "text_key", "n", "key", "rare", "plain", "signatures"])

    return run


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(token_sets(batch.column("text"), size))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)))
            yield pa.record_batch([pa.array(list(map(set_key, found)), pa.int64()), lists], names=["key", "tokens"])

    return run


def _shared_signatures(bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("signatures")
            found = lists.flatten().to_numpy(zero_copy_only=False)
            rows = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            kept = _marked(bits, found.view(np.uint64))
            ends = np.cumsum([0, *np.bincount(rows[kept], minlength=batch.num_rows)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found[kept]))
            yield pa.record_batch([*(batch.column(c) for c in ("key", "n", "rare", "plain")), lists], names=["key", "n", "rare", "plain", "signatures"])

    return run


def _only_marked(bits: np.ndarray, column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_marked(bits, batch.column(column).to_numpy().view(np.uint64))))

    return run


def bit_map(numbers: DataFrame) -> np.ndarray:
    """A bit map of fixed size with the bits of all numbers in the only column of a table."""
    unsigned = F.col(numbers.columns[0]).bitwiseAND(F.lit(MAP_BITS - 1)) + 1
    maps = numbers.groupBy(F.bitmap_bucket_number(unsigned).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(unsigned)).alias("bits"))
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    for row in maps.toLocalIterator():  # MAP_BITS / 32768 rows of 4 KB at most
        bits[(row["at"] - 1) * 4096 : row["at"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _count_tokens(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count tokens in 2**32 cells: their place in a bit map, five more bits, and one bit of the set's key."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(held), return_counts=True)
        bounds = np.searchsorted(cells, np.arange(1, CELL_PARTS) * PART_CELLS)
        steps = [np.diff(part, prepend=np.uint32(i * PART_CELLS)) for i, part in enumerate(np.split(cells, bounds))]
        # The bytes of a rank stand together, as the high ones are zero and take no room in the shuffle.
        columns = [[step.view(np.uint8).reshape(-1, 4).T.tobytes() for step in steps]]
        columns.append([part.tobytes() for part in np.split(np.minimum(counts, 255).astype(np.uint8), bounds)])
        return pa.record_batch([pa.array(range(CELL_PARTS), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], names=["part", "steps", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for tokens in token_sets(batch.column("text"), size):
                cells = (tokens % np.uint64(MAP_BITS)) << np.uint64(6) | (tokens >> np.uint64(26) & np.uint64(31)) << np.uint64(1)
                held.append((cells | np.uint64(set_key(tokens) & 1)).astype(np.uint32))
                total += len(tokens)
                if total >= HELD_TOKENS:
                    yield packed(held)
                    held, total = [], 0
        if total:
            yield packed(held)

    return run


def _frequent_places(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up the counts of each part, whose rows follow one another, and mark the frequent places as bits."""

    def marked(part: int, frequent: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(frequent, bitorder="little").tobytes()
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([bits], pa.binary())], names=["part", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts, frequent = None, np.zeros(PART_CELLS, np.uint8), np.zeros(PART_CELLS // 64, bool)
        for batch in batches:
            for part, steps, more in zip(*(batch.column(c).to_pylist() for c in ("part", "steps", "counts")), strict=True):
                if part != current:
                    if current is not None:
                        yield marked(current, frequent)
                    current = part
                    counts[:] = frequent[:] = 0
                cells = np.cumsum(np.frombuffer(steps, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel(), dtype=np.int64)
                counts[cells] = np.minimum(counts[cells].astype(np.uint16) + np.frombuffer(more, np.uint8), 255)
                own, others = counts[cells].astype(np.uint16), counts[cells ^ 1]
                frequent[cells[(others > 0) & (own + others >= least)] >> 6] = True
        if current is not None:
            yield marked(current, frequent)

    return run


def frequent_tokens(texts: DataFrame, size: int) -> np.ndarray:
    """A bit map of tokens that FREQUENT_FROM documents or more have, which do not all have equal sets.

    All documents count. Tokens that fall into one cell are counted as one; that only sets the
    order of tokens, so it may cost time but changes no result.
    """
    counted = texts.select("text").mapInArrow(_count_tokens(size), "part int, steps binary, counts binary")
    parts = counted.repartition("part").sortWithinPartitions("part").mapInArrow(_frequent_places(FREQUENT_FROM), "part int, bits binary")
    bits = np.zeros(MAP_BITS // 8, np.uint8)
    width = len(bits) // CELL_PARTS
    for row in parts.collect():  # CELL_PARTS rows of 8 KB at most
        bits[row["part"] * width : (row["part"] + 1) * width] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _whole_sets(keys: DataFrame, texts: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """The tokens of the nodes in the only column of `keys`."""
    ids = sized(written(nodes.join(sized(keys.distinct()), "key", "left_semi").select("id"), "jaccard-ids"))
    return written(texts.join(ids, "id", "left_semi").mapInArrow(_sets(size), "key long, tokens array<long>").dropDuplicates(["key"]), "jaccard-sets")


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Append the tokens of both nodes of each pair (a, b)."""
    of_a, of_b = (sets.select(F.col("key").alias(c), F.col("tokens").alias(f"of_{c}")) for c in "ab")
    return pairs.join(of_a, "a").join(of_b, "b")


def _alike(pairs: DataFrame, texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose sets are at least `percent` alike."""
    pairs = written(pairs, "jaccard-pairs")
    both = _with_sets(pairs, _whole_sets(pairs.select(F.col("a").alias("key")).unionAll(pairs.select("b")), texts, nodes, size))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _sharing_differences(spokes: DataFrame, texts: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes of the same hub that may be alike although one is not alike the hub.

    `spokes` has (a, b): a hub and one of its nodes. Sets are alike if their difference, the tokens
    that only one of them has, is at most r/q of their summed sizes, with q = 100 + percent and
    r = 100 - percent. Let x and y differ from the hub by dx and dy tokens. They differ from each
    other by dx + dy less twice what the two differences share, so alike sets share at least
    (dx + dy - r/q * (|x| + |y|)) / 2 of them. That is above 0 if x or y is far, that is, not alike
    the hub, and gives a prefix of each difference (what the hub lacks comes first) in which they
    meet: a short one for a far partner, a long one where only the node itself is far.
    """
    q, r = 100 + percent, 100 - percent
    spokes = written(spokes, "jaccard-spokes")
    both = _with_sets(spokes, _whole_sets(spokes.select(F.col("a").alias("key")).unionAll(spokes.select("b")), texts, nodes, size))
    differences = both.select(
        F.col("a").alias("hub"), F.col("b").alias("key"), F.size("of_a").alias("hub_n"), F.size("of_b").alias("n"),
        F.concat(F.array_sort(F.array_except("of_b", "of_a")), F.array_sort(F.array_except("of_a", "of_b"))).alias("tokens"),
    ).withColumn("d", F.size("tokens"))
    far = f"d * {q} > (n + hub_n) * {r}"
    short = f"d - (d * {q} + (hub_n - n) * {r}) div {2 * q}"
    long = f"d - (d * {q} - (hub_n + n) * {r}) div {2 * q}"
    prefix = f"slice(tokens, 1, int(if({far}, greatest({short}, {long}), {short})))"
    differences = written(differences.selectExpr("hub", "key", "n", "d", f"{far} as far", f"{short} as short", f"{prefix} as tokens"), "jaccard-differences")
    entries = differences.selectExpr("hub", "key", "n", "d", "far", "short", "posexplode(tokens) as (place, token)")
    entries = entries.withColumn("token", F.xxhash64("hub", "token"))
    shared = bit_map(entries.groupBy("token").count().filter("count > 1").select("token"))
    entries = written(entries.mapInArrow(_only_marked(shared, "token"), entries.schema), "jaccard-entries")
    x, y = entries.filter("far").alias("x"), entries.filter("place < short").alias("y")
    meets = (
        "x.token = y.token and x.hub = y.hub and (not y.far or (x.place < x.short and x.key < y.key))"
        f" and least(x.n, y.n) * 100 >= greatest(x.n, y.n) * {percent}"
        f" and 2 * {q} * least(x.d - x.place, y.d - y.place) >= (x.d + y.d) * {q} - (x.n + y.n) * {r}"
    )
    return x.join(y, F.expr(meets)).select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()


def _promising(meetings: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that may be alike, from rows (x, y) for signatures that they share.

    Whatever the prefix that ends first shares with the other set lies in the other prefix too, and
    a set has one token less beyond its prefix than it must share. So the number of shared
    signatures bounds the overlap, if neither prefix was extended into pairs of frequent tokens.
    `meetings` may lack some of a pair's signatures, those with another hub for instance. Pairs for
    which its rows are too few are therefore judged by the signatures that `nodes` has for both.
    """
    beyond = f"(greatest(x.n, y.n) * {percent} + 99) div 100 - 1"
    enough = f"(shared + beyond) * {100 + percent} >= total * {percent}"
    counted = (
        meetings.filter(f"least(x.n, y.n) * 100 >= greatest(x.n, y.n) * {percent}")
        .groupBy(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
        .agg(
            F.count("*").alias("shared"), F.first(F.expr("x.plain and y.plain")).alias("plain"),
            F.first(F.expr(beyond)).alias("beyond"), F.first(F.expr("x.n + y.n")).alias("total"),
        )
    )
    counted = written(counted, "jaccard-counted")
    of_a, of_b = (nodes.select(F.col("key").alias(c), F.col("signatures").alias(f"of_{c}")) for c in "ab")
    unsure = counted.filter(f"plain and not {enough}").drop("shared").join(of_a, "a").join(of_b, "b")
    unsure = unsure.withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
    return counted.filter(f"not plain or {enough}").select("a", "b").unionAll(unsure.filter(enough).select("a", "b"))


def link_near_duplicates(documents: DataFrame, *, key: str = "doc_id", words: int = 5, percent: int = 75) -> DataFrame:
    """Append n_shingles and component_id, the smallest id that a document reaches by links.

    Two documents link when their sets of shingles of `words` lower-cased words are at least
    `percent` alike (intersection over union). A text of fewer words has one shingle; null and
    blank texts have none and link with nothing. Repeated rows keep their number, and rows with
    one id but different texts are each linked for themselves. Rows without an id link with nothing
    and have a null component. Other columns than these and the text stay.
    """
    kept = F.struct(*documents.drop("text", "n_shingles", "component_id").columns).alias("row")
    rows = documents.select(F.col(key).alias("id"), F.xxhash64("text").alias("text_key"), "text", kept)
    texts = rows.select("id", "text_key", "text").filter("id is not null")
    indexed = texts.mapInArrow(
        _index(frequent_tokens(texts, words), words, percent),
        T.StructType([texts.schema["id"], *T.StructType.fromDDL("text_key long, n long, key long, rare long, plain boolean, signatures array<long>").fields]),
    )
    indexed = written(indexed, "jaccard-index")
    firsts = indexed.filter("n > 0").groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copied = sized(written(firsts.filter("copies > 1").select("key", "first"), "jaccard-copies"))
    nodes = indexed.filter("n > 0").join(copied, "key", "left").filter("first is null or id = first").drop("first")
    counted = nodes.select(F.explode("signatures").alias("signature")).groupBy("signature").count().filter("count > 1")
    sharing = nodes.select("key", "n", "rare", "plain", "signatures").mapInArrow(
        _shared_signatures(bit_map(counted.select("signature"))), "key long, n long, rare long, plain boolean, signatures array<long>"
    )
    sharing = written(sharing.filter(F.size("signatures") > 0), "jaccard-members")
    members = sharing.select("key", "n", "rare", "plain", F.explode("signatures").alias("signature"))
    node = F.struct("key", "n", "plain")
    hubs = members.groupBy("signature").agg(F.min_by(node, F.struct("rare", -F.col("n"), "key")).alias("hub"), F.count("*").alias("nodes"))
    hubs = written(hubs.filter("nodes > 1"), "jaccard-hubs")
    spokes = members.join(hubs, "signature").filter("key <> hub.key")
    spokes = written(spokes.select("signature", "nodes", "hub", node.alias("node")), "jaccard-meetings")
    meetings = spokes.select(F.col("hub").alias("x"), F.col("node").alias("y"))
    near = written(_alike(_promising(meetings, sharing, percent), texts, nodes, words, percent), "jaccard-links")
    roots = sized(components(near))
    root_of_node, root_of_hub = (roots.select(F.col("node").alias(f"{c}_key"), F.col("root").alias(f"{c}_root")) for c in ("node", "hub"))
    placed = (
        spokes.filter("nodes > 2").withColumn("node_key", F.col("node.key")).withColumn("hub_key", F.col("hub.key"))
        .join(root_of_node, "node_key", "left").join(root_of_hub, "hub_key", "left")
        .withColumn("root", F.coalesce("node_root", "node_key"))
        .withColumn("apart", F.col("root") != F.coalesce("hub_root", "hub_key"))
    )
    placed = written(placed.select("signature", "nodes", "hub_key", "node", "root", "apart"), "jaccard-placed")
    open_groups = placed.groupBy("signature").agg(F.max("apart").alias("open")).filter("open")
    placed = written(placed.join(open_groups.select("signature"), "signature", "left_semi"), "jaccard-apart")
    small = placed.filter(f"nodes <= {SMALL_GROUP}")
    others = small.select("signature", F.col("node").alias("y"), F.col("root").alias("other"))
    crossing = small.select("signature", F.col("node").alias("x"), "root").join(others, "signature").filter("root < other")
    crossing = crossing.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y"))
    large = placed.filter(f"nodes > {SMALL_GROUP}").select(F.col("hub_key").alias("a"), F.col("node.key").alias("b")).distinct()
    left = _promising(crossing, sharing, percent).unionAll(_sharing_differences(large, texts, nodes, words, percent)).distinct()
    links = written(near.unionAll(_alike(left, texts, nodes, words, percent)), "jaccard-links")
    roots = components(links)
    rooted = nodes.join(roots.withColumnRenamed("node", "key"), "key", "left").select("key", F.coalesce("root", "key").alias("root"), "id")
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    placed = rooted.join(smallest, "root").select("key", "component_id").distinct()
    found = indexed.select("id", "text_key", "n", "key").distinct().join(placed, "key", "left")
    found = found.select("id", "text_key", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
    return rows.drop("text").join(found, ["id", "text_key"], "left").select("row.*", "n_shingles", "component_id")
