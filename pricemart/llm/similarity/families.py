"""Answer-level skipping: derive a set's links from the results for a highly similar set.

Each distinct set belongs to one family and is represented by its *delta*: its symmetric difference
with the family's anchor. Only anchors are compared in full. The exact distance between two members
is then computed from their deltas and the symmetric difference of their anchors.

Jaccard distance is a metric, so the triangle inequality often avoids even that computation. Members
are bucketed into *rings* by distance from the anchor, and a pair of rings that is close or distant
enough is accepted or pruned without comparing individual members.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricemart.llm.components import find_min_reachable_nodes
from pricemart.llm.similarity.shingles import SHINGLE_BYTES, ShingledCorpus
from pricemart.llm.similarity.skip_index import JaccardBounds
from pricemart.workspace import materialize

FAMILY_RADIUS, RINGS = 0.4, 32
MEMBERS_PER_BLOCK = 256
# When sizing blocks, this many delta shingles count as one additional member.
SHINGLES_PER_MEMBER = 512
COLUMNS_AT_ONCE = 4096
ROUNDING = 1e-9

LINKS = pa.schema([("key", pa.binary()), ("root", pa.binary()), ("links", pa.int64())])


def build_families(corpus: ShingledCorpus, sets: DataFrame) -> DataFrame:
    """Materialize each set with its ``family``, ``anchor`` document, ``delta`` and ``distance``.

    MinHash only suggests anchors. A set with no nearby anchor becomes its own, so no links are lost.
    """
    suggested_anchors = materialize(_suggest_anchors(sets), "anchors")
    required_keys = (
        suggested_anchors.union(suggested_anchors.select("family", F.lit(None)))
        .groupBy("key")
        .agg(F.max("family").alias("family"))
    )
    texts = corpus.with_texts(sets.select("key", "document").join(required_keys, "key"))
    anchors = texts.select("key", "document", "text").toDF(
        "family", "anchor", "anchor_text"
    )
    within_radius = (
        texts.join(anchors, "family")
        .select(
            "key",
            "family",
            "anchor",
            corpus.difference("text", "anchor_text").alias("apart"),
        )
        .filter(F.col("apart.distance") <= FAMILY_RADIUS)
    )
    members = sets.join(within_radius, "key", "left").select(
        "key",
        "document",
        "size",
        "copies",
        F.coalesce("family", "key").alias("family"),
        F.coalesce("anchor", "document").alias("anchor"),
        F.coalesce("apart.shingles", F.lit(b"")).alias("delta"),
        F.coalesce("apart.distance", F.lit(0.0)).alias("distance"),
    )
    return materialize(members, "members")


def _suggest_anchors(sets: DataFrame) -> DataFrame:
    """Suggest each set's most frequent band leader as its anchor, omitting self-matches.

    A band's leader is its most central set, and centrality also breaks ties. A large cluster of
    near-duplicates therefore shares one central anchor instead of splitting into many families
    that must all be compared pairwise.
    """
    banded = _score_centrality(sets).select(
        "key", "standing", F.explode("bands").alias("band")
    )
    leaders = banded.groupBy("band").agg(F.max("standing").alias("leader"))

    def with_votes(leader: Column) -> Column:
        votes = F.size(F.filter("leaders", lambda other: other == leader))
        return F.struct(votes.alias("votes"), leader.alias("leader"))

    top_leader = F.array_max(F.transform("leaders", with_votes))["leader"]
    return (
        banded.join(materialize(leaders, "leaders"), "band")
        .groupBy("key")
        .agg(F.collect_list("leader").alias("leaders"))
        .select("key", top_leader["key"].alias("family"))
        .filter(F.col("key") != F.col("family"))
    )


def _score_centrality(sets: DataFrame) -> DataFrame:
    """Materialize sets that share ``bands``, scored (``standing``) by summed log bucket sizes."""
    banded = sets.select("key", "copies", F.explode("bands").alias("band"))
    shared_bands = materialize(
        banded.groupBy("band").count().filter("count > 1"), "bands"
    )
    # Sum integers so that the result doesn't depend on aggregation order.
    centrality = F.sum(F.floor(1000 * F.ln("count"))).alias("crowding")
    rank_key = F.struct(centrality, "copies", "key").alias("standing")
    by_set = banded.join(shared_bands, "band").groupBy("key", "copies")
    return materialize(
        by_set.agg(rank_key, F.collect_list("band").alias("bands")), "central"
    )


def derive_links(
    corpus: ShingledCorpus,
    members: DataFrame,
    candidates: DataFrame,
    bounds: JaccardBounds,
    count_links: bool,
) -> DataFrame:
    """Summarize all links within families and between candidate families without listing each pair.

    Each row places the set ``key`` in the component of ``root`` and adds ``links`` to its count of
    linked documents. If ``count_links`` is false, those counts are not meaningful, and rings that
    are connected through their anchors are never compared.
    """
    ring_members = members.withColumn("ring", _ring_key())
    max_distance = float(1 - bounds.threshold)
    weight = 1 + F.length("delta") / (SHINGLE_BYTES * SHINGLES_PER_MEMBER)
    rings = ring_members.groupBy("family", "anchor", "ring").agg(
        F.min("key").alias("head"),
        F.count("*").alias("sets"),
        F.sum("copies").alias("copies"),
        F.max("distance").alias("radius"),
        F.ceil(F.sum(weight) / MEMBERS_PER_BLOCK).alias("blocks"),
    )
    family_stats = rings.groupBy("family", "anchor").agg(
        F.max("radius").alias("radius"),
        F.collect_list(F.struct(*rings.columns[2:])).alias("rings"),
    )
    families = materialize(family_stats, "families")
    self_pairs = families.filter("radius > 0").select(
        "rings", "rings", F.lit(b""), F.lit(0.0)
    )
    distances = F.col("one.radius"), F.col("distance"), F.col("other.radius")
    upper_bound = sum(distances) if count_links else F.greatest(*distances)
    ring_pairs = materialize(
        _compare_anchors(corpus, families, candidates)
        .union(self_pairs)
        .withColumn("one", F.explode("one"))
        .withColumn("other", F.explode("other"))
        .filter(
            "distance > 0 OR one.ring < other.ring OR one.ring = other.ring AND one.sets > 1"
        )
        .filter(distances[1] - distances[0] - distances[2] <= max_distance + ROUNDING)
        .withColumn("is_near", upper_bound < max_distance - ROUNDING),
        "related",
    )
    outcomes = materialize(_aggregate_ring_outcomes(ring_pairs), "outcomes")
    ring_links = _link_whole_rings(ring_members, outcomes, ring_pairs.filter("is_near"))
    return ring_links.union(
        _link_by_deltas(
            ring_members, outcomes, ring_pairs.filter("NOT is_near"), bounds
        )
    )


def _ring_key() -> Column:
    """Build a member's ring key from its family key and a one-byte distance bucket."""
    bucket = F.ceil(F.col("distance") * RINGS / FAMILY_RADIUS)
    return F.concat("family", F.char(bucket).cast("binary"))


def _aggregate_ring_outcomes(pairs: DataFrame) -> DataFrame:
    """For each ring, count documents in near rings (``gain``) and flag any ``undecided`` pair."""
    symmetric_pairs = pairs.select("one", "other", "is_near").union(
        pairs.filter("one.ring != other.ring").select("other", "one", "is_near")
    )
    return symmetric_pairs.groupBy("one.ring", "one.head", "one.blocks").agg(
        F.expr("sum(other.copies) FILTER (WHERE is_near)").alias("gain"),
        F.expr("any(is_near AND one.ring = other.ring)").alias("with_own"),
        F.expr("any(NOT is_near)").alias("undecided"),
    )


def _link_whole_rings(
    members: DataFrame, outcomes: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Link all members across each ring pair, emitting one row per member and one per ring pair."""
    link_count = F.expr("gain - if(with_own, copies, 0)").alias("links")
    linked_members = members.join(outcomes.filter("gain > 0"), "ring")
    member_links = linked_members.select("key", F.col("head").alias("root"), link_count)
    return member_links.union(pairs.select("one.head", "other.head", F.lit(0)))


def _link_by_deltas(
    members: DataFrame, outcomes: DataFrame, pairs: DataFrame, bounds: JaccardBounds
) -> DataFrame:
    """Split undecided rings into blocks and compare the members of each block pair (a tile)."""
    tiles = (
        pairs.withColumn("left_block", F.explode(F.sequence(F.lit(1), "one.blocks")))
        .withColumn("right_block", F.explode(F.sequence(F.lit(1), "other.blocks")))
        .withColumns({"left": F.col("one.ring"), "right": F.col("other.ring")})
        .filter("left != right OR left_block <= right_block")
    )
    # Repartition explicitly to avoid skew: reusing the join's partitioning would leave all blocks
    # of a hot ring in one task.
    blocks = materialize(
        members.join(outcomes.filter("undecided"), "ring")
        .withColumn("block", F.pmod(F.xxhash64("key"), "blocks") + 1)
        .repartition("ring", "block")
        .groupBy("ring", "block")
        .agg(
            F.collect_list(F.struct("key", "size", "copies", "delta")).alias("members")
        ),
        "blocks",
    )

    def compare_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = (tile.as_py() for tile in batch.to_struct_array())
            rows = [row for tile in tiles for row in _tile_links(bounds=bounds, **tile)]
            yield pa.RecordBatch.from_pylist(rows, LINKS)

    return (
        tiles.join(blocks.toDF("left", "left_block", "these"), ["left", "left_block"])
        .join(blocks.toDF("right", "right_block", "those"), ["right", "right_block"])
        .select("these", "those", "bridge")
        .mapInArrow(compare_blocks, "key binary, root binary, links long")
    )


def _compare_anchors(
    corpus: ShingledCorpus, families: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compare the anchors of each candidate family pair.

    Returns both families' rings and the anchors' symmetric difference (``bridge``) and ``distance``.
    """
    candidate_ids = pairs.select(
        F.explode(F.array("left", "right")).alias("id")
    ).distinct()
    families_by_id = families.select(F.xxhash64("family"), "anchor", "rings").toDF(
        "id", "document", "rings"
    )
    anchors = corpus.with_texts(
        families_by_id.join(candidate_ids, "id", "left_semi")
    ).select("id", "rings", "text")
    return (
        pairs.join(anchors.toDF("left", "one", "text"), "left")
        .join(anchors.toDF("right", "other", "other_text"), "right")
        .withColumn("apart", corpus.difference("text", "other_text"))
        .select(
            "one", "other", F.col("apart.shingles").alias("bridge"), "apart.distance"
        )
    )


def _tile_links(
    these: list[dict], those: list[dict], bridge: bytes, bounds: JaccardBounds
) -> list[dict]:
    def get_field(members: list[dict], name: str) -> np.ndarray:
        return np.array([member[name] for member in members])

    left_sizes = get_field(these, "size")[:, None]
    right_sizes = get_field(those, "size")
    overlaps = (
        left_sizes + right_sizes - _symmetric_difference_sizes(these, those, bridge)
    ) // 2
    adjacency = overlaps >= bounds.overlap(left_sizes, right_sizes)
    is_same_block = these[0]["key"] == those[0]["key"]
    if is_same_block:
        np.fill_diagonal(adjacency, False)

    keys = sorted({member["key"] for member in these + those})
    key_to_node = {key: node for node, key in enumerate(keys)}
    left_nodes, right_nodes = (
        np.array([key_to_node[member["key"]] for member in block])
        for block in (these, those)
    )
    link_counts = np.zeros(len(keys), np.int64)
    link_counts[left_nodes], link_counts[right_nodes] = (
        adjacency @ get_field(those, "copies"),
        get_field(these, "copies") @ adjacency,
    )
    rows, cols = np.nonzero(adjacency)
    roots = find_min_reachable_nodes(left_nodes[rows], right_nodes[cols], len(keys))
    return [
        {"key": key, "root": keys[root], "links": count}
        for key, root, count in zip(keys, roots.tolist(), link_counts.tolist())
        if count
    ]


def _symmetric_difference_sizes(
    left_block: list[dict], right_block: list[dict], bridge: bytes
) -> np.ndarray:
    """Compute the symmetric difference size for every pair of sets across two blocks.

    Starts from the size of the anchors' symmetric difference (``bridge``). Each delta shingle
    subtracts one if it is in that difference and adds one otherwise. Shingles in both deltas cancel.
    """
    anchor_diff = np.frombuffer(bridge, np.uint64)

    def get_signs(shingles: np.ndarray) -> np.ndarray:
        return np.where(np.isin(shingles, anchor_diff), np.float32(-1), np.float32(1))

    def flatten_deltas(members: list[dict]) -> tuple[np.ndarray, np.ndarray, int]:
        lengths = [len(member["delta"]) // SHINGLE_BYTES for member in members]
        shingles = np.frombuffer(
            b"".join(member["delta"] for member in members), np.uint64
        )
        return np.repeat(np.arange(len(members)), lengths), shingles, len(members)

    sides = flatten_deltas(left_block), flatten_deltas(right_block)
    left, right = (
        np.bincount(member_indices, get_signs(delta), n_members)
        for member_indices, delta, n_members in sides
    )
    diff_sizes = len(anchor_diff) + np.add.outer(left, right).astype(np.int64)
    common_shingles = np.intersect1d(sides[0][1], sides[1][1])
    for start in range(0, len(common_shingles), COLUMNS_AT_ONCE):
        shingles = common_shingles[start : start + COLUMNS_AT_ONCE]
        left, right = (_incidence_matrix(*side, shingles) for side in sides)
        diff_sizes -= 2 * ((left * get_signs(shingles)) @ right.T).astype(np.int64)
    return diff_sizes


def _incidence_matrix(
    member_indices: np.ndarray,
    member_shingles: np.ndarray,
    n_members: int,
    shingles: np.ndarray,
) -> np.ndarray:
    """Build a binary member-by-shingle incidence matrix. ``shingles`` must be sorted."""
    positions = np.searchsorted(shingles, member_shingles) % len(shingles)
    found = shingles[positions] == member_shingles
    matrix = np.zeros((n_members, len(shingles)), np.float32)
    matrix[member_indices[found], positions[found]] = 1
    return matrix
