"""Candidate pair generation for the Jaccard join, using posting lists keyed by signature.

Each set is a ``node``. The cost of probing a posting list is its length, and each set allocates
its probe steps (see ``segments``) to its cheapest lists, which avoids segments dominated by
boilerplate. If a set only needs lists with no members from other components, it is guaranteed to
have no remaining match.

Posting lists are never collected. Their lengths come from an aggregate that is materialized before
the join, so that adaptive query execution can split the skewed partition of a long list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cryoledger.operators.prefilter import prefilter_by_keys
from cryoledger.workspace import materialize

_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(8)]
_MEMBERS_PER_BUCKET = 1024


def _join_posting_lists(
    postings: DataFrame, posting_lists: DataFrame, join_key: str
) -> DataFrame:
    """Join postings to ``posting_lists``, dropping most unmatched rows before the shuffle."""
    posting_lists = materialize(posting_lists)
    return prefilter_by_keys(postings, posting_lists.select(join_key)).join(
        posting_lists, join_key
    )


def _prune_lookups(
    lookups: DataFrame, step_cost: Column, *tiebreakers: Column
) -> DataFrame:
    """Drop each set's ``spare`` most expensive steps, along with any zero-cost lookups."""
    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        F.desc("price"), *tiebreakers
    )
    return (
        lookups.repartition("node")
        .withColumn("price", step_cost)
        .withColumn("rank", F.dense_rank().over(cost_desc_window))
        .filter("rank > spare AND cost > 0")
    )


def screen_candidate_nodes(sets: DataFrame) -> DataFrame:
    """Return each ``node`` that must probe a shared whole segment, with its most likely match.

    The match, ``leader``, is the other node that is most often the minimum of the probed posting
    lists, or the node itself if it is the minimum of all of them.
    """
    postings = sets.selectExpr(
        "node", "posexplode_outer(bands) AS (band, content)"
    ).selectExpr(
        "node", "band", "content.spare", "explode(content.signatures) AS signature"
    )
    list_stats = postings.groupBy("signature").agg(
        (F.count("*") - 1).alias("cost"), F.min("node").alias("leader")
    )
    lookups = _join_posting_lists(postings, list_stats.filter("cost > 0"), "signature")
    probes = _prune_lookups(lookups, F.col("cost"), F.col("signature"))
    leader_counts = probes.groupBy("node", "leader").count()
    top_leader = F.expr("max_by(leader, IF(leader = node, 0, count)) AS leader")
    return leader_counts.groupBy("node").agg(top_leader)


def compute_filter_features(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute features from each set's ``tokens`` for pruning pairs without reading their text.

    ``private`` counts tokens found in no other ``component``, which differ in every pair. It gives
    an upper bound on the size of a match, ``largest_partner``, and sets with too many such tokens
    are dropped. Each remaining token flips one bit of an XOR sketch, so the Hamming distance
    between two sketches is a lower bound on the number of tokens in which the sets differ.
    """
    tokens = sets.selectExpr("*", "bigint(size(tokens)) AS size").selectExpr(
        "node", "component", "size", "explode(tokens) AS token"
    )
    token_stats = tokens.groupBy("token").agg(
        F.expr("min(component) < max(component) AS mixed")
    )
    shared_tokens = _join_posting_lists(
        tokens, token_stats.filter("mixed").drop("mixed"), "token"
    )
    word_index = f"pmod(token >> 6, {len(_SKETCH_COLUMNS)})"
    bit_mask = "shiftleft(1L, int(token & 63))"
    sketch_exprs = (
        f"bit_xor(IF({word_index} = {i}, {bit_mask}, 0)) AS {name}"
        for i, name in enumerate(_SKETCH_COLUMNS)
    )
    return (
        shared_tokens.groupBy("node", "size")
        .agg(
            F.expr("size - count(*) AS private"),
            F.expr(
                f"count(*) * {100 + threshold_pct} DIV {threshold_pct} - size AS largest_partner"
            ),
            *map(F.expr, sketch_exprs),
        )
        .filter(f"100 * largest_partner >= {threshold_pct} * size")
    )


def build_shared_postings(sets: DataFrame) -> DataFrame:
    """Return whole-segment and deletion postings whose list spans more than one ``component``.

    Every matching pair has a node flagged ``may_be_smaller``, so the list must also contain one.
    """
    postings = (
        sets.selectExpr("*", "posexplode_outer(bands) AS (band, content)")
        .selectExpr("*", "content.spare", "size(content.deleted_from) AS first_whole")
        .selectExpr(
            "*", "posexplode(arrays_zip(content.signatures, content.deleted_from))"
        )
        .selectExpr(
            "node",
            "component",
            "may_be_smaller",
            "band",
            "spare",
            "coalesce(col.deleted_from, pos - first_whole) AS segment",
            "col.deleted_from IS NOT NULL AS deleted",
            "col.signatures AS signature",
        )
    )
    list_stats = postings.groupBy("signature").agg(
        F.expr("count_if(NOT deleted) AS wholes"),
        F.expr("count_if(deleted) AS deletions"),
        F.expr("min(component) < max(component) AND bool_or(may_be_smaller) AS mixed"),
    )
    return _join_posting_lists(
        postings, list_stats.filter("mixed AND wholes > 0").drop("mixed"), "signature"
    )


def choose_probes(postings: DataFrame) -> DataFrame:
    """Return the ``list`` id and ``length`` of each posting list that a ``node`` must probe.

    Step 1 looks up a segment among whole segments. Step 2 looks it up among deletion variants, and
    its own deletion variants among whole segments. Step 2 requires step 1, so costs are cumulative.
    """
    targets = F.expr("explode(IF(deleted, array(false), array(false, true)))")
    lookups = postings.withColumn("among_deletions", targets).selectExpr(
        "node",
        "band",
        "spare",
        "segment",
        "IF(deleted OR among_deletions, 2, 1) AS step",
        "xxhash64(signature, among_deletions) AS list",
        "IF(among_deletions, deletions, wholes) AS length",
        "length - int(step = 1) AS cost",
    )
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("node", "band", "segment").orderBy("step")
    )
    probes = _prune_lookups(lookups, cumulative_cost, F.desc("step"), F.col("segment"))
    return probes.select("node", "list", "length")


def get_posting_list_members(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Return each probed list's nodes, with a pseudo-random ``position`` in ``[0, length)``."""
    members = postings.selectExpr(
        "node",
        "xxhash64(signature, deleted) AS list",
        "pmod(xxhash64(signature, node), IF(deleted, deletions, wholes)) AS position",
    )
    return materialize(prefilter_by_keys(members, probes.select("list")))


def generate_candidate_pairs(
    probes: DataFrame, members: DataFrame, features: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return cross-component candidate pairs ``a``, ``b`` with a lower bound on their ``distance``.

    ``features`` is the output of ``compute_filter_features`` plus each node's ``component`` and
    ``kin``. Either node of a pair would find the match, so only the one in the smaller component
    probes. Posting lists are grouped by set size, and a probe skips groups that fail the size
    filter or contain no larger component. Members of a large near-duplicate cluster are therefore
    never compared with each other. To limit skew, large groups are split into buckets (``shelf``)
    that are spread across tasks.
    """
    b_features = features.toDF(*(f"b_{name}" for name in features.columns))
    bucket_expr = f"position DIV {_MEMBERS_PER_BUCKET} AS shelf"
    bucketed_members = members.selectExpr("node AS b_node", "list", bucket_expr).join(
        b_features, "b_node"
    )
    size_groups = bucketed_members.groupBy("list", "b_size").agg(
        F.expr("max((b_kin AS kin, b_component AS component)) AS top"),
        F.expr("max(b_largest_partner) AS reach"),
        F.expr("min(shelf) AS first_shelf"),
        F.expr("max(shelf) AS last_shelf"),
    )
    hamming_expr = " + ".join(
        f"bit_count({name} ^ b_{name})" for name in _SKETCH_COLUMNS
    )
    return (
        probes.join(features, "node")
        .join(materialize(size_groups), "list")
        .filter(
            "(kin, component) < top AND b_size <= largest_partner AND size <= reach"
        )
        .withColumn("shelf", F.explode(F.sequence("first_shelf", "last_shelf")))
        .join(bucketed_members, ["list", "shelf", "b_size"])
        .withColumn("distance", F.expr(f"private + b_private + {hamming_expr}"))
        .filter("kin < b_kin OR kin = b_kin AND component < b_component")
        .filter(
            f"distance * {100 + threshold_pct} <= (size + b_size) * {100 - threshold_pct}"
        )
        .selectExpr("node AS a", "b_node AS b", "distance")
    )
