"""Content-based suggestions over the catalog.

A user's *profile* is the set of labels among their own catalog rows (the
first ``cap`` rows by stars). For every profile label the user is offered the
most-starred rows of that label owned by someone else.

All users are answered in one plan. Per-group top-k is written as
``row_number() <= k`` so Catalyst inserts a partial ``WindowGroupLimit`` below
each shuffle: a hot group (one owner holding a third of the catalog, or one
dominant label) is cut down to k rows inside every map task before it moves.

The candidate side is pruned before it meets the profiles: keep the top k rows
per (label, owner), then the top 2k of those per label. Excluding one owner
removes at most k of them, so every user's answer is still inside the pruned
set, which holds at most 2k rows per label no matter how large the catalog is.
Adaptive execution sees that size at run time and broadcasts it; beyond the
broadcast threshold it stays a shuffled join on label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.names import name_tokens, norm_name
from starlens.functions.urls import repo_name
from starlens.session import ensure_lineage_checkpoints

DEFAULT_K = 5
PROFILE_CAP = 1000
WIDE_K = 100


def by_stars() -> list[Column]:
    """Catalog order for suggestions: stars descending, then url ascending."""
    return [F.col("stars").desc(), F.col("url").asc()]


def by_url() -> list[Column]:
    return [F.col("url").asc()]


def top_n(df: DataFrame, partition_cols: list, order_cols: list[Column], n: int, rank_col: str) -> DataFrame:
    """Rows ranked 1..n within each partition group (ties broken by ``order_cols``)."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def requesting_users(requests: DataFrame) -> DataFrame:
    """Distinct normalised user names that asked for suggestions (empty names dropped)."""
    return (
        requests.select(norm_name("user_name").alias("user_name"))
        .where(F.col("user_name") != "")
        .distinct()
    )


def with_owner_key(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("owner_key", norm_name("owner"))


def own_rows(catalog: DataFrame, users: DataFrame | None, cap: int = PROFILE_CAP) -> DataFrame:
    """A user's own catalog rows by stars descending, at most ``cap`` per user.

    ``users=None`` ranks the rows of every owner. Columns: user_name, rank,
    url, owner, stars, label.
    """
    cat = catalog if "owner_key" in catalog.columns else with_owner_key(catalog)
    if users is not None:
        cat = cat.join(users.select(F.col("user_name").alias("owner_key")), "owner_key", "left_semi")
    cat = cat.where(F.col("owner_key") != "")
    ranked = top_n(cat, ["owner_key"], by_stars(), cap, "rank")
    return ranked.select(
        F.col("owner_key").alias("user_name"), "rank", "url", "owner", "stars", "label"
    )


def label_profile(own: DataFrame) -> DataFrame:
    """Distinct labels of each user's own rows in first-seen order.

    Columns: user_name, label, label_rank (1 = label of the user's top row),
    n_rows (own rows carrying the label).
    """
    prof = own.groupBy("user_name", "label").agg(
        F.min("rank").alias("first_rank"), F.count(F.lit(1)).cast("int").alias("n_rows")
    )
    w = Window.partitionBy("user_name").orderBy("first_rank")
    return prof.withColumn("label_rank", F.row_number().over(w).cast("int")).select(
        "user_name", "label", "label_rank", "n_rows"
    )


def label_candidates(catalog: DataFrame, k: int, order_cols: list[Column]) -> DataFrame:
    """The only rows that can appear in any user's top ``k`` for a label.

    Top ``k`` per (label, owner), then top ``2k`` per label, both in ``order_cols``.
    """
    cat = catalog if "owner_key" in catalog.columns else with_owner_key(catalog)
    per_owner = top_n(cat, ["label", "owner_key"], order_cols, k, "_owner_rank")
    per_label = top_n(per_owner, ["label"], order_cols, 2 * k, "_label_rank")
    return per_label.drop("_owner_rank", "_label_rank")


def first_of_others(profile: DataFrame, cands: DataFrame, k: int, order_cols: list[Column]) -> DataFrame:
    """The first ``k`` candidates of every profile label that the user does not own, numbered in ``rnk``.

    The candidates of a label are numbered once for all users. A user's number
    for a candidate is that position less the user's own rows before it, so the
    pairs of users and candidates are never sorted or shuffled. Candidates
    without an owner are offered to nobody.
    """
    in_label = Window.partitionBy("label").orderBy(*order_cols)
    # With the key taken from the stored owner, both uses of the candidates need the same columns and share one shuffle.
    offered = with_owner_key(cands).where(F.col("owner_key").isNotNull()).withColumn("_pos", F.row_number().over(in_label))
    own = offered.groupBy("label", F.col("owner_key").alias("user_name")).agg(F.collect_list("_pos").alias("_own"))
    wanted = profile.join(own, ["label", "user_name"], "left").withColumn("_own", F.coalesce("_own", F.array().cast("array<int>")))
    near = (F.col("_pos") <= F.lit(k) + F.size("_own")) & (F.col("owner_key") != F.col("user_name"))
    own_before = F.size(F.filter("_own", lambda own_pos: own_pos < F.col("_pos")))
    return wanted.join(offered, "label").where(near).withColumn("rnk", F.col("_pos") - own_before).where(F.col("rnk") <= k)


def recommend_per_label(
    catalog: DataFrame,
    users: DataFrame | None,
    k: int = DEFAULT_K,
    cap: int = PROFILE_CAP,
    order: str = "stars",
) -> DataFrame:
    """For each user and profile label, the first ``k`` rows of other owners.

    ``order="stars"`` ranks candidates by stars descending then url (the
    suggestion list); ``order="url"`` by url only (the wide variant).
    Columns: user_name, label, label_rank, rnk, url, owner, stars.
    """
    order_cols = by_stars() if order == "stars" else by_url()
    cat = with_owner_key(catalog)
    profile = label_profile(own_rows(cat, users, cap))
    cands = label_candidates(cat, k, order_cols)
    ranked = first_of_others(profile, cands, k, order_cols)
    return ranked.select("user_name", "label", "label_rank", "rnk", "url", "owner", "stars")


def suggestion_list(recs: DataFrame) -> DataFrame:
    """Concatenate each user's per-label lists in profile order and name the repositories.

    Input: rows of :func:`recommend_per_label`. Lists are not re-sorted by
    stars; ``position`` follows (label_rank, rnk).
    """
    w = Window.partitionBy("user_name").orderBy("label_rank", "rnk")
    return recs.select(
        "user_name",
        F.row_number().over(w).cast("int").alias("position"),
        repo_name(F.col("url")).alias("name"),
        "stars",
        "label",
        "url",
    )


def rank_within(df: DataFrame, group: str | list[str], order_cols: list[Column], rank_col: str,
                partitions: int | None = None) -> DataFrame:
    """Number the rows of every ``group`` 1..n in ``order_cols`` without one task per group.

    The rows are range-partitioned on (group, order), so a large group spans
    several partitions in order. Inside a partition the rows are sorted and
    numbered; a small table of row counts per (partition, group), at most
    partitions x groups rows, then gives each partition the number of the
    group's rows in earlier partitions. The order must be total (end with a
    unique column). ``partitions`` defaults to ``spark.sql.shuffle.partitions``.
    The numbered rows are checkpointed below ``spark.checkpoint.dir``.
    """
    groups = [group] if isinstance(group, str) else list(group)
    ensure_lineage_checkpoints(df.sparkSession)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(g) for g in groups], *order_cols]
    ranged = df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    # Partition ids and row ids are read twice below (counts, then the join);
    # a reliable checkpoint fixes them once, so adaptive re-planning of either
    # read, or a recomputed partition, cannot renumber rows.
    tagged = (
        ranged.withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part", *groups).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = tagged.join(offsets, ["_part", *groups])
    position = (F.col("_row") - F.col("_first") + 1 + F.col("_offset")).cast("int")
    return numbered.withColumn(rank_col, position).drop("_part", "_row", "_first", "_n", "_offset")


# Fuzzy owner matching: a user matches every owner sharing a name token.


def token_users(requests: DataFrame) -> DataFrame:
    """Requesting users that have at least one name token."""
    users = requests.select(norm_name("user_name").alias("user_name")).distinct()
    return users.where(F.size(name_tokens("user_name")) > 0)


def owner_token_matches(catalog: DataFrame, users: DataFrame) -> DataFrame:
    """(user_name, owner) pairs whose name tokens overlap; owner as stored.

    An equi-join on the token itself: only pairs that share a token are ever
    formed, never all pairs of users and owners.
    """
    user_tokens = users.select("user_name", F.explode(name_tokens("user_name")).alias("token"))
    owner_tokens = (
        catalog.select("owner").distinct().select("owner", F.explode(name_tokens("owner")).alias("token"))
    )
    return user_tokens.join(owner_tokens, "token").select("user_name", "owner").distinct()


def owner_matches(catalog: DataFrame, users: DataFrame) -> DataFrame:
    """Every catalog row whose owner shares a name token with the user (no cap)."""
    matches = owner_token_matches(catalog, users)
    return matches.join(catalog, "owner").select("user_name", "url", "owner", "stars", "label")


def recommend_tokens_mode(catalog: DataFrame, users: DataFrame, k: int = DEFAULT_K, cap: int = PROFILE_CAP) -> DataFrame:
    """Per-label suggestions where any owner sharing a name token is the user.

    The profile uses the matching rows; candidates exclude every matching
    owner. A user may match many owners, so the single-owner pruning of
    :func:`recommend_per_label` does not apply. Instead:

    * keep the top ``k`` rows per (label, owner): a row of owner ``o`` in some
      answer is beaten by fewer than ``k`` other rows of ``o``;
    * number the kept rows of each label (``pos``) in suggestion order, with
      :func:`rank_within` so a dominant label is numbered by many tasks;
    * only matched rows ranked before the user's k-th non-matching row
      matter: the j-th matched position ``p_j`` does when ``p_j - j < k``.
      With ``j*`` such rows the user needs positions ``1 .. k + j*`` only;
      those positions are generated and joined on (label, pos), so no
      label-wide pairing is formed;
    * drop matching owners and keep the first ``k`` positions.

    Columns: user_name, label, label_rank, rnk, url, owner, stars.
    """
    matches = owner_token_matches(catalog, users)

    # Profile: top ``cap`` matching rows. An owner's rows beyond its own top
    # ``cap`` can never be inside a user's top ``cap``, so prune per owner first.
    per_owner = top_n(catalog, ["owner"], by_stars(), cap, "_owner_rank")
    own = per_owner.join(matches, "owner")
    own = top_n(own, ["user_name"], by_stars(), cap, "rank")
    profile = label_profile(own.select("user_name", "rank", "label"))

    kept = top_n(catalog, ["label", "owner"], by_stars(), k, "_owner_rank").drop("_owner_rank")
    kept = rank_within(kept, "label", by_stars(), "pos")
    matched = kept.join(matches, "owner").select("user_name", "label", "pos")
    ahead = (
        rank_within(matched, ["user_name", "label"], [F.col("pos").asc()], "j")
        .where(F.col("pos") - F.col("j") < k)
        .groupBy("user_name", "label")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    need = profile.join(ahead, ["user_name", "label"], "left").select(
        "user_name",
        "label",
        "label_rank",
        F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce(F.col("m"), F.lit(0)).cast("int"))).alias("pos"),
    )
    cands = need.join(kept, ["label", "pos"]).join(matches, ["user_name", "owner"], "left_anti")
    ranked = top_n(cands, ["user_name", "label"], [F.col("pos").asc()], k, "rnk")
    return ranked.select("user_name", "label", "label_rank", "rnk", "url", "owner", "stars")


def catalog_summary(catalog: DataFrame, by: str = "label") -> DataFrame:
    """Dashboard figures per ``by``: repos, distinct normalised owners, total and top stars."""
    return catalog.groupBy(by).agg(
        F.count(F.lit(1)).alias("repos"),
        F.count_distinct(norm_name("owner")).alias("owners"),
        F.sum(F.col("stars").cast("long")).alias("total_stars"),
        F.max("stars").alias("top_stars"),
    )


def suggestion_coverage(users: DataFrame, own: DataFrame, recs: DataFrame) -> DataFrame:
    """Per requesting user: own rows counted (at most the cap), profile labels and suggestions.

    Users without own rows appear with zeros, which is how users that get no
    suggestions are found. Columns: user_name, n_own_rows, n_labels, n_suggestions.
    """
    own_counts = own.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n_own_rows"), F.count_distinct("label").alias("n_labels")
    )
    rec_counts = recs.groupBy("user_name").agg(F.count(F.lit(1)).alias("n_suggestions"))
    joined = users.join(own_counts, "user_name", "left").join(rec_counts, "user_name", "left")
    return joined.select(
        "user_name",
        F.coalesce("n_own_rows", F.lit(0)).cast("long").alias("n_own_rows"),
        F.coalesce("n_labels", F.lit(0)).cast("long").alias("n_labels"),
        F.coalesce("n_suggestions", F.lit(0)).cast("long").alias("n_suggestions"),
    )


def label_churn(log: DataFrame) -> DataFrame:
    """Per url: writes, rewrites that changed the label, and the first and current label.

    Each url's writes are numbered in seq order with :func:`rank_within` and
    every write is joined to its predecessor on (url, number), so a url
    written very often is spread over many tasks rather than held by one.
    Columns: url, n_writes, n_label_changes, first_label, current_label.
    """
    numbered = rank_within(log.select("url", "seq", "label"), "url", [F.col("seq").asc()], "n")
    previous = numbered.select("url", (F.col("n") + 1).alias("n"), F.col("label").alias("previous_label"))
    paired = numbered.join(previous, ["url", "n"], "left")
    changed = (F.col("previous_label").isNotNull() & (F.col("previous_label") != F.col("label"))).cast("long")
    return paired.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.sum(changed).alias("n_label_changes"),
        F.min_by("label", "seq").alias("first_label"),
        F.max_by("label", "seq").alias("current_label"),
    )
