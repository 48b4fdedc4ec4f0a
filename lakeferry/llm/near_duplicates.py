"""Cluster near-duplicate documents using MinHash LSH candidates and exact Jaccard verification.

Two similar documents that share a band always end up in the same group, without enumerating every
pair in a bucket:

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Large LSH buckets, caused by boilerplate or heavily copied documents, are split by their
   members' rarest shingles. Similar sets must share one of those (prefix filtering).
3. Every member of a bucket is compared with its most central member, which connects most groups.
4. Members of the same bucket that are still in different groups are then compared, provided they
   pass the size filter.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.columns import prevent_pushdown, floor_div
from lakeferry.llm.components import connected_components
from lakeferry.llm.minhash import MinHash
from lakeferry.llm.steps import stored
from lakeferry.operators.skew import salted_join

LARGE_BUCKET_THRESHOLD = 32


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row of `docs`.

    `component_id` is the smallest id in a connected component of similar texts, and that document
    is the one kept. Texts are never truncated. Null texts and texts without words have no shingles
    and form singleton groups. Rows with duplicate ids each get a result. A row with a null id
    joins a group only as an exact duplicate, and is otherwise kept with a null `component_id`.
    Other columns are ignored, and empty input gives empty output.

    Buckets larger than `bucket_threshold` switch to prefix filtering. This only affects
    performance and never drops a match.
    """
    members = _assign_representatives(docs, minhash)
    banded = members.select("doc_id", "size", F.explode("bands").alias("bucket"))
    banded = stored(_drop_singleton_buckets(banded))
    is_large_bucket = F.col("bucket_size") > bucket_threshold
    candidates = banded.groupBy("doc_id").agg(F.max(is_large_bucket).alias("crowded"))
    texts = stored(docs.select("doc_id", "text").join(candidates, "doc_id"))

    band_entries = banded.where(~is_large_bucket).withColumn("reach", F.col("size"))
    prefix_entries = _build_prefix_entries(texts.where("crowded"), minhash)
    entries = stored(
        _with_size_limit(band_entries.unionByName(prefix_entries), minhash)
    )
    groups = _cluster_candidates(entries, texts, minhash).toDF("leader", "root")

    component_id = F.coalesce("root", "leader")
    return salted_join(
        members.drop("bands"), groups, ["leader"], "doc_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document per group, with all its columns, and deduplicate on non-null `doc_id`."""
    duplicate_ids = (
        find_near_duplicates(docs, minhash).where(~F.col("kept")).select("doc_id")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc.text"))
    return (
        docs.select("doc_id", F.struct("*").alias("doc"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("place", row_number)
        .where((F.col("place") == 1) | F.isnull("doc_id"))
        .select("doc.*")
    )


def _assign_representatives(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign each document a representative (`leader`): the smallest id with the same shingle set.

    Only representatives keep their `bands`.
    """
    sketched = docs.select("doc_id", minhash.sketch("text").alias("sketch"))
    sketches = stored(sketched.select("doc_id", "sketch.*"))
    digest_cols = ["set_key", "set_check"]
    representatives = (
        sketches.where(F.col("size") > 0)
        .groupBy(*digest_cols)
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    rep_id = F.coalesce("leader", "doc_id")
    bands = F.when(rep_id == F.col("doc_id"), F.col("bands"))
    members = salted_join(sketches, representatives, digest_cols, "doc_id", "left")
    return stored(
        members.select("doc_id", "size", rep_id.alias("leader"), bands.alias("bands"))
    )


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop single-entry buckets and add `bucket_size` to the remaining entries."""
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    return salted_join(
        entries, sizes.where(F.col("bucket_size") > 1), ["bucket"], "doc_id"
    )


def _build_prefix_entries(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Build an entry for each shingle that could be the rarest one shared with a near duplicate.

    `reach` counts the document's shingles that are at least as frequent. It is an upper bound on
    the overlap with any document for which this is the rarest shared shingle.
    """
    sets = stored(
        texts.select("doc_id", minhash.shingles("text").alias("shingles")).distinct()
    )
    shingles = sets.select(
        "doc_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("bucket"),
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        F.desc("bucket_size"), "bucket"
    )
    return (
        _drop_singleton_buckets(shingles)
        .withColumn("reach", F.row_number().over(frequency_window).cast("bigint"))
        .where(
            100 * F.col("reach")
            >= minhash.threshold_percent * F.col("size").cast("bigint")
        )
    )


def _with_size_limit(entries: DataFrame, minhash: MinHash) -> DataFrame:
    """Replace the overlap bound `reach` with `limit`, the largest set size that can still match."""
    threshold = minhash.threshold_percent
    limit = floor_div(F.col("reach") * (100 + threshold), threshold) - F.col("size")
    return entries.select("bucket", "doc_id", "size", limit.alias("limit"))


def _cluster_candidates(
    entries: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    centre_pairs = stored(_pair_with_bucket_centres(entries))
    groups = connected_components(_confirmed(centre_pairs, texts, minhash))
    remaining_pairs = _pair_across_groups(entries, groups).join(
        centre_pairs.union(centre_pairs.select("doc_id", "host")),
        ["host", "doc_id"],
        "left_anti",
    )
    new_edges = stored(_confirmed(stored(remaining_pairs), texts, minhash))
    return (
        groups if new_edges.isEmpty() else connected_components(groups.union(new_edges))
    )


def _passes_size_filter() -> Column:
    return (F.col("size") <= F.col("host_limit")) & (
        F.col("host_size") <= F.col("limit")
    )


def _host_columns() -> list[Column]:
    aliases = {"doc_id": "host", "size": "host_size", "limit": "host_limit"}
    return [F.col(name).alias(alias) for name, alias in aliases.items()]


def _pair_with_bucket_centres(entries: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre (`host`).

    The centre is the member with the smallest fraction of rarer shingles.
    """
    centre = F.max(
        F.struct((F.col("limit") / F.col("size")).alias("slack"), *_host_columns())
    )
    centres = (
        entries.groupBy("bucket")
        .agg(centre.alias("centre"))
        .select("bucket", "centre.*")
    )
    return (
        salted_join(entries, centres, ["bucket"], "doc_id")
        .where((F.col("doc_id") != F.col("host")) & _passes_size_filter())
        .select("host", "doc_id")
        .distinct()
    )


def _pair_across_groups(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair members with the smaller members of other groups in their bucket.

    Members are first joined to one summary row per group. A bucket that is a single large group,
    or whose outliers fail the size filter, therefore costs only one row per member.
    """
    labelled = entries.join(groups.toDF("doc_id", "group"), "doc_id", "left")
    labelled = stored(labelled.withColumn("group", F.coalesce("group", "doc_id")))
    hosts = labelled.where(F.col("size") <= F.col("limit")).select(
        "bucket", F.col("group").alias("host_group"), *_host_columns()
    )
    group_bounds = hosts.groupBy("bucket", "host_group").agg(
        F.min("host_size").alias("host_size"), F.max("host_limit").alias("host_limit")
    )
    probes = (
        salted_join(labelled, group_bounds, ["bucket"], "doc_id")
        .where((F.col("group") != F.col("host_group")) & _passes_size_filter())
        .drop("host_size", "host_limit")
    )
    host_is_smaller = F.array("host_size", "host") < F.array("size", "doc_id")
    return (
        salted_join(hosts, probes, ["bucket", "host_group"], "host")
        .where(host_is_smaller & _passes_size_filter())
        .select("host", "doc_id")
        .distinct()
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Filter the materialised candidate `pairs` to those that pass exact Jaccard verification."""
    texts = texts.select("doc_id", "text")
    with_host_text = salted_join(
        pairs, texts.toDF("host", "host_text"), ["host"], "doc_id"
    )
    return (
        salted_join(with_host_text, texts, ["doc_id"], "host", keys_like=pairs)
        .select(
            "host",
            "doc_id",
            prevent_pushdown(minhash.are_alike("text", "host_text")).alias("ok"),
        )
        .where("ok")
        .drop("ok")
    )
