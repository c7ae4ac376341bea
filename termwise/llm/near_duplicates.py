"""Near-duplicate detection with bottom-k MinHash sketches.

1. Hash each document's shingles with one hash function and keep the k smallest as its sketch.
   Documents with identical shingle sets are deduplicated to one representative.
2. Similar sketches share several of their rarest pairs of adjacent values. Use the posting lists
   of those pairs to assign documents to candidate buckets, so that any two with enough overlap
   share a bucket. Single values are used as keys only at low thresholds, because unrelated
   documents share more of them as the corpus grows.
3. Within each bucket, filter candidates by union sketch and verify them by exact Jaccard
   similarity. Large buckets are split into cells, with the most typical document (the anchor)
   replicated to each. Documents linked to the anchor are already connected, so only the
   unanchored ones are compared against the other cells.
4. Compute connected components from the verified links. Candidate pairs are never shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from termwise.llm.batches import (
    Batches,
    Columns,
    doc_id,
    map_batches,
    split_batches,
    text,
)
from termwise.llm.components import connected_components
from termwise.llm.sketches import (
    SimilarityConfig,
    adjacent_pairs,
    cluster_sets,
    build_shingle_sets,
)
from termwise.operators.joins import (
    broadcast_if_small,
    build_key_prefilter,
    null_safe_join,
)
from termwise.workspace import materialize, working_tables

SHINGLES_PER_CELL = 400_000

_SHINGLES_PER_DOCUMENT = 200
_VALUES_PER_EXTRA_MEETING = 16
_ROWS_PER_BATCH = 10_000
_HOT_LIST_PAIR_THRESHOLD = 1_000

Store = Callable[[DataFrame], DataFrame]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shingles_per_cell: int = SHINGLES_PER_CELL,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    ``component_id`` is the smallest id reachable through verified links, and ``kept`` marks the
    document with that id. ``row_key`` is a hash of the id and text. ``shingles_per_cell`` is the
    approximate number of shingles a task compares at once and does not affect the result.

    Null or empty texts have no shingles and are never linked. Texts are never truncated. Rows that
    share an id are all returned, but count as one document with the links of all its texts. Rows
    with a null id are never linked, have a null component and are kept. Other columns are ignored,
    and empty input produces empty output.
    """
    texts = docs.select(doc_id(), _row_key(), text())
    with working_tables(docs.sparkSession) as store:
        schema = "doc_id long, row_key long, n_shingles long, digest binary, sketch array<long>"
        sketches = store(
            map_batches(texts, partial(_compute_sketches, similarity), schema)
        )
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        first_doc = F.min(struct("doc_id", "row_key", "n_shingles", "sketch")).alias(
            "first"
        )
        # Sequential ids take a third of the shuffle bytes that hashes do.
        sketch_id = monotonically_increasing_id().alias("serial")
        distinct_sketches = store(
            valid_sketches.groupBy("digest")
            .agg(first_doc)
            .select("digest", "first.*", sketch_id)
        )
        representatives = distinct_sketches.select(
            "digest", col("doc_id").alias("root")
        )
        exact_links = null_safe_join(
            valid_sketches, representatives, ["digest"]
        ).select("doc_id", "root")

        rare = _consolidate_hot_lists(
            store(_rarest_lists(distinct_sketches, similarity)), store
        )
        members = store(
            _add_bucket_sizes(store(_neighbourhoods(rare)), shingles_per_cell)
        )
        candidate_texts = texts.transform(
            build_key_prefilter(members, "row_key")
        ).dropDuplicates(["row_key"])
        verified_links = _find_verified_links(
            store(members.join(candidate_texts, "row_key")), similarity, store
        )
        roots = connected_components(exact_links.union(verified_links), store).toDF(
            "doc_id", "root"
        )

        component_id = coalesce("root", "doc_id")
        return materialize(
            sketches.join(roots, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
                "row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unmodified row per group of near duplicates.

    The row with the smallest id is kept, once even if it is repeated with the same text. Rows with
    a null id or no words belong to no group, so only their exact duplicates are removed.
    """
    id_key = coalesce(doc_id(), lit(0)).alias("id")
    retained_keys = (
        find_near_duplicates(docs, similarity).filter("kept").select(id_key, "row_key")
    )
    keyed_docs = docs.select(struct("*").alias("row"), id_key, _row_key())
    return (
        keyed_docs.dropDuplicates(retained_keys.columns)
        .join(retained_keys, retained_keys.columns, "left_semi")
        .select("row.*")
    )


def _row_key() -> Column:
    return xxhash64(doc_id(), text()).alias("row_key")


def _compute_sketches(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    use_pairs = similarity.min_pairs() > 0
    for batch in split_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        sketches = [shingles[: similarity.sketch_size] for shingles in shingle_sets]
        yield {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "sketch": list(map(adjacent_pairs, sketches)) if use_pairs else sketches,
        }


def _rarest_lists(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select each sketch's shortest posting ``lists``. A match must share ``meetings`` of them.

    Two sketches with o keys in common have m of them among their k - o + m rarest (prefix filter).
    A document's ``home`` bucket is the smallest sketch id that comes first in at least m of its
    lists, so near duplicates tend to share a home bucket.
    """
    sketch_size = similarity.sketch_size
    shingle_count = col("n_shingles")
    # A posting id encodes the sketch id and position. A list's id is its first posting id.
    postings = sketches.select(
        "serial", posexplode("sketch").alias("place", "value")
    ).select((col("serial") * sketch_size + col("place")).alias("posting"), "value")
    list_stats = postings.groupBy("value").agg(
        count("*").alias("n"), F.min("posting").alias("first")
    )

    def get_sketch_id(posting: Column) -> Column:
        return call_function("div", posting, lit(sketch_size))

    shared_lists = (
        null_safe_join(postings, list_stats.filter(col("n") > 1), ["value"], "inner")
        .select(get_sketch_id(col("posting")).alias("serial"), "n", "first")
        .repartition("serial")
        .groupBy("serial")
        .agg(
            sort_array(collect_list(struct("n", "first"))).alias("lists"),
            F.sum(floor(log2("n"))).alias("typicality"),
        )
    )
    shared_lists = shared_lists.join(
        sketches.select("serial", "row_key", "n_shingles"), "serial"
    )

    n_retained = least(shingle_count, lit(sketch_size))
    min_match_size = floor((shingle_count * similarity.min_percent + 99) / 100)
    guaranteed_overlap = min_match_size
    likely_overlap = similarity.min_overlap()
    if min_pairs := similarity.min_pairs():
        # Each value present on only one side breaks at most one adjacent pair of shared values.
        max_broken_pairs = floor(
            guaranteed_overlap * (100 - similarity.min_percent) / similarity.min_percent
        )
        guaranteed_overlap = guaranteed_overlap - max_broken_pairs
        likely_overlap = min_pairs
    # If the union with every possible match fits in a sketch, the estimate is exact: no margin.
    min_overlap = when(
        shingle_count * 100 <= sketch_size * similarity.min_percent, guaranteed_overlap
    ).otherwise(
        least(guaranteed_overlap, ceil(n_retained * likely_overlap / sketch_size))
    )

    def get_min_shared_lists(n_shingles: Column) -> Column:
        return 1 + floor(
            (least(n_shingles, lit(sketch_size)) - 1) / _VALUES_PER_EXTRA_MEETING
        )

    # Values unique to this sketch are the rarest, so they already count towards the prefix.
    prefix_length = greatest(
        size("lists") - min_overlap + get_min_shared_lists(shingle_count), lit(0)
    ).cast("int")
    rare = shared_lists.withColumns(
        {
            "lists": F.slice("lists", 1, prefix_length),
            "meetings": least(get_min_shared_lists(min_match_size), min_overlap).cast(
                "int"
            ),
        }
    ).filter(size("lists") >= col("meetings"))
    heads = col("heads")
    frequent_heads = F.filter(
        heads, lambda head, i: get(heads, i + col("meetings") - 1) == head
    )
    return rare.withColumn(
        "heads", sort_array(transform("lists.first", get_sketch_id))
    ).select(
        "row_key",
        "n_shingles",
        "typicality",
        "meetings",
        coalesce(get(frequent_heads, 0), "serial").alias("home"),
        col("lists.first").alias("lists"),
    )


def _consolidate_hot_lists(rare: DataFrame, store: Store) -> DataFrame:
    """Reassign documents on hot posting lists to the largest home bucket on those lists.

    Documents that share a passage can have many different home buckets, and each document would
    then be replicated to all of them. Home buckets affect only where two documents are compared,
    never whether they are. A document moves to a bucket that shares enough lists with it or holds
    the majority of a list. The first pass creates such majorities for the second.
    """
    for _ in range(2):
        postings = rare.select(
            "row_key", "home", "meetings", explode("lists").alias("list")
        )
        bucket_counts = (
            postings.select("list", "home")
            .repartition("list")
            .groupBy("list", "home")
            .count()
        )
        list_stats = bucket_counts.groupBy("list").agg(
            (F.sum("count") * (count("*") - 1)).alias("pairings"),
            min_by("home", struct(-col("count"), "home")).alias("largest"),
            (2 * F.max("count") > F.sum("count")).alias("has_most"),
        )
        hot_lists = store(
            list_stats.filter(col("pairings") >= _HOT_LIST_PAIR_THRESHOLD)
        )
        if hot_lists.isEmpty():
            break
        reassignments = store(
            postings.join(broadcast_if_small(hot_lists), "list")
            .repartition("row_key")
            .groupBy("row_key", "meetings", "largest")
            .agg(count("*").alias("met"), bool_or("has_most").alias("has_most"))
            .filter(col("has_most") | (col("met") >= col("meetings")))
            .groupBy("row_key")
            .agg(min_by("largest", struct(-col("met"), "largest")).alias("largest"))
        )
        joined = rare.join(broadcast_if_small(reassignments), "row_key", "left")
        rare = joined.withColumn("home", coalesce("largest", "home")).drop("largest")
    return rare


def _neighbourhoods(rare: DataFrame) -> DataFrame:
    """Assign each document to its home bucket and to lower-id buckets sharing enough lists."""
    doc_columns = ["row_key", "n_shingles", "typicality"]
    postings = rare.select(
        *doc_columns, "meetings", "home", explode("lists").alias("list")
    )
    list_buckets = postings.select("list", col("home").alias("host")).distinct()
    replicas = (
        postings.join(list_buckets, "list")
        .filter(col("host") < col("home"))
        .groupBy(*doc_columns, "meetings", "host")
        .count()
        .filter(col("count") >= col("meetings"))
    )
    return rare.select("home", *doc_columns).union(
        replicas.select("host", *doc_columns)
    )


def _add_bucket_sizes(members: DataFrame, shingles_per_cell: int) -> DataFrame:
    """Drop singleton buckets and add ``load`` (fraction of a cell), ``n_cells`` and ``anchor``."""
    load = (col("n_shingles") + _SHINGLES_PER_DOCUMENT) / shingles_per_cell
    members = members.withColumn("load", least(load, lit(0.25)).cast("decimal(10, 9)"))
    bucket_stats = members.groupBy("home").agg(
        count("*").alias("n_members"),
        ceil(F.sum("load")).cast("long").alias("n_cells"),
        F.max(struct("typicality", "row_key"))["row_key"].alias("anchor"),
    )
    multi_doc_buckets = bucket_stats.filter(col("n_members") > 1)
    return null_safe_join(members, multi_doc_buckets, ["home"], "inner").select(
        "home", "row_key", "load", "n_cells", "anchor"
    )


def _find_verified_links(
    members: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    def hash_to_partition(count_col: str) -> Column:
        return array(pmod(xxhash64("row_key", lit(count_col)), col(count_col)))

    def list_partitions(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def assign_tiles(df: DataFrame, cell_ids: Column, round_ids: Column) -> DataFrame:
        tiled_df = df.withColumn("cell", explode(cell_ids)).withColumn(
            "turn", explode(round_ids)
        )
        return tiled_df.select(
            "home", "cell", "turn", "row_key", "doc_id", "anchor", "text"
        )

    def compute_links(tiled_df: DataFrame) -> DataFrame:
        tile_keys = ["home", "cell", "turn"]
        tiles = tiled_df.repartition(*tile_keys).sortWithinPartitions(
            *tile_keys, "doc_id"
        )
        schema = "home long, row_key long, doc_id long, root long, anchored boolean"
        return map_batches(tiles, partial(_link_tiles, similarity), schema)

    is_anchor = col("row_key") == col("anchor")
    cell_ids = when(is_anchor, list_partitions("n_cells")).otherwise(
        hash_to_partition("n_cells")
    )
    intra_cell_links = store(
        compute_links(assign_tiles(members, cell_ids, array(lit(0))))
    )

    multi_cell_members = members.filter(col("n_cells") > 1)
    if multi_cell_members.isEmpty():
        return intra_cell_links.select("doc_id", "root")
    unanchored = store(
        multi_cell_members.join(
            intra_cell_links.filter(~col("anchored")), ["home", "row_key"], "left_semi"
        )
    )
    round_counts = unanchored.groupBy("home").agg(
        ceil(F.sum("load")).cast("long").alias("n_turns")
    )
    member_tiles = assign_tiles(
        null_safe_join(multi_cell_members, round_counts, ["home"], "inner"),
        hash_to_partition("n_cells"),
        list_partitions("n_turns"),
    )
    unanchored_tiles = assign_tiles(
        null_safe_join(unanchored, round_counts, ["home"], "inner"),
        list_partitions("n_cells"),
        hash_to_partition("n_turns"),
    )
    return intra_cell_links.union(
        compute_links(member_tiles.union(unanchored_tiles))
    ).select("doc_id", "root")


def _link_tiles(similarity: SimilarityConfig, batches: Batches) -> Iterator[Columns]:
    def iter_members() -> Iterator[tuple]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
            columns = ("home", "cell", "turn", "anchor", "row_key", "doc_id")
            yield from zip(*(batch[name].to_pylist() for name in columns), shingle_sets)

    def iter_links() -> Iterator[tuple]:
        for (bucket_id, _, _, anchor), tile in groupby(
            iter_members(), itemgetter(0, 1, 2, 3)
        ):
            shingle_sets = {
                (row_key, document_id): shingles
                for *_, row_key, document_id, shingles in tile
            }
            labels = dict(
                zip(
                    shingle_sets,
                    cluster_sets(list(shingle_sets.values()), similarity).tolist(),
                )
            )
            anchor_labels = {
                label for (row_key, _), label in labels.items() if row_key == anchor
            }
            roots: dict[int, int] = {}
            for (row_key, document_id), label in labels.items():
                yield bucket_id, row_key, document_id, roots.setdefault(
                    label, document_id
                ), label in anchor_labels

    for rows in batched(iter_links(), _ROWS_PER_BATCH):
        yield dict(zip(("home", "row_key", "doc_id", "root", "anchored"), zip(*rows)))
