"""Near-duplicate document clustering by exact Jaccard similarity of word shingles.

Uses adaptive prefix filtering (Wang, Li and Feng, 2012). With all shingle sets sorted by ascending document frequency,
two similar sets must share one shingle in their prefixes, and k shingles if both prefixes are extended by k - 1. Each
document uses the k with the lowest estimated cost, and only pairs with enough prefix matches are verified.

1. `_build_ordered_sets` computes shingle frequencies over all distinct texts, sorts each set and selects its prefix.
2. `_find_candidate_pairs` self-joins the prefixes, and `_verified` intersects the full sets of each candidate pair.
3. `_find_spanning_links` iterates step 2, skipping pairs that are already connected. A cluster of m near duplicates
   takes about m comparisons instead of m squared, and the clusters are identical to those of an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gazetile.llm.batches import split_words
from gazetile.llm.counting import COUNTS_SCHEMA, CountExchange
from gazetile.operators.graphs import connected_components
from gazetile.operators.skew import skew_aware_join, salted_join
from gazetile.session import materialize, get_parallelism
from gazetile.sources.filesystem import working_folder

# Texts are hash-partitioned into blocks of roughly this size.
_BLOCK_BYTES = 4 << 20
_MAX_MATCHES = 8
# Cost of intersecting one shingle during verification, relative to joining one prefix entry.
_VERIFY_COST = 0.02
# Each shingle's posting list is split into buckets ("lanes") of this size to spread it across tasks.
_LANE_ENTRIES = 256

_SETS_SCHEMA = (
    "digest binary, n_shingles long, n_matches int, prefix_length int, shared array<long>, "
    "parity struct<low: long, high: long>"
)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _staging_directory(spark: SparkSession) -> Iterator[str]:
    """Yield a staging directory with shuffle file cleanup enabled, which is safe because each step is persisted."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with working_folder(spark, "near-duplicates") as staging_dir:
            yield staging_dir
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and the text index of each hash."""
    vocabulary, word_ids, word_text_indices = split_words(pc.ascii_lower(texts))
    vocabulary_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary_bytes), np.uint64, len(vocabulary_bytes)
    )[word_ids]

    # Zero-pad each text so that one with fewer than `width` words still produces a single shingle.
    n_words = np.bincount(word_text_indices, minlength=len(texts))
    padded = np.zeros(len(word_ids) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(word_ids)) + width * word_text_indices] = word_hashes
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes += padded[shift : shift - width]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29

    n_windows = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    starts = np.cumsum(n_words + width) - n_words - width
    hashes = np.concatenate(
        [np.sort(hashes[start : start + n]) for start, n in zip(starts, n_windows)]
    )
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), n_windows)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], text_indices[is_first]


def _count_block_shingles(
    block: pa.Table, width: int, exchange: CountExchange
) -> pa.Table:
    """Count the shingles in one block.

    Overcounting can add a candidate pair but never drops a match, because prefix filtering is correct for any shingle
    ordering that all documents share.
    """
    return exchange.tally(
        block["block"][0].as_py(),
        _hash_shingles(block["text"].combine_chunks(), width)[0],
    )


def choose_required_matches(
    frequencies: np.ndarray, shortest_prefix: int, n_shingles: int
) -> int:
    """Return the lowest-cost number of prefix matches to require, given ascending shared shingle frequencies.

    Requiring k matches extends the shortest prefix by k - 1 shingles. The join scans one entry per occurrence of a
    prefix shingle in another text. Each candidate needs k of those entries, so at most entries / k pairs are verified.
    """
    n_entries = np.cumsum(frequencies[: shortest_prefix + _MAX_MATCHES - 1] - 1)[
        shortest_prefix - 1 :
    ]
    max_candidates = n_entries / np.arange(1, len(n_entries) + 1)
    return int(np.argmin(n_entries + max_candidates * n_shingles * _VERIFY_COST)) + 1


def _sort_block_shingles(
    block: pa.Table, totals: pa.Table, width: int, exchange: CountExchange, percent: int
) -> pa.Table:
    """Sort each shingle set in a block by ascending frequency and select its prefix.

    Shingles unique to one text sort first and cannot match, so only their count is kept. If they fill the entire
    prefix, as in most documents, the text has no near duplicate and `shared` is left empty. Each shared shingle toggles
    one bit of the 128-bit `parity` bitmap, so the Hamming distance between two bitmaps is a lower bound on the size of
    the sets' symmetric difference (Sandes et al., 2020).
    """
    texts = block["text"].combine_chunks()
    hashes, text_indices = _hash_shingles(texts, width)
    n_shingles = np.bincount(text_indices, minlength=len(texts))

    frequencies = exchange.frequencies(hashes, totals)
    n_shared = np.bincount(text_indices[frequencies > 1], minlength=len(texts))
    shortest_prefix = n_shared + (-percent * n_shingles // 100) + 1
    can_match = (shortest_prefix > 0) & (n_shingles > 0)

    selected = np.flatnonzero((frequencies > 1) & can_match[text_indices])
    frequencies = frequencies[selected].astype(np.int64)
    order = np.lexsort(
        (frequencies, text_indices[selected])
    )  # Stable sort, so frequency ties stay in hash order.
    frequencies = frequencies[order]
    offsets = np.append(0, np.cumsum(n_shared * can_match)).astype(np.int32)
    n_matches = np.zeros(len(texts), np.int32)
    for i in np.flatnonzero(can_match):
        text_frequencies = frequencies[offsets[i] : offsets[i + 1]]
        n_matches[i] = choose_required_matches(
            text_frequencies, shortest_prefix[i], n_shingles[i]
        )
    bit_flips = np.bincount(
        text_indices[selected] * 128 + (hashes[selected] & 127).view(np.int64),
        minlength=128 * len(texts),
    )
    parity = np.packbits(bit_flips % 2).view(np.int64)
    return pa.table(
        {
            "digest": block["digest"],
            "n_shingles": n_shingles,
            "n_matches": n_matches,
            "prefix_length": ((shortest_prefix + n_matches - 1) * can_match).astype(
                np.int32
            ),
            "shared": pa.ListArray.from_arrays(
                offsets, hashes[selected[order]].view(np.int64)
            ),
            "parity": pa.StructArray.from_arrays(
                [parity[::2], parity[1::2]], ["low", "high"]
            ),
        }
    )


def _deduplicate_texts(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deduplicate texts by digest so that a large group of exact duplicates does not skew one block.

    Returns (doc_id, digest) for every input row, per-digest statistics (first_id, n_copies, n_bytes, ids_differ), and
    the distinct texts (digest, text).
    """
    text = F.coalesce("text", F.lit(""))
    hashed = documents.select(
        "doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    doc_digests = materialize(
        hashed.select(
            "doc_id", "digest", (F.octet_length("text") + 64).alias("n_bytes")
        )
    )
    digest_stats = materialize(
        doc_digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("n_copies"),
            F.max("n_bytes").alias("n_bytes"),
            (F.count_distinct("doc_id") == F.count("*")).alias("ids_differ"),
        )
    )
    duplicates = digest_stats.where(F.col("n_copies") > 1).select(
        "digest", "first_id", "ids_differ"
    )
    is_first = F.col("ids_differ").isNull() | F.col("ids_differ") & (
        F.col("doc_id") == F.col("first_id")
    )
    texts = (
        skew_aware_join(hashed, duplicates, "digest", "left")
        .where(is_first)
        .select("digest", "text")
    )

    # A duplicate or null id cannot identify a single row. Deduplicate these map-side and again after a shuffle.
    ambiguous_digests = duplicates.where(~F.col("ids_differ")).select("digest")
    if not ambiguous_digests.isEmpty():
        ambiguous_rows = skew_aware_join(
            hashed, ambiguous_digests, "digest", "left_semi"
        )
        texts = texts.union(
            ambiguous_rows.select("digest", "text").dropDuplicates(["digest"])
        )
    return doc_digests.drop("n_bytes"), digest_stats, texts


def _build_ordered_sets(
    texts: DataFrame, digest_stats: DataFrame, width: int, percent: int
) -> DataFrame:
    """Build one `_SETS_SCHEMA` row per digest, plus a unique `node` id, from the output of `_deduplicate_texts`."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and percent must be from 1 to 100."
        )
    n_bytes = digest_stats.agg(F.sum("n_bytes")).first()[0] or 0
    n_blocks = max(n_bytes // _BLOCK_BYTES, 4 * get_parallelism(texts.sparkSession))
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks))
    ).repartition("block")
    exchange = CountExchange.between(n_blocks)
    block_counts = blocks.groupBy("block").applyInArrow(
        lambda block: _count_block_shingles(block, width, exchange), COUNTS_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(exchange.totals(block_counts).groupBy("block"))
        .applyInArrow(
            lambda block, counts: _sort_block_shingles(
                block, counts, width, exchange, percent
            ),
            _SETS_SCHEMA,
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _extract_prefixes(sets: DataFrame) -> DataFrame:
    """Extract each set's prefix and assign it a singleton component. Labels sort by fewest unique shingles first."""
    n_shared = F.size("shared")
    return sets.select(
        "node",
        "n_shingles",
        "n_matches",
        "parity",
        n_shared.alias("n_shared"),
        F.slice("shared", 1, F.col("prefix_length")).alias("prefix"),
        F.struct((F.col("n_shingles") - n_shared).alias("n_own"), "node").alias(
            "component"
        ),
    )


def _build_prefix_index(
    pending: DataFrame, percent: int, max_outsiders: int
) -> DataFrame:
    """Build an inverted index with one row per pending document and prefix shingle that spans multiple components.

    Members of a posting list's largest component need not be compared with each other, so only the remaining entries
    (outsiders) probe the list, at a cost of its length times their number. A list with more than `max_outsiders` is
    `crowded`. Only its `leader`, the member with the fewest unique shingles and thus the most likely original, probes
    it, and only if that member is the leader of all its crowded lists. The other members are marked `unfinished`.

    An entry is `late` if so few shingles follow its position that it can only match a smaller set (positional filter).
    Two late entries never match, so all-late lists are dropped, and large numbers of late entries get separate lanes
    that only early entries probe. This avoids comparing pages that share a template but have too much unique content
    to match.
    """
    n_shingles = F.col("n_shingles")
    n_shared = F.col("n_shared")
    # Upper bound on the overlap if the last required match is here: earlier matches plus all remaining shingles.
    max_overlap = (
        n_shared - F.col("position") + F.least("position", F.col("n_matches") - 1)
    )
    entries = pending.select(
        "*", F.posexplode("prefix").alias("position", "shingle")
    ).select(
        "shingle",
        "node",
        "component",
        "n_shingles",
        "n_matches",
        "parity",
        (
            F.floor(max_overlap.cast("long") * (100 + percent) / percent) - n_shingles
        ).alias("largest_partner"),
        (n_shingles - n_shared).alias("n_own"),
    )
    entries = entries.withColumn("late", F.col("largest_partner") < n_shingles)
    n = F.col("n")
    n_late = F.col("n_late")
    leader_key = F.struct("n_own", "node")
    posting_stats = (
        entries.groupBy("shingle", "component")
        .agg(
            F.count("*").alias("n"),
            F.count_if("late").alias("n_late"),
            F.min(leader_key).alias("leader"),
        )
        .groupBy("shingle")
        .agg(
            F.sum(n).alias("n"),
            F.sum(n_late).alias("n_late"),
            F.max(F.struct("n", "component")).alias("main"),
            F.min("leader").alias("leader"),
        )
        .where((n > F.col("main.n")) & (n > n_late))
        .select(
            "shingle",
            F.col("main.component").alias("main"),
            F.col("leader.node").alias("leader"),
            (n - F.col("main.n") > max_outsiders).alias("crowded"),
            F.ceil((n - n_late) / _LANE_ENTRIES).alias("n_lanes"),
            F.floor(n_late / _LANE_ENTRIES).alias("n_late_lanes"),
        )
    )
    is_leader = F.bool_and(
        F.when(F.col("crowded"), F.col("node") == F.col("leader"))
    ).over(Window.partitionBy("node"))
    should_probe = is_leader.eqNullSafe(True) | ~F.col("crowded") & (
        F.col("component") != F.col("main")
    )
    postings = salted_join(entries, materialize(posting_stats), "shingle")
    postings = postings.withColumns(
        {"probes": should_probe, "unfinished": is_leader.eqNullSafe(False)}
    )
    return postings.drop("main", "leader", "crowded")


def _meetings(entries: DataFrame) -> DataFrame:
    """Join probe entries `x` to index entries `y` on shingle and lane. Late lanes have negative ids, starting at -1."""
    entry = F.struct(
        "node",
        "component",
        "n_shingles",
        "n_own",
        "n_matches",
        "parity",
        "largest_partner",
        "probes",
    )
    late = F.col("late")
    n_lanes = F.col("n_lanes")
    n_late_lanes = F.col("n_late_lanes")
    salt = F.xxhash64("node")
    probe_lanes = F.explode(
        F.sequence(F.when(late, 0).otherwise(-n_late_lanes), n_lanes - 1)
    )
    index_lane = F.when(
        late & (n_late_lanes > 0), -1 - F.pmod(salt, n_late_lanes)
    ).otherwise(F.pmod(salt, n_lanes))
    probe_side = entries.where(F.col("probes")).select(
        "shingle", probe_lanes.alias("lane"), entry.alias("x")
    )
    index_side = entries.select("shingle", index_lane.alias("lane"), entry.alias("y"))
    return probe_side.join(index_side.hint("merge"), ["shingle", "lane"])


def _find_candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Return cross-component pairs (a, b) that have enough prefix matches, with the smaller `component` label."""
    x, y = F.col("x"), F.col("y")
    hamming_distance = sum(
        F.bit_count(x.parity[half].bitwiseXOR(y.parity[half]))
        for half in ("low", "high")
    )
    min_difference = x.n_own + y.n_own + hamming_distance
    return (
        _meetings(entries)
        .where((x.component != y.component) & (~y.probes | (x.node < y.node)))
        .where(
            (x.n_shingles <= y.largest_partner) & (y.n_shingles <= x.largest_partner)
        )
        .where(
            (100 + percent) * min_difference
            <= (100 - percent) * (x.n_shingles + y.n_shingles)
        )
        .withColumns({"a": F.least(x.node, y.node), "b": F.greatest(x.node, y.node)})
        .groupBy("a", "b", F.least(x.component, y.component).alias("component"))
        .agg(
            F.count("*").alias("found"),
            F.min(F.least(x.n_matches, y.n_matches)).alias("required"),
        )
        .where(F.col("found") >= F.col("required"))
        .select("a", "b", "component")
    )


def _verified(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return candidates whose full sets meet the Jaccard threshold. Joins are salted because leaders are hot keys."""
    for side in "ab":
        full_set = F.struct("n_shingles", "shared").alias(f"set_{side}")
        candidates = salted_join(
            candidates, sets.select(F.col("node").alias(side), full_set), side
        )
    overlap = F.size(F.array_intersect("set_a.shared", "set_b.shared")).cast("long")
    total_size = F.col("set_a.n_shingles") + F.col("set_b.n_shingles")
    links = candidates.where((100 + percent) * overlap >= percent * total_size)
    return links.select(
        "a",
        "b",
        "component",
        F.try_divide(overlap, total_size - overlap).alias("similarity"),
    )


def _find_spanning_links(
    sets: DataFrame, percent: int, max_outsiders: int, folder: str
) -> DataFrame:
    """Return a subset of links (a, b) that preserves the connected components of the full similarity graph.

    A document is finished once all its posting lists are processed in one pass, either because it is their leader or
    because none is crowded. The remaining documents are compared with each other in the next pass. Each pass raises
    `max_outsiders`, which guarantees termination for any data distribution. Between passes, a document just takes the
    smallest component label among its links: skipping pairs only requires that documents sharing a label are connected.
    """
    sets = sets.where(F.col("prefix_length") > 0)
    pending = _extract_prefixes(sets)
    prefixes = _extract_prefixes(sets).drop("component")
    all_links = []
    while True:
        entries_path = f"{folder}/entries-{len(all_links)}"
        _build_prefix_index(pending, percent, max_outsiders).write.parquet(entries_path)
        entries = sets.sparkSession.read.parquet(entries_path)
        links = materialize(
            _verified(
                materialize(_find_candidate_pairs(entries, percent)), sets, percent
            ).drop("similarity")
        )
        all_links.append(links.select("a", "b"))
        unfinished = entries.where(F.col("unfinished")).select(
            "node", "component", "unfinished"
        )
        if unfinished.isEmpty():
            return reduce(DataFrame.union, all_links)
        components = (
            unfinished.union(
                links.select(F.explode(F.array("a", "b")), "component", F.lit(False))
            )
            .groupBy("node")
            .agg(
                F.min("component").alias("component"),
                F.bool_or("unfinished").alias("unfinished"),
            )
            .where(F.col("unfinished"))
        )
        pending = materialize(prefixes.join(components.drop("unfinished"), "node"))
        max_outsiders = 256 * max_outsiders


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    max_outsiders: int = 16,
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id`, `component_size` and `digest` (the text's SHA-256) for each row.

    Shingles are the distinct `shingle_words`-word n-grams of the full `text` after ASCII lowercasing; a shorter text
    forms a single shingle. Two documents are linked if their Jaccard similarity is at least `percent` percent.
    `component_id` is the smallest id in the connected component. Shingles are compared by 64-bit hash.
    `max_outsiders` only controls how much work is deferred to later passes and does not affect the result.

    A text that is null or has no words has an empty set and matches nothing. Duplicate rows each produce an output row.
    Rows with a null id are matched normally but never supply the component id. Other columns are ignored.
    """
    doc_digests, digest_stats, texts = _deduplicate_texts(documents)
    spark = documents.sparkSession
    with _staging_directory(spark) as staging_dir:
        _build_ordered_sets(texts, digest_stats, shingle_words, percent).write.parquet(
            f"{staging_dir}/sets"
        )
        sets = spark.read.parquet(f"{staging_dir}/sets")
        members = materialize(
            sets.select("digest", "node", "n_shingles")
            .join(
                connected_components(
                    _find_spanning_links(
                        sets, percent, max(max_outsiders, 1), staging_dir
                    )
                ),
                "node",
                "left",
            )
            .join(digest_stats, "digest")
            .select(
                "digest",
                "n_shingles",
                "first_id",
                "n_copies",
                F.coalesce("component", "node").alias("component"),
            )
        )
    groups = members.groupBy("component").agg(
        F.min("first_id").alias("least_id"), F.sum("n_copies").alias("n_rows")
    )
    assignments = salted_join(members, materialize(groups), "component").select(
        "digest", "n_shingles", "least_id", "n_rows"
    )
    has_words = F.col("n_shingles") > 0
    return salted_join(doc_digests, assignments, "digest").select(
        "doc_id",
        "n_shingles",
        F.when(has_words, F.col("least_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("n_rows")).otherwise(1).alias("component_size"),
        "digest",
    )


def find_near_duplicate_pairs(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75
) -> tuple[DataFrame, DataFrame]:
    """Return all near-duplicate pairs of distinct texts (id_a, id_b, similarity) and a (doc_id, text_id) mapping.

    Each text is identified by its smallest `doc_id`. Matching rules and edge cases are the same as in
    `group_near_duplicates`, which is cheaper when only the clusters are needed: m near duplicates can produce m squared
    pairs, and this function returns them all.
    """
    doc_digests, digest_stats, texts = _deduplicate_texts(documents)
    spark = documents.sparkSession
    with _staging_directory(spark) as staging_dir:
        _build_ordered_sets(texts, digest_stats, shingle_words, percent).write.parquet(
            f"{staging_dir}/sets"
        )
        sets = spark.read.parquet(f"{staging_dir}/sets").where(
            F.col("prefix_length") > 0
        )
        _build_prefix_index(
            _extract_prefixes(sets), percent, max_outsiders=2**62
        ).write.parquet(f"{staging_dir}/entries")
        entries = spark.read.parquet(f"{staging_dir}/entries")
        links = materialize(
            _verified(
                materialize(_find_candidate_pairs(entries, percent)), sets, percent
            ).drop("component")
        )
        text_ids = sets.join(digest_stats, "digest").select("node", "first_id")
        for side in "ab":
            links = salted_join(links, text_ids.toDF(side, f"first_{side}"), side)
        id_columns = F.least("first_a", "first_b").alias("id_a"), F.greatest(
            "first_a", "first_b"
        ).alias("id_b")
        pairs = materialize(links.select(*id_columns, "similarity"))
    return pairs, salted_join(doc_digests, digest_stats, "digest").select(
        "doc_id", F.col("first_id").alias("text_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each `group_near_duplicates` cluster, preserving all columns.

    Texts without words are not clustered and are all kept. Rows with the same id and text are deduplicated.
    """
    groups = group_near_duplicates(documents, shingle_words, percent)
    # A struct join key makes the comparison null-safe for null ids.
    canonical_keys = groups.where(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select(F.struct("doc_id", "digest"))
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    keyed = documents.select(
        F.struct("doc_id", digest).alias("key"), F.struct("*").alias("document")
    )
    return (
        keyed.join(canonical_keys.toDF("key"), "key", "left_semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    return group_near_duplicates(
        spark.read.parquet(f"{folder}/documents.parquet")
    ).drop("digest")
