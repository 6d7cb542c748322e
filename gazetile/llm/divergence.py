"""Measure the divergence in term usage between the sources of each language, and find each source's distinctive terms.

The distance between two sources is the triangular discrimination of their smoothed term frequencies: the sum of
(p - q)^2 / (p + q), in exact integer arithmetic. A term's contribution depends only on its two counts, so it is enough
to know the contingency table of the two sources: the number of terms with each pair of counts.

Counts are one-hot encoded, with a row per term and an indicator column per (source, count). The Gram matrix of that
encoding holds the contingency tables of all source pairs. It is computed in tiles, each covering one stripe of terms
and two blocks of sources, and the contribution of each table cell is computed once for all the terms in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gazetile.kernels.arrays import nest, find_run_bounds
from gazetile.llm.batches import split_words, text_bytes, slice_by_byte_size
from gazetile.operators.sequences import with_prefix_sum
from gazetile.operators.skew import skew_aware_join, cogroup_by_keys
from gazetile.session import materialize, new_scratch_path

# Term shares are fixed-point integers scaled by SCALE. SMOOTHING is the pseudocount added to every term count.
SCALE = 1_000_000_000
SMOOTHING = 2

# Lowercases A-Z and replaces non-letter ASCII characters with spaces.
_CASE_FOLD_TABLE = bytes(
    ord(chr(code).lower()) if chr(code).isalpha() else 32 for code in range(128)
) + bytes(range(128, 256))
_PIECE_BYTES = 1 << 20
_MAX_PENDING_ROWS = 3 << 19
_TERM_COUNTS_SCHEMA = "lang string, term string, n_documents long, lang_uses long, sources array<string>, n_uses array<long>"
# A matrix product is split by terms if either operand has more indicator columns than this.
_MAX_COLUMNS = 768

DIVERGENCE_AUDIT_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT row_no, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT row_no) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, count(row_no)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *,
           1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 2)
               // (sum(n) OVER (PARTITION BY lang) + 2 * count(*) OVER (PARTITION BY lang, source)) AS q
    FROM counts
), findings AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM sources AS one
    JOIN sources AS other ON one.lang = other.lang AND one.source != other.source
    LEFT JOIN shares AS a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares AS b ON b.lang = other.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 10
"""


def _count_terms_per_text(texts: pa.Array) -> list[pa.Array]:
    """Return arrays (row, term, n_uses) for the distinct terms of each text. Long texts are processed in chunks."""
    data, offsets = text_bytes(texts)
    folded, start, counts = data.tobytes().translate(_CASE_FOLD_TABLE) + b" ", 0, None
    while start < len(folded):
        stop = folded.index(b" ", min(start + _PIECE_BYTES, len(folded) - 1)) + 1
        buffers = [
            None,
            pa.py_buffer(np.clip(offsets, start, stop)),
            pa.py_buffer(folded),
        ]
        terms, term, row = split_words(
            pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
        )
        pairs, n_uses = np.unique(row * len(terms) + term, return_counts=True)
        row, term = np.divmod(pairs, max(len(terms), 1))
        term = pa.DictionaryArray.from_arrays(
            term.astype(np.int32), terms.cast(pa.string())
        )
        partial_counts = pa.table({"row": row, "term": term, "n_uses": n_uses})
        if counts is not None:
            grouped = (
                pa.concat_tables([counts, partial_counts])
                .unify_dictionaries()
                .group_by(["row", "term"], use_threads=False)
            )
            partial_counts = grouped.aggregate([("n_uses", "sum")]).rename_columns(
                {"n_uses_sum": "n_uses"}
            )
        counts, start = partial_counts, stop
    return [column.combine_chunks() for column in counts.columns]


def _aggregate_by_term(counts: list[pa.Table]) -> pa.RecordBatch:
    """Aggregate dictionary-encoded rows (lang, term, source, n_uses, n_documents) into the `count_terms` schema."""
    table = pa.concat_tables(counts).unify_dictionaries()
    lang, term, source = (
        table[name].combine_chunks() for name in ("lang", "term", "source")
    )
    cardinalities = [len(column.dictionary) for column in (lang, term, source)]
    codes = np.ravel_multi_index(
        [column.indices.to_numpy() for column in (lang, term, source)], cardinalities
    )
    order = np.argsort(codes)
    group_starts, _ = find_run_bounds(codes[order])
    n_uses, n_documents = (
        np.add.reduceat(table[name].to_numpy()[order], group_starts)
        for name in ("n_uses", "n_documents")
    )
    first_rows = order[group_starts]
    starts, ends = find_run_bounds(codes[first_rows] // len(source.dictionary))
    return pa.record_batch(
        {
            "lang": lang.take(first_rows[starts]).dictionary_decode(),
            "term": term.take(first_rows[starts]).dictionary_decode(),
            "n_documents": np.add.reduceat(n_documents, starts),
            "lang_uses": np.add.reduceat(n_uses, starts),
            "sources": nest(source.take(first_rows).dictionary_decode(), ends - starts),
            "n_uses": nest(pa.array(n_uses), ends - starts),
        }
    )


def _explode_sources(terms: pa.RecordBatch) -> pa.Table:
    """Explode `count_terms` rows by source for `_aggregate_by_term`. Only the first source carries `n_documents`."""
    row = pc.list_parent_indices(terms["sources"]).to_numpy()
    return pa.table(
        {
            "lang": terms["lang"].dictionary_encode().take(row),
            "term": terms["term"].dictionary_encode().take(row),
            "source": terms["sources"].flatten().dictionary_encode(),
            "n_uses": terms["n_uses"].flatten(),
            "n_documents": terms["n_documents"].to_numpy()[row]
            * np.diff(row, prepend=-1),
        }
    )


def _count_terms_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in slice_by_byte_size(batch["text"], _PIECE_BYTES)
        ):
            row, term, n_uses = _count_terms_per_text(chunk["text"])
            if len(row):
                lang, source = (
                    chunk[name].dictionary_encode().take(row)
                    for name in ("lang", "source")
                )
                columns = [lang, term, source, n_uses, np.ones(len(row), np.int8)]
                pending.append(
                    pa.table(
                        columns, ["lang", "term", "source", "n_uses", "n_documents"]
                    )
                )
            if sum(map(len, pending)) > _MAX_PENDING_ROWS:
                yield _aggregate_by_term(pending)
                pending = []
    if pending:
        yield _aggregate_by_term(pending)


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge partial counts sorted by (term, lang). Only the total for a batch's last key is carried to the next."""
    carryover = []
    for batch in batches:
        totals = _aggregate_by_term(
            [_explode_sources(rows) for rows in (*carryover, batch)]
        )
        is_last_key = pc.and_(
            *(pc.equal(totals[name], batch[name][-1]) for name in ("lang", "term"))
        )
        yield totals.filter(pc.invert(is_last_key))
        carryover = [totals.filter(is_last_key)]
    yield from carryover


def _select_with_defaults(documents: DataFrame) -> DataFrame:
    return documents.select(
        *(
            F.coalesce(name, F.lit("")).alias(name)
            for name in ("text", "lang", "source")
        )
    )


def count_terms(documents: DataFrame) -> DataFrame:
    """Return one row per (lang, term) with `n_documents`, `lang_uses`, the `sources` that use it and their `n_uses`.

    A term is a run of ASCII letters and non-ASCII characters, and only A-Z is lowercased. Counts are aggregated
    map-side before the single shuffle, so frequent terms do not cause skew.
    """
    partial_counts = _select_with_defaults(documents).mapInArrow(
        _count_terms_in_partition, _TERM_COUNTS_SCHEMA
    )
    return (
        partial_counts.repartition("term", "lang")
        .sortWithinPartitions("term", "lang")
        .mapInArrow(_merge_partial_counts, _TERM_COUNTS_SCHEMA)
    )


def _smoothed_share(count_col: str, mass_col: str) -> Column:
    """Return a term's smoothed fixed-point share, at least 1. Decimals keep the product exact for any count."""
    return 1 + F.call_function(
        "div", (F.col(count_col) + SMOOTHING).cast("decimal(20, 0)") * SCALE, mass_col
    )


def _indicator_columns(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each indicator column's source and count, and the column index of each term-by-source `counts` entry."""
    n_sources = counts.shape[1]
    codes, column = np.unique(
        counts * n_sources + np.arange(n_sources), return_inverse=True
    )
    return codes % n_sources, codes // n_sources, column.reshape(counts.shape)


def tile_distances(counts: list[np.ndarray], masses: list[np.ndarray]) -> np.ndarray:
    """Compute the contribution of a set of terms to the pairwise distances between two blocks of sources.

    For each block, `counts` has a row per term and a column per source, and `masses` has each source's smoothed total.
    The matrix products only count terms, so float32 is exact for up to 2 ** 24 terms.
    """
    n_terms = len(counts[0])
    encodings = [_indicator_columns(side) for side in counts]
    if (
        n_terms > 1 << 24
        or n_terms > 1
        and max(len(source) for source, _, _ in encodings) > _MAX_COLUMNS
    ):
        halves = slice(n_terms // 2), slice(n_terms // 2, None)
        return sum(
            tile_distances([side[half] for side in counts], masses) for half in halves
        )

    indicators, shares = [], []
    for (source, count, column), mass in zip(encodings, masses):
        indicators.append(np.zeros((n_terms, len(source)), np.float32))
        np.put_along_axis(indicators[-1], column, 1, axis=1)
        shares.append(
            (
                1
                + SCALE
                * (count.astype(object) + SMOOTHING)
                // mass[source].astype(object)
            ).astype(np.int64)
        )
    contingency = indicators[0].T @ indicators[1]
    left, right = np.nonzero(contingency > 0)
    p, q = shares[0][left], shares[1][right]
    contributions = contingency[left, right].astype(np.int64) * (
        (p - q) ** 2 // (p + q)
    )
    distances = np.zeros([len(mass) for mass in masses], np.int64)
    np.add.at(distances, (encodings[0][0][left], encodings[1][0][right]), contributions)
    return distances


def _compute_tile_contributions(cells: pa.Table, tiles: pa.Table) -> pa.Table:
    """Return rows (lang, source, item, value) with one term stripe's contribution to each source pair in two blocks."""
    (tile,) = tiles.to_pylist()
    term = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    block, member, n_uses = (
        cells[name].to_numpy() for name in ("block", "member", "n_uses")
    )
    counts, masses, names = [], [], []
    for side in ("left", "right"):
        sources, in_block = tile[f"{side}_sources"], block == tile[side]
        counts.append(np.zeros((tile["n_terms"], len(sources)), np.int64))
        counts[-1][term[in_block], member[in_block]] = n_uses[in_block]
        masses.append(np.array([source["mass"] for source in sources]))
        names.append(pa.array([source["source"] for source in sources]))
    # Terms of similar frequency share most count values, so sorting reduces the indicator columns per product.
    order = np.argsort(counts[0].sum(axis=1) + counts[1].sum(axis=1))
    distances = tile_distances([side[order] for side in counts], masses)
    pair_mask = np.ones(distances.shape, bool)
    left, right = np.nonzero(
        np.triu(pair_mask, 1) if tile["left"] == tile["right"] else pair_mask
    )
    columns = [
        pa.repeat(tile["lang"], len(left)),
        names[0].take(left),
        names[1].take(right),
        distances[left, right],
    ]
    return pa.table(columns, ["lang", "source", "item", "value"])


class SourceProfiles:
    """Term counts per (lang, source), limited to terms that occur in at least `min_documents` of that language.

    A null text, lang or source is treated as empty, duplicate rows are all counted, and other columns are ignored. A
    source with no qualifying terms still gets a profile. Texts of any length are processed in full, in 1 MiB chunks.
    """

    def __init__(self, documents: DataFrame, min_documents: int = 10) -> None:
        spark = documents.sparkSession
        counts_path = new_scratch_path(spark, "term-counts")
        count_terms(documents).where(
            F.col("n_documents") >= min_documents
        ).write.parquet(counts_path)
        term_counts = spark.read.schema(_TERM_COUNTS_SCHEMA).parquet(counts_path)
        self.vocabulary = term_counts.select("lang", "term", "lang_uses")
        group_key = F.struct("lang", "source").alias("group")
        by_source = F.inline(F.arrays_zip("sources", "n_uses")).alias(
            "source", "n_uses"
        )
        self.counts = term_counts.select("lang", "term", "lang_uses", by_source).select(
            group_key, "term", "n_uses", "lang_uses"
        )

        languages = self.vocabulary.groupBy("lang").agg(
            F.count("*").alias("size"), F.sum("lang_uses").alias("total")
        )
        source_counts = self.counts.select("group", "n_uses").union(
            _select_with_defaults(documents).select(group_key, F.lit(0))
        )
        source_totals = source_counts.groupBy("group.lang", "group.source").agg(
            F.sum("n_uses").alias("n_uses")
        )
        smoothing = SMOOTHING * F.zeroifnull("size")
        self.sources = materialize(
            skew_aware_join(source_totals, languages, "lang", "left").select(
                "lang",
                "source",
                (F.col("n_uses") + smoothing).alias("mass"),
                (F.zeroifnull("total") + smoothing).alias("lang_mass"),
            )
        )

    def _counts_with(self, sources: DataFrame) -> DataFrame:
        return skew_aware_join(
            self.counts,
            sources.withColumn("group", F.struct("lang", "source")),
            "group",
        )

    def distances(self, block_size: int = 32, stripe_size: int = 4096) -> DataFrame:
        """Return rows (lang, source, item, value) with each source's distance to every other `item` in its language.

        Each task holds counts for about `stripe_size` terms and 2 * `block_size` sources. Neither affects the result.
        """
        ranked = with_prefix_sum(
            self.sources, [F.col("lang"), F.col("source")], F.lit(1), "number"
        )
        stripe_counts = self.vocabulary.groupBy("lang").agg(
            F.ceil(F.count("*") / stripe_size).alias("n_stripes")
        )
        languages = materialize(
            ranked.groupBy("lang")
            .agg(
                F.min("number").alias("first"),
                F.ceil(F.count("*") / block_size).alias("n_blocks"),
            )
            .join(stripe_counts, "lang", "left")
            .fillna({"n_stripes": 1})
        )
        source_index = F.col("number") - F.col("first")
        block_columns = {
            "block": F.floor(source_index / block_size),
            "member": source_index % block_size,
        }
        sources = materialize(
            skew_aware_join(ranked, languages, "lang").withColumns(block_columns)
        )

        stripe = F.pmod(F.xxhash64("term"), "n_stripes").alias("stripe")
        other_block = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias(
            "partner"
        )
        block_pair = {
            "left": F.least("block", "partner"),
            "right": F.greatest("block", "partner"),
        }
        cells = self._counts_with(sources).select(
            "lang", stripe, "term", "block", "member", "n_uses", other_block
        )
        cells = cells.withColumns(block_pair).drop("partner")

        stripes = (
            skew_aware_join(self.vocabulary, languages, "lang")
            .groupBy("lang", stripe)
            .count()
        )
        members = F.sort_array(F.collect_list(F.struct("member", "source", "mass")))
        blocks = sources.groupBy("lang", "block", "n_blocks", "n_stripes").agg(
            members.alias("sources")
        )
        tiles = (
            blocks.withColumnsRenamed({"block": "left", "sources": "left_sources"})
            .withColumn("right", F.explode(F.sequence("left", F.col("n_blocks") - 1)))
            .join(
                blocks.select("lang", "block", "sources").toDF(
                    "lang", "right", "right_sources"
                ),
                ["lang", "right"],
            )
            .withColumn(
                "stripe", F.explode(F.sequence(F.lit(0), F.col("n_stripes") - 1))
            )
            .join(stripes, ["lang", "stripe"], "left")
            .withColumn("n_terms", F.zeroifnull("count"))
        )
        tile_keys = ["lang", "stripe", "left", "right"]
        tiles = materialize(
            tiles.select(*tile_keys, "n_terms", "left_sources", "right_sources")
        )
        schema = "lang string, source string, item string, value long"
        contributions = cogroup_by_keys(cells, tiles, *tile_keys).applyInArrow(
            _compute_tile_contributions, schema
        )
        pairs = contributions.groupBy("lang", "source", "item").agg(
            F.sum("value").alias("value")
        )
        symmetric_pairs = F.stack(F.lit(2), "source", "item", "item", "source").alias(
            "source", "item"
        )
        return pairs.select("lang", symmetric_pairs, "value")

    def overused_terms(self) -> DataFrame:
        """Return rows (lang, source, item, value) for terms with a higher share in a source than in its language.

        The value is the term's contribution to the distance between the source and the language as a whole.
        """
        p, q = F.col("p"), F.col("q")
        shares = {
            "p": _smoothed_share("n_uses", "mass"),
            "q": _smoothed_share("lang_uses", "lang_mass"),
        }
        overused = self._counts_with(self.sources).withColumns(shares).where(p > q)
        contribution = F.call_function("div", (p - q) * (p - q), p + q)
        return overused.select(
            "lang", "source", F.col("term").alias("item"), contribution.alias("value")
        )


def audit_sources(
    documents: DataFrame, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Return rows (lang, source, part, item, value, rank), or none for empty input. See `SourceProfiles` for edge cases.

    Part `pair` ranks all other sources of the language by distance, and part `term` ranks a source's `top_terms` most
    overused terms. Rank 1 has the highest value, and ties are broken by the byte order of `item`.
    """
    profiles = SourceProfiles(documents, min_documents)
    rank = (
        F.row_number()
        .over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
        .alias("rank")
    )
    pairs, terms = (
        scores.select(
            "lang", "source", F.lit(part).alias("part"), "item", "value", rank
        )
        for part, scores in (
            ("pair", profiles.distances()),
            ("term", profiles.overused_terms()),
        )
    )
    # Spark also applies the rank limit before the shuffle, so each task only shuffles its top terms per source.
    return pairs.union(terms.where(F.col("rank") <= top_terms))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's distance to every other source in its language, and its ten most overused terms."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
