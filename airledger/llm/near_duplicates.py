"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Documents with identical shingle sets are linked immediately and deduplicated to one representative.
2. Each remaining document is indexed by the (coordinate, value) tokens of its signature. Two signatures that agree in
   T of K coordinates share one of their K - T + 1 rarest tokens, so only these posting lists are merged (*prefix
   filtering*). Long lists are skipped: their collisions are counted from the signatures of pairs found in short lists.
3. Each posting is first compared with the most central document in its list, which links a cluster of duplicates in
   linear time.
4. Lists that still span multiple connected components are merged in tiles of bounded size, skipping runs of postings
   that are already linked. No candidate is missed, and tasks emit only pairs that reach the match threshold.

Every edge is verified against the full shingle sets.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airledger.llm.batches import (
    matrix_to_binary,
    chunk_bounds,
    long_id,
    binary_to_matrix,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
    text_or_empty,
    align_batches_to_groups,
    row_struct,
)
from airledger.llm.components import find_connected_components
from airledger.llm.groups import SALT_COLUMN, aggregate_salted_groups, with_salt
from airledger.llm.minhash import SimilarityConfig
from airledger.operators.skew import broadcast_if_small, salted_join
from airledger.sources.scratch import materialize_as_parquet

# Target number of postings on each side of a tile.
BLOCK_POSTINGS = 1024
PAIRS_AT_ONCE = 1 << 14
SKETCH_SCHEMA = "doc_id bigint, content bigint, n_shingles bigint, fingerprint binary, signature array<bigint>"
PAIR_SCHEMA = "key bigint, other_key bigint"


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` (whether the row has that
    id) for each input row.

    The full `text` is split into words on ASCII whitespace, with A-Z lowercased. Null texts and texts without words
    match nothing. Rows with a null id also match nothing; they are kept with a null component. Rows that share an id
    each get a result, in the same component. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(long_id("doc_id"), text_or_empty("text")).withColumn(
        "content", xxhash64("text")
    )
    sketches = materialize_as_parquet(
        _compute_sketches(texts, similarity).withColumn(
            "key", monotonically_increasing_id()
        )
    )
    eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    duplicates = materialize_as_parquet(_copies(eligible))
    deduplicated = eligible.join(
        broadcast_if_small(duplicates.select("key")), "key", "anti"
    )
    suspects = materialize_as_parquet(
        _select_candidate_documents(
            _compute_prefixes(deduplicated, similarity), eligible, texts, similarity
        )
    )

    initial_components = find_connected_components(
        _verify_candidate_pairs(
            _candidate_pairs_with_centres(suspects, similarity), suspects, similarity
        )
    )
    remaining_pairs = _candidate_pairs_across_groups(
        suspects, initial_components, similarity, block_postings
    )
    edges = initial_components.union(
        _verify_candidate_pairs(remaining_pairs, suspects, similarity)
    ).union(duplicates.select("doc_id", "original"))
    component_id = coalesce("root", "doc_id")
    return sketches.join(
        find_connected_components(edges).withColumnRenamed("node", "doc_id"),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the full row with the minimum id in each near-duplicate group, breaking ties by minimum text."""
    id_counts = (
        find_near_duplicate_groups(documents, similarity)
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = materialize_as_parquet(
        id_counts.filter(~col("kept") | (col("count") > 1))
    )
    unaffected_rows = documents.join(
        broadcast_if_small(affected_ids.select("doc_id")), "doc_id", "anti"
    )
    duplicate_id_rows = documents.join(
        broadcast_if_small(affected_ids.filter("kept").select("doc_id")),
        "doc_id",
        "semi",
    )
    deduplicated = duplicate_id_rows.groupBy("doc_id").agg(
        min_by(row_struct(documents), text_or_empty("text")).alias("row")
    )
    return deduplicated.select("row.*").unionByName(unaffected_rows)


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            shingle_sets = similarity.shingle_sets(batch["text"])
            signatures = similarity.signatures(shingle_sets).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "content": batch["content"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        hashlib.sha256(shingles).digest()[:16]
                        for shingles in shingle_sets
                    ],
                    "signature": pa.array(list(signatures), pa.list_(pa.int64())),
                }
            )

    return texts.mapInArrow(sketch_batches, SKETCH_SCHEMA)


def _copies(sketches: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier row's shingle set, with the first row's id as `original`."""
    salted = with_salt(sketches.select("key", "doc_id", "fingerprint"), "key")
    representatives = aggregate_salted_groups(
        salted, "fingerprint", struct("doc_id", "key"), F.min
    )
    duplicates = salted.join(representatives, ["fingerprint", SALT_COLUMN]).filter(
        col("key") != col("chosen.key")
    )
    return duplicates.select("key", "doc_id", col("chosen.doc_id").alias("original"))


def _compute_prefixes(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute `prefix` and `centrality` for signatures with enough shared tokens to reach the match threshold.

    Tokens unique to one signature are the rarest. They count towards the prefix length but have no list to merge.
    """
    postings = sketches.select("key", explode("signature").alias("token"))
    token_counts = (
        postings.groupBy("token")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    shared_postings = salted_join(
        postings, token_counts.hint("shuffle_hash"), "token", col("key")
    )
    tokens_by_frequency = sort_array(collect_list(struct("length", "token")))
    signatures = shared_postings.groupBy("key").agg(
        tokens_by_frequency.alias("tokens"), F.sum("length").alias("centrality")
    )
    prefix_length = size("tokens") - similarity.min_collisions() + 1
    prefix = F.slice("tokens.token", 1, prefix_length).alias("prefix")
    return signatures.filter(prefix_length > 0).select("key", "centrality", prefix)


def _select_candidate_documents(
    prefixes: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the documents that have a prefix, with their id, shingle count, text and summary."""

    def add_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            summaries = similarity.summaries(similarity.shingle_sets(batch["text"]))
            yield batch.append_column("summary", matrix_to_binary(summaries))

    join_keys = ["doc_id", "content"]
    metadata = materialize_as_parquet(
        prefixes.join(sketches.select("key", "n_shingles", *join_keys), "key")
    )
    candidate_texts = texts.join(
        broadcast_if_small(metadata.select("key", *join_keys)), join_keys
    ).select("key", "text")
    candidates = metadata.drop("content").join(
        candidate_texts.dropDuplicates(["key"]), "key"
    )
    return candidates.mapInArrow(
        add_summaries, f"{candidates.schema.toDDL()}, summary binary"
    )


def _candidate_pairs_with_centres(
    suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find candidate pairs by comparing each posting with the most central document in its posting list."""

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "summary"):
            shingle_counts = np.concatenate(
                [batch["n_shingles"], batch["other_n_shingles"]]
            )
            summaries = np.vstack(
                [
                    binary_to_matrix(batch[name], np.uint8)
                    for name in ("summary", "other_summary")
                ]
            )
            matches = similarity.candidates(
                shingle_counts, summaries, *np.split(np.arange(len(shingle_counts)), 2)
            )
            yield batch.select(["key", "other_key"]).take(matches)

    postings = with_salt(
        suspects.select("key", "centrality", explode("prefix").alias("token")), "key"
    )
    centres = aggregate_salted_groups(
        postings, "token", struct("centrality", "key"), F.max
    )
    pairs = postings.join(centres, ["token", SALT_COLUMN]).select(
        "key", col("chosen.key").alias("other_key")
    )
    return _with_both(
        pairs.filter("key != other_key"), suspects, "n_shingles", "summary"
    ).mapInArrow(filter_pairs, PAIR_SCHEMA)


def _candidate_pairs_across_groups(
    suspects: DataFrame, components: DataFrame, similarity: SimilarityConfig, block: int
) -> DataFrame:
    """Find candidate pairs that share a prefix token and are not yet in the same component."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            keys = batch["key"].to_numpy()
            shingle_counts = batch["n_shingles"].to_numpy()
            summaries = binary_to_matrix(batch["summary"], np.uint8)
            range_starts, counts = _comparison_ranges(batch)
            for start, end in chunk_bounds(lengths_to_offsets(counts), PAIRS_AT_ONCE):
                left = np.repeat(np.arange(start, end), counts[start:end])
                right = concat_ranges(range_starts[start:end], counts[start:end])
                if len(
                    matches := similarity.candidates(
                        shingle_counts, summaries, left, right
                    )
                ):
                    yield pa.record_batch(
                        {"key": keys[left[matches]], "other_key": keys[right[matches]]}
                    )

    labelled = suspects.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    group = coalesce("root", "doc_id").alias("group")
    members = materialize_as_parquet(
        labelled.select("key", "n_shingles", "summary", "prefix", group)
    )
    postings = members.withColumn("token", explode("prefix")).drop("prefix")
    tiles = (
        _assign_tiles(postings, block)
        .repartition("tile")
        .sortWithinPartitions("tile", "side", "group")
    )
    pairs = tiles.mapInArrow(compare_tiles, PAIR_SCHEMA)
    return pairs.select(
        greatest("key", "other_key").alias("key"),
        least("key", "other_key").alias("other_key"),
    )


def _assign_tiles(postings: DataFrame, block_postings: int) -> DataFrame:
    """Hash-partition each posting list into blocks and replicate them into one `tile` per block pair to compare.

    Blocks of a list's largest group are already linked, so they are not compared with each other. Within a tile,
    `side` is 1 or 2 for two different blocks and 0 for a block compared with itself.
    """

    def count_blocks(n_postings: Column) -> Column:
        return ceil(n_postings / block_postings)

    group_sizes = postings.groupBy("token", "group").agg(count("*").alias("size"))
    token_stats = group_sizes.groupBy("token").agg(
        max_by("group", struct("size", "group")).alias("largest"),
        count_blocks(F.max("size")).alias("linked_blocks"),
        count_blocks(F.sum("size") - F.max("size")).alias("open_blocks"),
    )
    is_linked = col("group") == col("largest")
    n_open = col("open_blocks")
    n_linked = col("linked_blocks")
    block_id = when(is_linked, n_open + pmod(xxhash64("key"), n_linked)).otherwise(
        pmod(xxhash64("key"), n_open)
    )
    partner_ids = sequence(
        lit(0), when(is_linked, n_open).otherwise(n_open + n_linked) - 1
    )
    replicated = (
        salted_join(postings, token_stats.filter(n_open > 0), "token", col("key"))
        .withColumn("own", block_id)
        .withColumn("partner", explode(partner_ids))
    )
    tile = xxhash64("token", least("own", "partner"), greatest("own", "partner"))
    side = expr("CASE WHEN own = partner THEN 0 WHEN own < partner THEN 1 ELSE 2 END")
    return replicated.select(
        tile.alias("tile"), side.alias("side"), "group", "key", "n_shingles", "summary"
    )


def _comparison_ranges(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted posting, return the start index and count of the postings in its tile to compare it with."""
    tile, side, group = (tiles[name].to_numpy() for name in ("tile", "side", "group"))
    is_new_tile = tile[1:] != tile[:-1]
    is_new_run = (
        is_new_tile
        | (side[1:] != side[:-1])
        | ((side[1:] == 0) & (group[1:] != group[:-1]))
    )

    def find_segment_ends(is_boundary: np.ndarray) -> np.ndarray:
        return np.append(np.flatnonzero(is_boundary) + 1, len(tile))[
            lengths_to_offsets(is_boundary)
        ]

    return find_segment_ends(is_new_run), find_segment_ends(
        is_new_tile
    ) - find_segment_ends(is_new_run)


def _verify_candidate_pairs(
    candidates: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the document ids of candidate pairs whose full shingle sets meet the similarity threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            shingle_sets = (
                similarity.shingle_sets(batch[name]) for name in ("text", "other_text")
            )
            yield batch.select(["doc_id", "other_doc_id"]).filter(
                list(map(similarity.holds, *shingle_sets))
            )

    return _with_both(candidates, suspects, "doc_id", "text").mapInArrow(
        verify_pairs, "doc_id bigint, other_doc_id bigint"
    )


def _with_both(pairs: DataFrame, suspects: DataFrame, *names: str) -> DataFrame:
    """Deduplicate pairs and join the named columns for both documents. Skewed join keys are salted."""
    pairs = materialize_as_parquet(pairs.distinct())
    left_docs = suspects.select("key", *names)
    right_docs = left_docs.toDF(*(f"other_{name}" for name in left_docs.columns))
    pairs_with_left = salted_join(pairs, left_docs, "key", col("other_key"))
    return salted_join(
        pairs_with_left, right_docs, "other_key", col("key"), busy_in=pairs
    )
