"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs (links) are found with signature trees. A single tree over the corpus would prune
nothing because its upper bitmaps saturate, so Spark first partitions the documents into blocks
without losing any links:

1. Filter out documents with too many unique shingles to match any other document.
2. Deduplicate identical shingle sets, keeping one representative.
3. Apply prefix filtering: two similar sets must share one of their rarest shingles. A shingle's
   anchor is the smallest id of a set containing it, and each set is assigned to one block per
   anchor among its rarest shingles.
4. Deduplicate by signature. Sets of equal size that differ only in shingles unique to them, such
   as pages from one template, overlap equally with all other sets, so one represents them all.
5. Split large blocks into shards; each task joins the trees of two shards.

Tasks emit a link count and one edge per document, never the full list of pairs. Shingles are
compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillsight.llm.arrays import flatten_list_column
from tillsight.llm.components import find_connected_components
from tillsight.llm.corpus import attach, materialise_and_release, deduplicate_by_id
from tillsight.llm.signature_tree import (
    SignatureTree,
    common_bits,
    build_shared_token_bitmaps,
    find_similar_pairs,
)
from tillsight.llm.tasks import sanitise_utf8, iter_text_slices
from tillsight.llm.tokens import to_code_points, hash_ngrams, split_runs
from tillsight.sources.scratch import materialise
from tillsight.sources.sizing import repartition_for_parallelism

# Minimum shingle count assumed per set when sizing shards; this also bounds the sets per shard.
_MIN_LOAD = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length (``words``) and minimum Jaccard similarity (``percent``) for a link."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the percentage is 1 to 100"
            )

    @property
    def unprobed_percent(self) -> int:
        """Percentage of each set the isolation check skips; any value below ``percent`` works."""
        return self.percent * 9 // 10


def link_documents(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_shingles: int = 2**18,
) -> DataFrame:
    """Return one row per document with its id, ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle
    length yields one shingle. ``component_id`` is the smallest id in the connected component, and
    ``n_links`` counts directly linked documents, including exact duplicates.

    Null or blank text has no shingles and no links. Texts are never truncated, and the threshold
    is inclusive. Rows with a null id are dropped; rows that share an id are deduplicated, keeping
    the greatest text. Other columns are ignored, and empty input gives an empty result.
    ``shard_shingles`` bounds memory per task and does not affect the result.
    """
    columns = col(id_column).cast("long").alias("id"), sanitise_utf8(text_column).alias(
        "text"
    )
    texts = deduplicate_by_id(documents.select(*columns), "id")
    isolated_docs = materialise_and_release(
        _find_isolated_documents(repartition_for_parallelism(texts), similarity)
    )
    candidate_ids = materialise(
        texts.select("id").join(isolated_docs, "id", "left_anti")
    )
    shingle_sets = materialise(
        _build_shingle_sets(
            repartition_for_parallelism(attach(texts, candidate_ids, "id")), similarity
        )
    )

    digest_groups = materialise(
        shingle_sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    distinct_sets = attach(
        shingle_sets.drop("digest"), digest_groups.drop("digest"), "id"
    )
    anchored = materialise_and_release(_select_anchors(distinct_sets, similarity))
    representatives = materialise(
        _deduplicate_by_signature(anchored.join(digest_groups, "id"))
    )
    tile_links = materialise_and_release(
        distinct_sets.drop("copies")
        .join(_tiles(representatives, shard_shingles), "id")
        .groupBy("anchor", "left_shard", "right_shard")
        .applyInArrow(
            lambda tile: _join_tile(tile, similarity), "id long, root long, links long"
        )
    )

    components = materialise(
        _resolve_components(representatives, tile_links, similarity)
    )
    set_components = attach(
        anchored.select("id", "likeness"), components, "likeness", spread_by="id"
    )
    digest_components = materialise(
        digest_groups.join(set_components, "id", "left").select(
            "digest",
            coalesce("component_id", "id").alias("component_id"),
            (coalesce("links", lit(0)) + coalesce("clique", "copies") - 1).alias(
                "links"
            ),
        )
    )
    doc_components = attach(
        shingle_sets.drop("shingles"),
        digest_components,
        "digest",
        "left",
        spread_by="id",
    )
    return doc_components.unionByName(isolated_docs, allowMissingColumns=True).select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("component_id", "id").alias("component_id"),
        coalesce("links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Documents without words are singleton components and are kept. Rows with a null id are
    dropped, and only the greatest row per id is considered.
    """
    documents = deduplicate_by_id(documents, id_column)
    components = link_documents(
        documents, similarity, id_column=id_column, text_column=text_column
    )
    duplicate_ids = components.filter(col(id_column) != col("component_id")).select(
        id_column
    )
    return attach(documents, materialise(duplicate_ids), id_column, "left_anti")


def _sorted_shingles(texts: list[str], shingle_length: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text, in ascending order."""
    codes, origins = to_code_points(texts)
    in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    is_upper = (codes >= ord("A")) & (codes <= ord("Z"))
    tokens = split_runs(
        codes | (is_upper.view(np.uint8) << 5), origins, in_word.view(np.uint8)
    )
    shingle_hashes = hash_ngrams(tokens.hashes, shingle_length).view(np.int64)
    for start, end in zip(tokens.offsets[:-1].tolist(), tokens.offsets[1:].tolist()):
        if end - start < shingle_length:
            yield hash_ngrams(tokens.hashes[start:end], end - start).view(np.int64)
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_length + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def _build_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, omitted_percent: int = 0
) -> DataFrame:
    """Build each text's shingle set, dropping the largest ``omitted_percent`` of its hashes.

    ``size`` and ``digest`` describe the full set.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["text"]):
                shingle_sets = list(_sorted_shingles(text_slice, similarity.words))
                prefixes = [
                    s[: len(s) - len(s) * omitted_percent // 100] for s in shingle_sets
                ]
                yield pa.record_batch(
                    {
                        "id": batch["id"][rows],
                        "size": pa.array(map(len, shingle_sets), pa.int64()),
                        "digest": pa.array(
                            map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                        ),
                        "shingles": pa.array(prefixes, pa.list_(pa.int64())),
                    }
                )

    return texts.mapInArrow(
        shingle_batches, "id long, size long, digest binary, shingles array<long>"
    )


def _find_isolated_documents(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``id`` and ``size`` of documents that are guaranteed to have no links.

    Each set is probed with a prefix of its smallest hashes. Two linked sets share at least
    ``percent`` of the larger set, and their prefixes omit at most ``unprobed_percent`` of it, so
    the prefixes must share the remainder. Only aggregates are shuffled, so frequent shingles do
    not cause skew.
    """
    omitted_percent = similarity.unprobed_percent
    prefix_size = col("size") - floor(col("size") * omitted_percent / 100)
    return (
        _build_shingle_sets(texts, similarity, omitted_percent)
        .select("id", "size", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("id").alias("id"),
            F.min("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy("id", "size")
        .agg(count("*").alias("own"))
        .filter(
            100 * (prefix_size - col("own"))
            < (similarity.percent - omitted_percent) * col("size")
        )
        .drop("own")
    )


def _select_anchors(shingle_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Select the sorted ``anchors`` of each set's rarest shingles, enough to cover every link.

    ``likeness`` is the set's signature: its size, plus the count and digest of its shared shingles.
    """
    postings = shingle_sets.select("id", "size", explode("shingles").alias("shingle"))
    shared_shingles = materialise_and_release(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("id").alias("anchor"))
        .filter("holders > 1")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("holders"), desc("anchor"))
    is_rare = 100 * col("no_rarer") >= similarity.percent * col("size")
    signature = struct(
        "size", F.sum("shingles").alias("shared"), bit_xor("bits").alias("bits")
    )
    return (
        postings.join(shared_shingles, "shingle")
        .groupBy("id", "size", "holders", "anchor")
        .agg(count("*").alias("shingles"), bit_xor(xxhash64("shingle")).alias("bits"))
        .withColumn("no_rarer", F.sum("shingles").over(frequency_window))
        .groupBy("id", "size")
        .agg(
            sort_array(collect_set(when(is_rare, col("anchor")))).alias("anchors"),
            signature.alias("likeness"),
        )
        .filter(size("anchors") > 0)
    )


def _deduplicate_by_signature(anchored: DataFrame) -> DataFrame:
    """Return the smallest set id for each signature and the number of documents it represents."""
    return anchored.groupBy("likeness", "size", "anchors").agg(
        F.min("id").alias("id"), F.sum("copies").alias("copies")
    )


def _resolve_components(
    representatives: DataFrame, found: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each linked signature's ``component_id`` and its number of ``links`` to other sets.

    If the sets with one signature also link to each other, ``clique`` is their document count.
    """
    shared_count = col("likeness.shared")
    is_clique = 100 * shared_count >= similarity.percent * (
        2 * col("size") - shared_count
    )
    return (
        representatives.join(
            found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(find_connected_components(found.select("id", "root")), "id", "left")
        .filter(is_clique | col("links").isNotNull())
        .select(
            "likeness",
            coalesce("component_id", "id").alias("component_id"),
            "links",
            when(is_clique, col("copies")).alias("clique"),
        )
    )


def _tiles(anchored: DataFrame, shard_shingles: int) -> DataFrame:
    """Assign each set to its tiles, where a tile is a pair of shards from the same block."""
    entries = anchored.select("*", posexplode("anchors").alias("position", "anchor"))
    block_load = F.sum(greatest("size", lit(_MIN_LOAD)))
    blocks = materialise(
        entries.groupBy("anchor")
        .agg(
            count("*").alias("sets"), ceil(block_load / shard_shingles).alias("shards")
        )
        .filter("sets > 1")
        .select("anchor", least("sets", "shards").alias("shards"))
    )
    return (
        attach(entries, blocks, "anchor", spread_by="id")
        .withColumn("shard", pmod(xxhash64("id"), "shards"))
        .withColumn("partner", explode(sequence(lit(0), col("shards") - 1)))
        .select(
            "id",
            "copies",
            "anchor",
            least("shard", "partner").alias("left_shard"),
            greatest("shard", "partner").alias("right_shard"),
            "shard",
            F.slice("anchors", 1, col("position")).alias("earlier_anchors"),
        )
    )


def _join_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each linked set's link count and the smallest id it can reach within the tile."""
    tile = tile.sort_by("id")
    ids, copies, shard_ids = (
        tile[name].to_numpy() for name in ("id", "copies", "shard")
    )
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    tile_shards = {tile[side][0].as_py() for side in ("left_shard", "right_shard")}
    shard_rows = [np.flatnonzero(shard_ids == shard_id) for shard_id in tile_shards]
    if all(map(len, shard_rows)):
        bitmaps = build_shared_token_bitmaps(*flatten_list_column(tile["shingles"]))
        earlier_anchors = build_shared_token_bitmaps(
            *flatten_list_column(tile["earlier_anchors"])
        )
        trees = [
            SignatureTree(bitmaps, tile["size"].to_numpy(), rows) for rows in shard_rows
        ]
        for left, right in find_similar_pairs(trees[0], trees[-1], similarity.percent):
            # Count a pair that appears in several blocks only in the first one.
            is_first_block = (
                common_bits(earlier_anchors, left, earlier_anchors, right) == 0
            )
            left = left[is_first_block]
            right = right[is_first_block]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = _union_components(roots, left, right)
    return pa.table({"id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each pair's components; ``roots`` maps each node to its component's smallest index."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
