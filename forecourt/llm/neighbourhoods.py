"""Group near-duplicate candidates into cells of bounded size.

Documents with identical shingle sets are reduced to one *representative*, the smallest id.
Representatives that share a PartEnum signature are candidates. A signature's smallest id is its
*pivot*, and all signatures with the same pivot form a *neighbourhood*, so each text is shuffled
once or a few times instead of once per signature or pair. Every similar pair shares at least one
neighbourhood. Large neighbourhoods are split into *blocks*, and a *tile* is a pair of blocks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.documents import disable_broadcast
from forecourt.llm.partenum import PartEnum
from forecourt.llm.shingles import Similarity
from forecourt.llm.sieve import singleton_hashes, recurring_hashes
from forecourt.llm.tasks import text_bytes
from forecourt.operators.joins import lookup_join
from forecourt.operators.skew import with_group_totals
from forecourt.scratch import checkpoint_to_parquet

# Shingles per block slot. Every document uses at least one slot; longer documents use more.
_SHINGLES_PER_SLOT = 2048
# Tiles use larger blocks because each document is replicated once for every other block.
_TILE_SCALE = 4


class Neighbourhoods(NamedTuple):
    """Neighbourhood ``members`` and their ``texts``, keyed by document id.

    Each member row has a ``pivot``, a ``doc_id``, the document's ``size`` in shingles, the
    ``share`` of a block it occupies, and the number of ``blocks`` in the neighbourhood.
    """

    members: DataFrame
    texts: DataFrame


def find_neighbourhoods(
    documents: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    block_size: int,
) -> Neighbourhoods:
    """Group documents that share a PartEnum signature into neighbourhoods.

    ``shingle_sets`` holds the ``doc_id``, ``n_shingles`` and ``digest`` of each linkable document.
    """
    representatives = shingle_sets.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id")
    )
    representatives = representatives.groupBy("doc_id").agg(
        F.sum("n_shingles").alias("size")
    )

    texts = documents.select(text_bytes(), F.col("doc_id").cast("long")).dropna()
    scheme = PartEnum(similarity.ratio)
    shared_signatures = recurring_hashes(
        texts,
        lambda text: [scheme.signatures(similarity.shingles(text))],
        expected_hashes=_total(shingle_sets, "n_shingles")
        * scheme.signatures_per_feature(),
    )
    shared_signatures = checkpoint_to_parquet(
        shared_signatures.toDF("hash", "doc_id").join(
            disable_broadcast(representatives), "doc_id"
        )
    )

    members = with_group_totals(
        shared_signatures, ["hash"], {"pivot": F.min("doc_id")}, F.count("*") > 1
    )
    slots = F.greatest(F.col("size") / _SHINGLES_PER_SLOT, F.lit(1))
    block_share = F.least(slots / block_size, F.lit(0.5))
    members = checkpoint_to_parquet(
        members.drop("hash").distinct().withColumn("share", block_share)
    )
    return Neighbourhoods(
        checkpoint_to_parquet(
            with_group_totals(members, ["pivot"], {"blocks": F.ceil(F.sum("share"))})
        ),
        checkpoint_to_parquet(
            texts.join(disable_broadcast(members), "doc_id", "semi").distinct()
        ),
    )


def prune_unmatchable_members(
    neighbourhoods: Neighbourhoods, similarity: Similarity
) -> Neighbourhoods:
    """Drop members with too many unshared shingles to reach the similarity threshold.

    This removes large groups of documents that only share a template, without pairwise comparison.
    """
    texts = checkpoint_to_parquet(
        neighbourhoods.texts.join(neighbourhoods.members, "doc_id", "semi")
    )
    sizes = neighbourhoods.members.select("doc_id", "size").distinct()
    singletons = singleton_hashes(
        texts.select("text", "doc_id"),
        lambda text: [similarity.shingles(text)],
        expected_hashes=_total(sizes, "size"),
    )
    singleton_counts = (
        singletons.groupBy(F.col("owner").alias("doc_id")).count().join(sizes, "doc_id")
    )
    below_threshold = singleton_counts.filter(
        ~similarity.reached(F.col("size") - F.col("count"), F.col("size"))
    )
    multi_version_docs = texts.groupBy("doc_id").count().filter("count > 1")
    unmatchable = below_threshold.join(multi_version_docs, "doc_id", "anti")
    return Neighbourhoods(
        neighbourhoods.members.join(unmatchable, "doc_id", "anti"), texts
    )


def assign_cells(members: DataFrame) -> DataFrame:
    """Add ``cell``, assigning each member to one block and replicating the pivot to all blocks."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    is_pivot = F.col("doc_id") == F.col("pivot")
    cells = F.when(is_pivot, all_blocks).otherwise(F.array(_assign_block("blocks")))
    return members.withColumn("cell", F.explode(cells))


def assign_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles covering all pairs in a neighbourhood, except within its dominant ``label``.

    Members with that label (the core) fill the last blocks, and the rest fill the first (outer)
    blocks. Each tile pairs an outer block with itself or a later block. Adds the tile id as
    ``cell``, the member's ``block`` and its ``partner`` block.
    """
    label_shares = members.groupBy("pivot", "label").agg(
        (F.sum("share") / _TILE_SCALE).alias("share")
    )
    layout = label_shares.groupBy("pivot").agg(
        F.max(F.struct("share", "label"))["label"].alias("core"),
        F.ceil(F.max("share")).alias("core_blocks"),
        F.ceil(F.sum("share") - F.max("share")).alias("outer_blocks"),
    )
    in_core = F.col("label") == F.col("core")
    n_outer_blocks = F.col("outer_blocks")
    n_blocks = n_outer_blocks + F.col("core_blocks")
    block = F.when(in_core, n_outer_blocks + _assign_block("core_blocks"))
    partners = F.sequence(
        F.lit(0), F.when(in_core, n_outer_blocks).otherwise(n_blocks) - 1
    )
    return (
        lookup_join(members, layout.filter(n_outer_blocks > 0), ["pivot"], "inner")
        .withColumn("block", block.otherwise(_assign_block("outer_blocks")))
        .withColumn("partner", F.explode(partners))
        .withColumn(
            "cell",
            F.least("block", "partner") * n_blocks + F.greatest("block", "partner"),
        )
    )


def _assign_block(block_count_col: str) -> Column:
    """Hash members into blocks, salted by pivot so blocks overlap across neighbourhoods."""
    return F.pmod(F.xxhash64("pivot", "doc_id"), F.col(block_count_col))


def _total(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
