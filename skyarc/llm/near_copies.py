"""Near-duplicate detection: generate candidate pairs with an LSH forest, verify them on their full shingle sets, and
group the verified pairs into connected components.

An edge within a component is redundant. Each document is therefore compared with its best candidate first, which
connects even a very large cluster with one comparison per member. After that, only pairs that would merge two
components are compared: the remaining candidates, and the neighbours found by descending into oversized root buckets.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.llm.crowds import find_candidate_pairs, build_bucket_regions
from skyarc.llm.frames import (
    stage_if_large,
    join_salted,
    keep_one_per_group,
    row_key,
    sanitise_text,
)
from skyarc.llm.lsh_forest import build_lsh_forest
from skyarc.llm.shingles import shingle_set, sketch
from skyarc.operators.components import connected_components, with_component
from skyarc.operators.relational import aggregate_by
from skyarc.plans.staging import Staged, stage

_DOCUMENTS_PER_TILE = 256
_CLOSEST_CANDIDATE_LIMIT = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    A match can be missed if the documents share a root bucket in fewer than two of the ``trees``. With the defaults,
    the false negative rate is one in a million at 80% similarity and one in 500 million at 85%; lower thresholds need
    more trees. ``region_size`` affects performance but not the result.

    If a root bucket holds more than ``region_strays`` unconnected documents, such as pages from one template, a
    matching pair must share a longer prefix in some tree. At a depth of ``d`` labels, a pair with similarity ``s`` is
    missed with a probability of about ``(1 - s**d) ** trees``. The depth grows logarithmically with the bucket size.
    """

    shingle_words: int = 5
    percent: int = 80
    trees: int = 32
    region_size: int = 8
    region_strays: int = 256
    seed: int = 0

    def holds(self, overlap: str) -> str:
        """Return the SQL match predicate for sets of ``size`` and ``other_size`` that share ``overlap`` shingles."""
        return f"{100 + self.percent}L * {overlap} >= {self.percent}L * (size + other_size)"


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents (``doc_id, text``) into connected components of near-duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component)
    and ``kept`` (whether that is its own id).

    Texts are never truncated. A text that is null or has no words matches nothing. A row with a null id also matches
    nothing, is kept and has no component. Rows with the same id, identical or not, belong to the same component. Other
    columns are ignored. An empty input returns no rows.
    """
    return _assign_components(documents, config).drop("row")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component of :func:`find_near_duplicates`, with all its columns unchanged."""
    group_key = "struct(component_id, IF(doc_id IS NULL, row, NULL)) AS group"
    return keep_one_per_group(
        documents,
        _assign_components(documents, config).selectExpr("row", group_key, "kept"),
    )


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch_col = sketch(
        sanitise_text(), config.shingle_words, config.trees, config.seed
    ).alias("sketch")
    sketches = documents.select("doc_id", row_key(), sketch_col).select(
        "doc_id", "row", "sketch.*"
    )
    sketches = stage(sketches, as_table=True).frame
    components = _find_components(
        documents, sketches.filter("doc_id IS NOT NULL AND n_shingles > 0"), config
    )
    return with_component(
        sketches.select("row", "doc_id", "n_shingles"), components, "doc_id"
    ).selectExpr(
        "row",
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "component <=> doc_id AS kept",
    )


def _find_components(
    documents: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> Staged:
    # Deduplicate identical shingle sets so that only the document with the smallest id is indexed in the forest.
    distinct = aggregate_by(
        sketches,
        ["digest"],
        doc_id="min(doc_id)",
        signature="first(signature)",
        copies="count(1)",
    )
    distinct = stage(distinct, as_table=True).frame
    duplicate_digests = stage(
        distinct.filter("copies > 1").selectExpr("digest", "doc_id AS partner")
    )
    exact_pairs = join_salted(
        sketches.select("digest", "doc_id"), duplicate_digests, "digest"
    ).drop("digest")

    forest = build_lsh_forest(distinct, config.region_size)
    texts = documents.select("doc_id", "text").join(
        forest.involved, "doc_id", "left_semi"
    )
    shingles = stage(
        texts.select(
            "doc_id",
            shingle_set(sanitise_text(), config.shingle_words).alias("shingles"),
        )
    ).frame

    components = connected_components(
        exact_pairs.union(
            _verify_pairs(forest.candidates.filter("best"), shingles, config)
        )
    )

    remaining_pairs = _with_components(
        forest.candidates.filter("NOT best"), components, "partner"
    )
    remaining_pairs = remaining_pairs.filter("component != other_component").select(
        "doc_id", "partner"
    )
    members = _with_components(
        forest.crowded.select("pivot", "doc_id").distinct(), components, "pivot"
    )
    members = members.selectExpr(
        "pivot", "doc_id", "component", "component != other_component AS stray"
    )
    leaves = forest.crowded.join(distinct.select("doc_id", "signature"), "doc_id")
    regions = build_bucket_regions(
        members, leaves, shingles, config.percent, config.region_strays
    )

    # The closest few candidates usually connect a document that is outside its pivot's component.
    # Its other pairs are verified only if they would still merge two components.
    for candidate_limit, extra_pairs in (
        (_CLOSEST_CANDIDATE_LIMIT, remaining_pairs),
        (None, remaining_pairs.limit(0)),
    ):
        labelled = replace(
            regions, frame=with_component(regions.frame, components, "doc_id")
        )
        pairs = stage(
            find_candidate_pairs(labelled, config.percent, candidate_limit),
            cut="count_if(cut)",
        )
        edges = stage(
            _verify_pairs(
                pairs.frame.drop("cut").union(extra_pairs).distinct(), shingles, config
            )
        )
        if edges.rows:
            components = connected_components(components.frame.union(edges.frame))
        if not pairs.observed["cut"]:
            break
    return components


def _verify_pairs(
    pairs: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs (``doc_id, partner``) whose full shingle sets meet the similarity threshold.

    Each partner's pairs are hashed into tiles, and each tile receives one copy of only the sets it needs.
    """
    pairs = stage(pairs.select("doc_id", "partner"))
    tile_counts = stage_if_large(
        pairs,
        aggregate_by(
            pairs.frame, ["partner"], tiles=f"ceil(count(1) / {_DOCUMENTS_PER_TILE})"
        ),
    )
    tiled = join_salted(pairs.frame, tile_counts, "partner").selectExpr(
        "doc_id", "partner", "pmod(xxhash64(doc_id), tiles) AS tile"
    )
    doc_sets = shingles.join(pairs.lookup_of(tiled), "doc_id")
    partner_sets = shingles.toDF("partner", "other_shingles").join(
        pairs.lookup_of(tiled.drop("doc_id").distinct()), "partner"
    )
    joined = doc_sets.join(partner_sets, ["partner", "tile"])
    with_sizes = joined.selectExpr(
        "*", "size(shingles) AS size", "size(other_shingles) AS other_size"
    )
    return with_sizes.filter(
        config.holds("size(array_intersect(shingles, other_shingles))")
    ).select("doc_id", "partner")


def _with_components(df: DataFrame, components: Staged, other_col: str) -> DataFrame:
    """Add the ``component`` of ``doc_id`` and the ``other_component`` of the id in ``other_col``."""
    labels = replace(
        components, frame=components.frame.toDF(other_col, "other_component")
    )
    df = join_salted(df, labels, other_col, "left").withColumn(
        "other_component", F.coalesce("other_component", other_col)
    )
    return with_component(df, components, "doc_id")
