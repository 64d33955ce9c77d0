"""Exact Jaccard similarity self-join on word shingles, with incremental overlap computation.

:mod:`tripfold.llm.prefix_index` finds the candidate documents for each pair of families. These form
a *candidate group* (the ``meeting`` column), within which overlaps are counted. Adjacent sets in a
group are highly similar, so each set's overlaps are computed from those of the previous set and
the few shingles in which the two differ.

A large group is partitioned into cells, and its most typical member, the *pivot* (the ``host``
column), is replicated to every cell. This connects a cluster of duplicates in linear time. Only
members outside the pivot's component are then compared against all cells, which yields the exact
connected components without enumerating pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripfold.llm import arrays
from tripfold.llm.components import connected_components
from tripfold.llm.corpus import deduplicate_by_doc_id, select_texts, exclude_documents
from tripfold.llm.prefix_index import find_candidates
from tripfold.llm.shingles import SLICE_BYTES, build_shingle_sets, compute_shingle_stats
from tripfold.llm.tasks import (
    Batches,
    rows_to_batch,
    map_batches,
    iter_rows,
    slice_batches,
)
from tripfold.settings import get_shuffle_partitions
from tripfold.storage.scratch import broadcast_if_small, materialise

DOCS_PER_CELL = 200
# When sizing cells, this many shingles count as one additional document.
_SHINGLES_PER_DOC = 5_000

_LINKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "linked_id": pa.int64(), "n_links": pa.int64()}
)


def find_jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    cell_docs: int = DOCS_PER_CELL,
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their ``width``-word shingle sets.

    Two documents are linked if their similarity is at least ``threshold``. Returns one row per
    document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected
    component. Null, empty and blank texts have no shingles and are never linked. Shingles come from
    :func:`~tripfold.llm.shingles.build_shingle_sets` and are compared by their 64-bit hashes. Null
    and duplicate ids are handled by :func:`~tripfold.llm.corpus.deduplicate_by_doc_id`.

    ``count_links`` adds each document's ``n_links``. This requires an all-pairs comparison within
    each candidate group, which is quadratic in the size of the largest duplicate cluster.
    ``cell_docs`` sets the target cell size and does not affect the result.
    """
    return _find_jaccard_components(
        deduplicate_by_doc_id(docs), width, threshold, count_links, cell_docs
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id row per :func:`find_jaccard_components` component, with all columns."""
    docs = deduplicate_by_doc_id(docs)
    components = _find_jaccard_components(docs, width, threshold, False, DOCS_PER_CELL)
    return exclude_documents(docs, components.filter("doc_id != component_id"))


def _find_jaccard_components(
    docs: DataFrame, width: int, threshold: float, count_links: bool, cell_docs: int
) -> DataFrame:
    if width < 1 or not 0.001 <= threshold <= 1:
        raise ValueError("width must be positive, and threshold from 0.001 to 1")
    docs, min_similarity = select_texts(docs), Fraction(threshold).limit_denominator(
        100_000
    )

    def find_links(assignments: DataFrame) -> DataFrame:
        cell = F.xxhash64("meeting", "row", "column").alias("cell")
        assignments = assignments.select(
            cell, "doc_id", "family", "partner", "probes", "indexed"
        )
        join_fn = partial(_join_cells, width=width, share=min_similarity)
        return materialise(
            map_batches(_partition_by_cell(docs, assignments), join_fn, _LINKS_SCHEMA)
        )

    shingle_stats = compute_shingle_stats(docs, width)
    candidates = _build_candidate_groups(
        materialise(find_candidates(docs, shingle_stats, width, min_similarity)),
        cell_docs,
    )
    result = shingle_stats.sizes
    if count_links:
        links = find_links(_assign_all_pairs_cells(candidates, candidates, cell_docs))
        labels = connected_components(links.drop("n_links"))
        link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
        result = result.join(link_counts, "doc_id", "left").fillna(0, "n_links")
    else:
        labels = connected_components(
            find_links(_assign_cells_with_pivot(candidates)).drop("n_links")
        )
        large_groups = candidates.filter("columns > 1")
        if (
            not large_groups.isEmpty()
            and not (
                unlinked := _filter_unlinked_to_pivot(large_groups, labels)
            ).isEmpty()
        ):
            links = find_links(
                _assign_all_pairs_cells(unlinked, large_groups, cell_docs)
            )
            labels = connected_components(labels.union(links.drop("n_links")))
    labelled = result.join(labels, "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _build_candidate_groups(candidates: DataFrame, cell_docs: int) -> DataFrame:
    """Add each candidate's group key (``meeting``), pivot (``host``) and cell count (``columns``)."""
    low = F.least("family", "partner")
    high = F.greatest("family", "partner")
    keyed_candidates = candidates.withColumn("meeting", F.shiftleft(low, 32) + high)
    has_both_sides = (F.min("family") == F.min("partner")) & (F.count("*") > 1)
    groups = keyed_candidates.groupBy("meeting").agg(
        _cell_count(cell_docs).alias("columns"),
        F.min_by("doc_id", F.struct("oddness", "doc_id")).alias("host"),
        has_both_sides.alias("held"),
    )
    return materialise(
        keyed_candidates.join(
            materialise(groups.filter("held").drop("held")), "meeting"
        )
    )


def _assign_cells_with_pivot(candidates: DataFrame) -> DataFrame:
    """Assign each candidate to one cell of its group, and replicate the pivot to every cell."""
    cell_indices = F.when(
        F.col("doc_id") == F.col("host"), _all_cell_indices("columns")
    ).otherwise(F.array(_hashed_cell_index("columns")))
    assignments = candidates.withColumn("column", F.explode(cell_indices))
    return assignments.withColumns(
        {"row": F.lit(0), "probes": F.lit(True), "indexed": F.lit(True)}
    )


def _filter_unlinked_to_pivot(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = candidates.join(labels, "doc_id", "left").join(
        labels.toDF("host", "host_component"), "host", "left"
    )
    is_unlinked = F.coalesce("component_id", "doc_id") != F.coalesce(
        "host_component", "host"
    )
    return materialise(labelled.filter(is_unlinked).select(*candidates.columns))


def _assign_all_pairs_cells(
    probes: DataFrame, candidates: DataFrame, cell_docs: int
) -> DataFrame:
    """Build a grid of cells per group that pairs each probe with each candidate exactly once."""
    grid_sizes = materialise(
        probes.groupBy("meeting").agg(_cell_count(cell_docs).alias("rows"))
    )

    def assign_cells(
        df: DataFrame, hash_axis: str, replicate_axis: str, is_probe: bool
    ) -> DataFrame:
        new_columns = {
            hash_axis: _hashed_cell_index(f"{hash_axis}s"),
            "probes": F.lit(is_probe),
            "indexed": F.lit(not is_probe),
        }
        assignments = df.join(grid_sizes, "meeting").withColumns(new_columns)
        return assignments.withColumn(
            replicate_axis, F.explode(_all_cell_indices(f"{replicate_axis}s"))
        )

    return assign_cells(probes, "row", "column", True).unionByName(
        assign_cells(candidates, "column", "row", False)
    )


def _partition_by_cell(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join cell assignments to their texts, in evenly sized partitions sorted by cell.

    Most cells hold two documents and a few hold hundreds, so hash partitioning would cause skew.
    Range boundaries are computed before the join to avoid reading the texts twice.
    """
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned = assignments.repartitionByRange(n_partitions, "cell").withColumn(
        "task", F.spark_partition_id()
    )
    joined = docs.join(broadcast_if_small(partitioned), "doc_id").repartitionById(
        n_partitions, "task"
    )
    return joined.select(*assignments.columns, "text").sortWithinPartitions("cell")


def _cell_count(cell_docs: int) -> Column:
    return F.ceil((F.count("*") + F.sum("size") / _SHINGLES_PER_DOC) / cell_docs)


def _hashed_cell_index(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(count_col))


def _all_cell_indices(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


class _CellMember(NamedTuple):
    cell: int
    doc_id: int
    family: int
    partner: int
    probes: bool
    indexed: bool
    shingles: np.ndarray


def _join_cells(batches: Batches, width: int, share: Fraction) -> Batches:
    def iter_members() -> Iterator[_CellMember]:
        for batch in slice_batches(batches, SLICE_BYTES):
            hashes, offsets = build_shingle_sets(batch["text"], width)
            rows = iter_rows([batch.drop_columns("text")])
            for row, shingles in zip(rows, np.split(hashes, offsets[1:-1])):
                yield _CellMember(*row, shingles)

    cells = (
        list(cell) for _, cell in groupby(iter_members(), lambda member: member.cell)
    )
    for rows in batched(
        (row for cell in cells for row in _join_cell(cell, share)), 10_000
    ):
        yield rows_to_batch(rows, _LINKS_SCHEMA)


def _join_cell(
    members: list[_CellMember], share: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Link the documents in one cell whose Jaccard similarity is at least ``share``.

    Yields each linked document's id, the smallest id in its component within the cell, and its
    number of links to its partner family.
    """
    members.sort(
        key=lambda member: (
            member.family,
            len(member.shingles),
            int(member.shingles.sum()),
        )
    )
    doc_ids, families, sizes = np.array(
        [(m.doc_id, m.family, len(m.shingles)) for m in members]
    ).T
    build_indices = np.flatnonzero([member.indexed for member in members])
    probe_indices = np.flatnonzero([member.probes for member in members])
    if not len(build_indices):
        return
    labels = doc_ids.copy()
    n_links = np.zeros_like(doc_ids)
    shingle_sets = (
        [members[i].shingles for i in side] for side in (probe_indices, build_indices)
    )
    for probe, overlaps in zip(
        probe_indices, compute_incremental_overlaps(*shingle_sets)
    ):
        union_sizes = sizes[probe] + sizes[build_indices] - overlaps
        matches = build_indices[
            overlaps * share.denominator >= union_sizes * share.numerator
        ]
        matches = matches[doc_ids[matches] != doc_ids[probe]]
        n_links[probe] = np.count_nonzero(families[matches] == members[probe].partner)
        if (labels[matches] != labels[probe]).any():
            labels_to_merge = np.append(labels[matches], labels[probe])
            labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
    output_mask = (labels != doc_ids) | (n_links > 0)
    yield from zip(
        doc_ids[output_mask].tolist(),
        labels[output_mask].tolist(),
        n_links[output_mask].tolist(),
    )


def compute_incremental_overlaps(
    probes: list[np.ndarray], sets: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """For each probe, yield the size of its intersection with each of ``sets``.

    If a probe's symmetric difference with the previous probe is smaller than the probe itself, the
    previous counts are updated using only the posting lists of the added and removed elements.
    """
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements, set_ids = (
        elements[order],
        arrays.counts_to_segment_ids([len(s) for s in sets])[order],
    )

    def count_overlaps(values: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(elements, values)
        postings = arrays.concat_ranges(
            starts, np.searchsorted(elements, values, "right") - starts
        )
        return np.bincount(set_ids[postings], minlength=len(sets))

    previous, overlaps = elements[:0], None
    for probe in probes:
        added = _find_missing_elements(previous, probe)
        removed = _find_missing_elements(probe, previous)
        if len(added) + len(removed) < len(probe):
            overlaps = overlaps + count_overlaps(added) - count_overlaps(removed)
        else:
            overlaps = count_overlaps(probe)
        previous = probe
        yield overlaps


def _find_missing_elements(reference: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the elements of ``values`` that are not in the sorted array ``reference``."""
    if not len(reference):
        return values
    return values[
        reference.take(np.searchsorted(reference, values), mode="clip") != values
    ]
