"""All-pairs comparison of a tile's query and candidate skill sets, within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NEIGHBOUR_SCHEMA = (
    "asker STRING, similar_key STRING, needed DOUBLE, shared INT, sizes INT"
)

# A tile's most frequent skills are counted by matrix multiplication, the rest by an inverted index.
_MAX_DENSE_SKILLS = 256
_MAX_PAIRS_PER_BLOCK = 1 << 19
# Below this set size, float32 is precise enough to distinguish any two similarity values.
_MAX_FLOAT32_SKILLS = 1024


def find_nearest_in_tile(tile: pa.Table, count: int) -> pa.Table:
    """Return each query's `count` nearest candidates from other companies; lowest key wins ties.

    Each input row is either a query (asker, company_token, skills, needed) or a candidate
    (similar_key, offered_by, offered). In the output, `sizes` is the sum of the two set sizes.
    """
    queries = tile.filter(pc.is_valid(tile["asker"]))
    candidates = tile.filter(pc.is_valid(tile["similar_key"])).sort_by("similar_key")
    query_sets = queries["skills"].combine_chunks()
    candidate_sets = candidates["offered"].combine_chunks()
    query_sizes = query_sets.value_lengths().to_numpy()
    candidate_sizes = candidate_sets.value_lengths().to_numpy()
    max_set_size = max(query_sizes.max(initial=0), candidate_sizes.max(initial=0))
    dtype = np.float32 if max_set_size < _MAX_FLOAT32_SKILLS else np.float64
    companies = pc.unique(candidates["offered_by"])
    query_companies = (
        pc.index_in(queries["company_token"], companies).fill_null(-1).to_numpy()
    )
    candidate_companies = pc.index_in(candidates["offered_by"], companies).to_numpy()

    results = [np.empty((3, 0), np.int32)]
    for block, overlaps in _iter_overlap_counts(query_sets, candidate_sets, dtype):
        # This score ranks pairs in the same order as Jaccard similarity.
        scores = overlaps / (
            query_sizes[block, None].astype(dtype) + candidate_sizes.astype(dtype)
        )
        scores *= query_companies[block, None] != candidate_companies
        rows = np.arange(len(block))
        for _ in range(count):
            best_idx = scores.argmax(axis=1)
            best_pairs = np.array([block, best_idx, overlaps[rows, best_idx]], np.int32)
            results.append(best_pairs[:, scores[rows, best_idx] > 0])
            scores[rows, best_idx] = 0

    query_idx, candidate_idx, overlaps = np.concatenate(results, axis=1)
    return pa.table(
        {
            "asker": queries["asker"].take(query_idx),
            "similar_key": candidates["similar_key"].take(candidate_idx),
            "needed": queries["needed"].take(query_idx),
            "shared": overlaps,
            "sizes": query_sizes[query_idx] + candidate_sizes[candidate_idx],
        }
    )


def _iter_overlap_counts(
    query_sets: pa.ListArray, candidate_sets: pa.ListArray, dtype: type
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indexes of each block of queries and their shared skill counts per candidate."""
    if len(candidate_sets) == 0:
        return
    candidate_idx, skills = _flatten_sets(candidate_sets)
    order = np.argsort(skills)
    candidate_idx = candidate_idx[order]
    skills = skills[order]
    unique_skills, counts = np.unique(skills, return_counts=True)
    dense_skills = np.sort(unique_skills[np.argsort(-counts)[:_MAX_DENSE_SKILLS]])
    candidate_matrix, _, _ = _split_dense_sparse(candidate_sets, dense_skills, dtype)

    block_size = max(1, _MAX_PAIRS_PER_BLOCK // len(candidate_sets))
    for start in range(0, len(query_sets), block_size):
        query_matrix, rows, sparse_skills = _split_dense_sparse(
            query_sets.slice(start, block_size), dense_skills, dtype
        )
        overlaps = query_matrix @ candidate_matrix.T
        ranges = np.array(
            [
                rows,
                skills.searchsorted(sparse_skills),
                skills.searchsorted(sparse_skills, "right"),
            ]
        )
        for row, low, high in ranges[:, ranges[1] < ranges[2]].T.tolist():
            overlaps[row, candidate_idx[low:high]] += 1
        yield start + np.arange(len(query_matrix)), overlaps


def _split_dense_sparse(
    sets: pa.ListArray, dense_skills: np.ndarray, dtype: type
) -> tuple[np.ndarray, ...]:
    """Return an indicator matrix for `dense_skills`, plus row indexes and skills for the rest."""
    rows, skills = _flatten_sets(sets)
    columns = dense_skills.searchsorted(skills) % len(dense_skills)
    is_dense = dense_skills[columns] == skills
    matrix = np.zeros((len(sets), len(dense_skills)), dtype)
    matrix[rows[is_dense], columns[is_dense]] = 1
    return matrix, rows[~is_dense], skills[~is_dense]


def _flatten_sets(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    return rows, sets.flatten().to_numpy()
