"""Sparse matrix products between two tables of rating lists, computed within a single task.

A query user's ratings are in ``entries``, an array of ``(anime_id, score)``. Candidate lists are
replicated to many tasks, so they are serialized in the binary ``packed`` column. The products read
each rating hundreds of times, which is much cheaper on arrays than on joined rows.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kindred.functions.sparse import GroupedArrays, iter_run_slices

# Sized so that the working arrays fit in the CPU cache.
CELLS_PER_BLOCK = 64_000
RATINGS_PER_STEP = 1_024
MIN_PADDED_LENGTH = 8
PRUNING_SAMPLE_TITLES = 256


def entry_dtype(id_range: Sequence[int], score_range: Sequence[float]) -> np.dtype:
    """Return the smallest structured dtype that losslessly holds ids and scores in these ranges."""
    return np.dtype(
        [
            ("anime_id", _smallest_int_dtype(*id_range)),
            ("score", _smallest_int_dtype(*score_range)),
        ]
    )


def pack_lists(lists: pa.Array, record_dtype: np.dtype) -> pa.Array:
    """Serialize each array of ``(anime_id, score)`` as packed binary records."""
    columns = [column.to_numpy() for column in pc.list_flatten(lists).flatten()]
    records = np.rec.fromarrays(columns, dtype=record_dtype).tobytes()
    offsets = np.append(0, pc.list_value_length(lists)).cumsum() * record_dtype.itemsize
    return pa.array(
        [records[start:stop] for start, stop in pairwise(offsets)], pa.binary()
    )


def nearest_nominees(
    queries: pa.Table, candidates: pa.Table, count: int, record_dtype: np.dtype
) -> pa.Table:
    """Find the ``count`` nearest neighbours of each ``user`` among the candidates for their titles.

    Closeness is sum(r * m)^2 / (sum(r^2) + sum(m^2)) over all shared titles, where r is the
    candidate's score and m is the user's. It must exceed 1 and be at least the user's ``floor``.
    Ties are broken by ``other``, descending.
    """
    queries = queries.take(pc.sort_indices(pc.list_value_length(queries["entries"])))
    user_ids = queries["user"].to_numpy()
    candidate_ids = candidates["other"].to_numpy()
    min_closeness = np.maximum(queries["floor"].to_numpy(), np.nextafter(1, 2))
    # Rounding is monotonic, so values below a row's rounded top k can safely be pruned.
    thresholds = min_closeness.astype(np.float32)
    top_k = thresholds[:, None].repeat(count, axis=1)

    def merge_top_k(matches: list[tuple]) -> tuple[np.ndarray, ...]:
        for index, (rows, closeness, neighbour_ids) in enumerate(matches):
            mask = (closeness.astype(np.float32) >= thresholds[rows]) & (
                closeness >= min_closeness[rows]
            )
            matches[index] = rows[mask], closeness[mask], neighbour_ids[mask]
        return _top_k_neighbours(
            *map(np.concatenate, zip(*matches, strict=True)), count
        )

    matches, buffered_count = [(user_ids[:0], min_closeness[:0], candidate_ids[:0])], 0
    for rows, cols, closeness in _iter_candidate_similarities(
        queries, candidates, record_dtype
    ):
        closeness[user_ids[rows, None] == candidate_ids[cols]] = 0
        rounded = closeness.astype(np.float32)
        top_k[rows] = np.sort(np.hstack([top_k[rows], rounded]))[:, -count:]
        thresholds[rows] = top_k[rows, 0]
        indices = np.flatnonzero(rounded >= thresholds[rows, None])
        matches.append(
            (
                rows[indices // len(cols)],
                closeness.take(indices),
                candidate_ids[cols][indices % len(cols)],
            )
        )
        buffered_count += len(indices)
        if buffered_count > 3 * count * len(queries):
            matches, buffered_count = [merge_top_k(matches)], 0
    return pa.table(
        {
            "user": user_ids,
            "found": _to_neighbour_struct(*merge_top_k(matches), len(queries)),
        }
    )


def top_k_distinct_neighbours(
    neighbour_ids: pa.Array, closeness: pa.Array, count: int
) -> pa.Array:
    """Return each row's ``count`` nearest distinct neighbours, nearest first."""
    return _to_neighbour_struct(
        *_top_k_neighbours(
            *_flatten_lists(closeness), _flatten_lists(neighbour_ids)[1], count
        ),
        len(neighbour_ids),
    )


def top_weighted_titles(
    queries: pa.Table,
    neighbours: pa.Table,
    limit: int,
    decimals: int,
    record_dtype: np.dtype,
) -> pa.Table:
    """Return the top unrated titles per ``user_name`` by sum(score * similarity), descending.

    The sum is over the neighbours in ``others``, whose names are also returned. Sums that are
    equal to ``decimals`` places are ordered by ascending title id.
    """
    list_sizes, neighbour_title_ids, neighbour_scores = _unpack_lists(
        neighbours, record_dtype
    )
    title_counts = pc.value_counts(pa.array(neighbour_title_ids))
    catalogue = np.asarray(title_counts.field("values"), np.int64)
    catalogue = catalogue[np.argsort(-title_counts.field("counts").to_numpy())]
    neighbour_ratings = GroupedArrays.of_sizes(
        list_sizes, _lookup_indices(neighbour_title_ids, catalogue), neighbour_scores
    )
    query_rows, title_ids, _ = _entries(queries)
    rated_titles = GroupedArrays(
        query_rows, len(queries), _lookup_indices(title_ids, catalogue)
    )
    (query_rows, neighbour_keys), (_, similarities) = _flatten_lists(
        queries["others"]
    ), _flatten_lists(queries["similarities"])
    neighbour_keys = _lookup_indices(neighbour_keys, neighbours["other"].to_numpy())
    neighbours_by_query = GroupedArrays(
        query_rows, len(queries), neighbour_keys, similarities
    )

    top_titles, width = [], len(catalogue) + 1
    for block in _iter_blocks(np.arange(len(queries)), width):
        row_offsets = np.arange(len(block)) * width
        counts, neighbour_rows, weights = neighbours_by_query.gather(block)
        sizes, titles, scores = neighbour_ratings.gather(neighbour_rows)
        flat_indices = row_offsets.repeat(counts).repeat(sizes) + titles
        sums = np.bincount(
            flat_indices, scores * weights.repeat(sizes), len(block) * width
        )
        is_candidate = np.zeros(len(sums), bool)
        is_candidate[flat_indices] = True
        sizes, titles = rated_titles.gather(block)
        is_candidate[row_offsets.repeat(sizes) + titles] = False

        flat_indices = _prune_candidates(
            sums.reshape(-1, width), is_candidate.reshape(-1, width), limit, decimals
        )
        rows = flat_indices // width
        ids = catalogue[flat_indices % width]
        order = np.lexsort((ids, -np.rint(sums[flat_indices] * 10.0**decimals), rows))
        top_indices = _top_k_indices(rows, order, limit)
        top_titles.append((block[rows[top_indices]], ids[top_indices]))

    rows, ids = map(np.concatenate, zip(*top_titles, strict=True))
    names = _to_list_array(
        query_rows,
        len(queries),
        neighbours["user_name"].combine_chunks().take(neighbour_keys),
    )
    columns = [queries["user_name"], names, _to_list_array(rows, len(queries), ids)]
    return pa.table(columns, ["user_name", "neighbours", "titles"])


class _PaddedLists:
    """Lists padded to power-of-two lengths for batched matmul. Expects the shortest lists first."""

    def __init__(self, lists: GroupedArrays, padding_index: int, number: type):
        self._number = number
        self._bands = []
        self._edges = [0]
        lengths = 2 ** np.ceil(
            np.log2(np.maximum(lists.sizes, MIN_PADDED_LENGTH))
        ).astype(int)
        for band in iter_run_slices(lengths):
            sizes, *entries = lists.gather(np.arange(band.start, band.stop))
            mask = np.arange(lengths[band.start]) < sizes[:, None]
            titles = np.full(mask.shape, padding_index)
            scores = np.zeros(mask.shape, number)
            titles[mask], scores[mask] = entries
            self._bands.append(
                (band.start, titles, scores[:, None], np.ones_like(scores[:1]))
            )
            self._edges.append(band.stop)

    def sums(
        self, rows: np.ndarray, scores: np.ndarray, is_rated: np.ndarray
    ) -> list[np.ndarray]:
        """Compute sum(r * m) and sum(r^2) + sum(m^2) between the lists at ``rows`` and candidates.

        ``rows`` must be sorted ascending. ``scores`` and ``is_rated`` have one column per
        candidate, with 0 for unrated titles.
        """
        dots, candidate_squares, query_squares = np.empty(
            (3, len(rows), 1, scores.shape[1]), self._number
        )
        band_ranges = pairwise(rows.searchsorted(self._edges).tolist())
        for (band_start, titles, query_scores, ones), (start, stop) in zip(
            self._bands, band_ranges, strict=True
        ):
            batch_size = max(1, RATINGS_PER_STEP // titles.shape[1])
            for batch_start in range(start, stop, batch_size):
                batch = slice(batch_start, min(batch_start + batch_size, stop))
                band_rows = rows[batch] - band_start
                rated_titles = titles.take(band_rows, 0)
                m = query_scores.take(band_rows, 0)
                r = scores.take(rated_titles, 0).astype(self._number)
                np.matmul(m, r, out=dots[batch])
                np.matmul(ones, np.square(r, out=r), out=candidate_squares[batch])
                r[:] = is_rated.take(rated_titles, 0)
                np.matmul(m * m, r, out=query_squares[batch])
        return [dots[:, 0], (candidate_squares + query_squares)[:, 0]]


def _iter_candidate_similarities(
    queries: pa.Table, candidates: pa.Table, record_dtype: np.dtype
) -> Iterator[tuple]:
    """Yield ``(query rows, candidate rows, closeness)`` blocks for each title the queries rated.

    Pairs already compared for an earlier title get a closeness of 0.
    """
    if not len(queries) or not len(candidates):
        return
    query_rows, title_ids, query_scores = _entries(queries)
    catalogue, titles = np.unique(title_ids, return_inverse=True)
    queries_by_title = GroupedArrays(
        titles, len(catalogue), query_rows.astype(np.int32)
    )
    list_sizes, candidate_title_ids, candidate_scores = _unpack_lists(
        candidates, record_dtype
    )
    candidate_ratings = GroupedArrays.of_sizes(
        list_sizes, _lookup_indices(candidate_title_ids, catalogue), candidate_scores
    )
    candidate_rows, blocking_title_ids = _flatten_lists(candidates["nominated_for"])
    blocking_keys = _lookup_indices(blocking_title_ids, catalogue)
    keys_by_candidate = GroupedArrays(candidate_rows, len(candidates), blocking_keys)
    candidates_by_title = GroupedArrays(
        blocking_keys, len(catalogue) + 1, candidate_rows
    )

    # One row per query title, then one for all other titles and an all-zero padding row.
    height = len(catalogue) + 2
    query_ratings = GroupedArrays(query_rows, len(queries), titles, query_scores)
    storage_dtype, compute_dtype, seen_sentinel = _select_exact_dtypes(
        query_scores, candidate_scores, query_ratings.sizes.max()
    )
    padded_queries = _PaddedLists(query_ratings, height - 1, compute_dtype)
    buffer_size = height * candidates_by_title.sizes[:-1].max()
    scores = np.zeros(buffer_size, storage_dtype)
    is_rated = np.zeros(buffer_size, np.int8)
    for title, ([rows], [cols]) in enumerate(
        zip(queries_by_title, candidates_by_title, strict=False)
    ):
        if not (width := np.intp(len(cols))):
            continue
        sizes, rated_titles, ratings = candidate_ratings.gather(cols)
        flat_indices = rated_titles * width + np.arange(width).repeat(sizes)
        scores[flat_indices], is_rated[flat_indices] = ratings.astype(storage_dtype), 1
        sizes, keys = keys_by_candidate.gather(cols)
        scores[(keys * width + np.arange(width).repeat(sizes))[keys < title]] = (
            seen_sentinel
        )

        matrices = [
            buffer[: height * width].reshape(height, width)
            for buffer in (scores, is_rated)
        ]
        for block in _iter_blocks(rows, width):
            dots, squares = padded_queries.sums(block, *matrices)
            dots *= (dots > 0) & (squares < seen_sentinel**2)
            yield block, cols, np.square(dots, dtype=float) / squares
        scores[flat_indices] = is_rated[flat_indices] = 0


def _select_exact_dtypes(
    query_scores: np.ndarray, candidate_scores: np.ndarray, max_length: int
) -> tuple[type, type, float]:
    """Return compact lossless storage and compute dtypes, and a sentinel that dominates any sum."""
    max_abs_score = max(
        np.abs(query_scores).max(),
        float(candidate_scores.max()),
        -float(candidate_scores.min()),
    )
    if (
        np.issubdtype(candidate_scores.dtype, np.integer)
        and 2 * max_abs_score**2 * max_length <= 2**24
    ):
        return np.int16, np.float32, 2.0**14
    return np.float64, np.float64, 2.0**200


def _prune_candidates(
    sums: np.ndarray, is_candidate: np.ndarray, limit: int, decimals: int
) -> np.ndarray:
    """Return the flat indices of candidates that could rank in their row's top ``limit``.

    The threshold is taken from the row's first columns, with a tolerance for rounding.
    """
    sample_cols = slice(limit + PRUNING_SAMPLE_TITLES)
    sorted_sample = np.sort(
        np.where(is_candidate[:, sample_cols], sums[:, sample_cols], -np.inf)
    )
    thresholds = sorted_sample[:, -limit:][:, :1]
    return np.flatnonzero(
        is_candidate & (sums >= thresholds - (np.abs(thresholds) + 2) * 10.0**-decimals)
    )


def _top_k_neighbours(
    rows: np.ndarray, closeness: np.ndarray, neighbour_ids: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate neighbours and keep the ``count`` nearest per row."""
    pairs = pa.table({"row": rows, "closeness": closeness, "other": neighbour_ids})
    sort_keys = [
        ("row", "ascending"),
        ("closeness", "descending"),
        ("other", "descending"),
    ]
    order = pc.sort_indices(pairs, sort_keys).to_numpy().view(np.intp)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(rows[order]) != 0) | (np.diff(neighbour_ids[order]) != 0)
    top_indices = _top_k_indices(rows, order[is_first], count)
    return rows[top_indices], closeness[top_indices], neighbour_ids[top_indices]


def _top_k_indices(rows: np.ndarray, order: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` indices per row. ``order`` must sort by row first."""
    sizes = np.bincount(rows[order])
    return order[np.arange(len(order)) - (sizes.cumsum() - sizes).repeat(sizes) < count]


def _flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_parent_indices(column).to_numpy(), pc.list_flatten(column).to_numpy()


def _entries(lists: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    title_ids, scores = pc.list_flatten(lists["entries"]).flatten()
    parent_indices = pc.list_parent_indices(lists["entries"]).to_numpy()
    return parent_indices, title_ids.to_numpy(), scores.to_numpy().astype(float)


def _smallest_int_dtype(low: float | None, high: float | None) -> type:
    if not isinstance(low, int):
        return np.float64
    dtypes = np.int8, np.int16, np.uint16, np.int32, np.int64
    return next(
        dtype
        for dtype in dtypes
        if np.iinfo(dtype).min <= low and high <= np.iinfo(dtype).max
    )


def _unpack_lists(
    lists: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    records = np.frombuffer(b"".join(lists["packed"].to_numpy()), record_dtype)
    sizes = (
        pc.binary_length(lists["packed"]).to_numpy().astype(np.intp)
        // record_dtype.itemsize
    )
    return sizes, records["anime_id"].copy(), records["score"].copy()


def _lookup_indices(ids: np.ndarray, known_ids: np.ndarray) -> np.ndarray:
    """Return the index of each id in ``known_ids``. Unknown ids map to ``len(known_ids)``."""
    indices = np.empty(len(ids), np.min_scalar_type(len(known_ids)))
    known_ids = pa.array(known_ids)
    block_size = CELLS_PER_BLOCK + 4 * len(known_ids)
    for start in range(0, len(ids), block_size):
        matches = pc.index_in(
            pa.array(ids[start : start + block_size], known_ids.type), known_ids
        )
        indices[start : start + block_size] = matches.fill_null(
            len(known_ids)
        ).to_numpy()
    return indices


def _iter_blocks(rows: np.ndarray, cells_per_row: int) -> Iterator[np.ndarray]:
    block_size = max(1, CELLS_PER_BLOCK // cells_per_row)
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )


def _to_neighbour_struct(
    rows: np.ndarray, closeness: np.ndarray, neighbour_ids: np.ndarray, row_count: int
) -> pa.StructArray:
    columns = [
        _to_list_array(rows, row_count, values) for values in (neighbour_ids, closeness)
    ]
    return pa.StructArray.from_arrays(columns, ["others", "closeness"])


def _to_list_array(
    rows: np.ndarray, row_count: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    offsets = np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
