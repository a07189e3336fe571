"""The best dot products between two blocks of vectors that one task holds."""

from typing import NamedTuple

import numpy as np

SCORES_PER_CHUNK = 1 << 18
FIRST_BAND = 2048
# Covers the rounding differences between a BLAS product and the term-by-term sum.
RELATIVE_SLACK = 1e-12


class Scores(NamedTuple):
    """Parallel arrays: the query's row in its block, the candidate's id, and their score."""

    rows: np.ndarray
    ids: np.ndarray
    values: np.ndarray


def joined(parts: list[Scores]) -> Scores:
    """The scores of all ``parts``, one after the other."""
    nothing = Scores(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    return Scores(*map(np.concatenate, zip(nothing, *parts)))


def keep_best(
    scores: Scores, lengths: np.ndarray, decimals: int | None = None
) -> Scores:
    """Each row's best ``lengths[row]`` scores: by row, best first, ties to the smaller id."""
    compared = scores.values if decimals is None else scores.values.round(decimals)
    order = np.lexsort((scores.ids, -compared, scores.rows))
    rows = scores.rows[order]
    kept = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < lengths[rows]]
    return Scores(*(array[kept] for array in scores))


def top_scores(
    queries: np.ndarray,
    lengths: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
    barred: tuple[np.ndarray, np.ndarray],
    decimals: int | None = None,
) -> Scores:
    """The exact best candidates of every query, leaving out the ``barred`` (row, column) cells.

    ``candidate_ids`` must ascend. Candidates are visited in bands of falling norm. No score can
    exceed the product of the two norms, so a query drops out as soon as its full list is beyond
    the reach of the next band (as in LEMP; Teflioudi, Gemulla and Mykytiuk, 2015).
    """
    query_norms, norms = (
        np.linalg.norm(vectors, axis=1) for vectors in (queries, candidates)
    )
    slack = RELATIVE_SLACK * query_norms * norms.max(initial=0)
    if decimals is not None:
        slack += 10.0**-decimals

    best = joined([])
    unvisited, size = np.argsort(-norms), FIRST_BAND
    while len(unvisited):
        reach = query_norms * norms[unvisited[0]] + slack
        rows = np.flatnonzero(reach >= _last_of_full_lists(best, lengths))
        if not len(rows):
            break
        band = np.sort(unvisited[:size])
        unvisited = unvisited[size:]
        inside = np.isin(barred[0], rows) & np.isin(barred[1], band)
        cells = rows.searchsorted(barred[0][inside]), band.searchsorted(
            barred[1][inside]
        )
        found = _search_band(
            queries[rows], lengths[rows], slack[rows], candidates[band], cells, decimals
        )
        found = Scores(rows[found.rows], candidate_ids[band[found.ids]], found.values)
        best = (
            keep_best(joined([best, found]), lengths, decimals)
            if len(best.rows)
            else found
        )
        size *= 2
    return best


def _last_of_full_lists(best: Scores, lengths: np.ndarray) -> np.ndarray:
    """Per row, the score of the last entry if its list is full, and minus infinity if not."""
    counts = np.bincount(best.rows, minlength=len(lengths))
    is_full = (counts >= lengths) & (counts > 0)
    last = np.full(len(lengths), -np.inf)
    last[is_full] = best.values[counts.cumsum()[is_full] - 1]
    return last


def _search_band(
    queries: np.ndarray,
    lengths: np.ndarray,
    slack: np.ndarray,
    candidates: np.ndarray,
    barred: tuple[np.ndarray, np.ndarray],
    decimals: int | None,
) -> Scores:
    """Each query's best candidates, with their columns as ids.

    A matrix product, a cache-sized chunk at a time, narrows each query to a few contenders. Only
    those are summed again term by term and sorted, so a score does not depend on the BLAS build or
    on which other vectors share the block.
    """
    by_row = np.argsort(barred[0], kind="stable")
    barred_rows = barred[0][by_row]
    barred_columns = barred[1][by_row]
    transposed = np.ascontiguousarray(candidates.T)
    parts = []
    step = max(8, SCORES_PER_CHUNK // len(candidates))
    for start in range(0, len(queries), step):
        chunk = slice(start, start + step)
        rough = queries[chunk] @ transposed
        # An all-zero query ties on everything; letting the smallest ids lead spares a full sort.
        is_zero = ~queries[chunk].any(axis=1)
        if is_zero.any():
            rough[is_zero] = -np.arange(len(candidates))
        cells = slice(*np.searchsorted(barred_rows, [start, start + step]))
        rough[barred_rows[cells] - start, barred_columns[cells]] = -np.inf

        bar = np.maximum(
            _entry_bar(rough, lengths[chunk]) - slack[chunk], np.finfo(float).min
        )
        rows, columns = np.divmod(
            np.flatnonzero(rough >= bar[:, None]), len(candidates)
        )
        rows += start
        exact = np.zeros(len(rows))
        for terms in (queries[rows] * candidates[columns]).T:
            exact += terms
        parts.append(keep_best(Scores(rows, columns, exact), lengths, decimals))
    return joined(parts)


def _entry_bar(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per row, a value that its best ``lengths[row]`` scores all reach.

    The n-th largest of the maxima of disjoint column groups cannot exceed the n-th largest score,
    and takes one vectorised pass to find.
    """
    n_rows, n_columns = scores.shape
    n_groups = min(n_columns, max(64, 4 * int(lengths.max())))
    depth = n_columns // n_groups
    maxima = scores[:, : depth * n_groups].reshape(n_rows, depth, n_groups).max(axis=1)
    maxima.sort(axis=1)
    return maxima[np.arange(n_rows), n_groups - lengths.clip(1, n_groups)]
