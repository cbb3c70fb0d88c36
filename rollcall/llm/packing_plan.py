"""Plan which piece lengths to pack together, and how often, using only the length histogram.

This follows Krell et al., "Efficient sequence packing without cross-contamination" (2021). All combinations of up to
three pieces that exactly fill a window are enumerated, and non-negative least squares (NNLS) fits their repeat counts to
the histogram. The counts are rounded, and the remaining pieces are packed greedily. The problem size depends on the
window, not the corpus.
"""

from collections import Counter, defaultdict

import numpy as np

# Maps each packing pattern (the piece lengths in one sequence) to the number of sequences that use it.
Plan = Counter[tuple[int, ...]]

# Ridge regularization keeps the normal equations solvable when combinations are linearly dependent.
_RIDGE = 1e-6
# Stop when no gradient exceeds this fraction of the mean count, or a step reduces the error by less than this fraction.
_TOLERANCE = 1e-2


def plan_sequences(histogram: np.ndarray) -> Plan:
    """Pack exactly `histogram[n]` pieces of each length n, from 1 up to the window size, `len(histogram) - 1`."""
    combinations = exact_fit_combinations(len(histogram) - 1)
    repeats = fit_repeats(combinations, histogram)
    plan = Plan()
    remaining = np.array(histogram, np.int64)
    for index in sorted(
        np.flatnonzero(repeats >= 0.5), key=lambda index: -repeats[index]
    ):
        lengths = tuple(int(length) for length in combinations[index] if length)
        count = min(
            int(repeats[index] + 0.5),
            *(int(remaining[length]) // lengths.count(length) for length in lengths),
        )
        plan[lengths] += count
        np.subtract.at(remaining, list(lengths), count)
    return plan + pack_greedily(remaining)


def exact_fit_combinations(window: int) -> np.ndarray:
    """Return all length triples that sum to `window`, each in descending order. A length of 0 means no piece."""
    shortest, middle = np.triu_indices(window // 3 + 1, m=window // 2 + 1)
    triples = np.stack([window - shortest - middle, middle, shortest], axis=1)
    return triples[triples[:, 0] >= middle]


def fit_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts for the combinations, minimizing squared error against the histogram.

    Uses a Lawson-Hanson style active-set method, whose solution is sparse and therefore robust to rounding. Each step
    adds many candidate combinations at once, reducing the number of least-squares solves from thousands to dozens.
    """
    target = np.array([0, *histogram[1:]], float)
    active = np.empty(0, int)
    repeats = np.empty(0)
    residual = target
    while len(
        entering := _select_candidates(
            combinations, residual, _TOLERANCE * max(target.mean(), 1)
        )
    ):
        active = np.r_[active, entering]
        repeats = np.r_[repeats, np.zeros(len(entering))]
        active, repeats = _active_set_step(combinations, target, active, repeats)
        previous_error = residual @ residual
        residual = target - np.bincount(
            combinations[active].ravel(), np.repeat(repeats, 3), len(target)
        )
        residual[0] = 0
        if residual @ residual > previous_error * (1 - _TOLERANCE):
            break
    return np.bincount(active, repeats, len(combinations))


def _select_candidates(
    combinations: np.ndarray, residual: np.ndarray, min_gradient: float
) -> np.ndarray:
    """Select combinations that would reduce the error, steepest gradient first, such that no two share a length."""
    gradient = residual[combinations].sum(axis=1)
    candidates = np.flatnonzero(gradient > min_gradient)
    candidates = candidates[np.argsort(-gradient[candidates], kind="stable")]
    selected = []
    used_lengths = set()
    for index, lengths in zip(
        candidates.tolist(), combinations[candidates].tolist(), strict=True
    ):
        if used_lengths.isdisjoint(lengths):
            selected.append(index)
            used_lengths.update(filter(None, lengths))
    return np.array(selected, int)


def _active_set_step(
    combinations: np.ndarray,
    target: np.ndarray,
    active: np.ndarray,
    repeats: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Step towards the active set's least-squares solution, dropping combinations whose repeat count reaches 0."""
    lengths = combinations[active]
    packing_matrix = np.zeros((len(target), len(active)))
    np.add.at(packing_matrix, (lengths, np.arange(len(active))[:, None]), lengths > 0)
    inverse = np.linalg.inv(
        packing_matrix[lengths].sum(axis=1) + _RIDGE * np.eye(len(active))
    )
    solution = inverse @ target[lengths].sum(axis=1)
    # Fixing a repeat count at 0 is a rank-one update of the inverse, so only its factor is stored.
    factors = np.empty((len(active), len(active)))
    n_fixed = 0
    is_free = np.ones(len(active), bool)
    while len(infeasible := np.flatnonzero(is_free & (solution < 0))):
        step_sizes = repeats[infeasible] / (repeats[infeasible] - solution[infeasible])
        leaving = infeasible[np.lexsort([solution[infeasible], step_sizes])[0]]
        repeats = np.maximum(repeats + step_sizes.min() * (solution - repeats), 0)
        column = inverse[leaving] - factors[:n_fixed, leaving] @ factors[:n_fixed]
        solution = solution - column * (solution[leaving] / column[leaving])
        factors[n_fixed] = column / np.sqrt(column[leaving])
        n_fixed += 1
        is_free[leaving] = False
    return active[is_free], solution[is_free]


def pack_greedily(histogram: np.ndarray) -> Plan:
    """Pack by best-fit decreasing, with no limit on pieces per sequence. Identical sequences are filled in bulk."""
    window = len(histogram) - 1
    bins_by_capacity: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in range(window, 0, -1):
        n_pieces = int(histogram[length])
        while n_pieces:
            capacity = next(
                (
                    capacity
                    for capacity in range(length, window)
                    if bins_by_capacity.get(capacity)
                ),
                window,
            )
            lengths, n_open = (
                bins_by_capacity[capacity].pop()
                if capacity < window
                else ((), n_pieces)
            )
            n_per_sequence = min(capacity // length, n_pieces)
            n_filled = min(n_open, n_pieces // n_per_sequence)
            bins_by_capacity[capacity - n_per_sequence * length].append(
                (lengths + (length,) * n_per_sequence, n_filled)
            )
            if lengths and n_filled < n_open:
                bins_by_capacity[capacity].append((lengths, n_open - n_filled))
            n_pieces -= n_per_sequence * n_filled
    plan = Plan()
    for sequences in bins_by_capacity.values():
        for lengths, count in sequences:
            plan[lengths] += count
    return plan
