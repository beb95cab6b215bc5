"""NumPy helpers for hashing and for ragged arrays, stored as one flat array plus the length of each run (segment)."""

import numpy as np

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's running hash with the hash of its next element."""
    return mix64(hashes * GOLDEN_RATIO_64 + next_hashes)


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Combine each window of consecutive hashes into a single hash."""
    result = np.zeros(len(starts), np.uint64)
    for offset in range(widths.max(initial=0)):
        result = np.where(
            offset < widths,
            combine_hashes(result, hashes.take(starts + offset, mode="clip")),
            result,
        )
    return result


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start index of each run."""
    return np.cumsum(lengths) - lengths


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_run(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(lengths.sum()) - np.repeat(run_starts(lengths), lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    if len(values):
        sums[lengths > 0] = np.add.reduceat(values, run_starts(lengths)[lengths > 0])
    return sums


def embed(
    embeddings: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Look up and sum the embeddings for each run of indices."""
    return run_sums(embeddings.take(indices, axis=0), lengths)


def embedding_gradient(
    grad_output: np.ndarray, indices: np.ndarray, lengths: np.ndarray, n_rows: int
) -> np.ndarray:
    """Backpropagate the output gradient of :func:`embed` to the embedding table."""
    return np.stack(
        [
            np.bincount(indices, np.repeat(dim_grad, lengths), n_rows)
            for dim_grad in grad_output.T
        ],
        axis=1,
    )


def run_element_indices(lengths: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return the element indices of the selected runs, concatenated in the given order."""
    return np.repeat(run_starts(lengths)[runs], lengths[runs]) + positions_in_run(
        lengths[runs]
    )


def split_runs(lengths: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into the fewest near-equal chunks up to ``max_length``. Return chunk lengths and chunks per run."""
    n_chunks = -(-lengths // max_length)
    base_size, remainder = np.divmod(
        np.repeat(lengths, n_chunks), np.repeat(n_chunks, n_chunks)
    )
    return base_size + (positions_in_run(n_chunks) < remainder), n_chunks


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax along ``axis``."""
    probs = np.exp(logits - logits.max(axis, keepdims=True))
    probs /= probs.sum(axis, keepdims=True)
    return probs


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def packed_step_indices(lengths: np.ndarray, reverse: bool = False) -> list[np.ndarray]:
    """Return, for each time step, the index of the current element in every active run, as in a packed sequence.

    Runs are sorted by descending length, so each step's active runs are a prefix of the previous step's.
    """
    order = np.argsort(-lengths, kind="stable")
    start_indices = (run_starts(lengths) + (lengths - 1 if reverse else 0))[order]
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [
        start_indices[:count] + (-step if reverse else step)
        for step, count in enumerate(n_active)
    ]
