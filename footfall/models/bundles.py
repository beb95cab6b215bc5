"""Feature bundling: dictionary-encode the correlated binned features of a block of rows as a single column.

For example, an area's flights and security rate are the same for all its access points in a slot. Rows are first
aggregated by bin combination, and those partial aggregates are then rolled up by feature. The encoding is lossless,
and unrelated features stay in separate bundles.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Dictionary encoding saves nothing below this many rows per bin combination.
_MIN_ROWS_PER_CODE = 4


class Bundle(NamedTuple):
    """Dictionary-encoded features: one code below ``n_codes`` per row, and a code-to-bin lookup per feature."""

    codes: np.ndarray
    n_codes: int
    bins: dict[int, np.ndarray]


def bundle_features(columns: Sequence[np.ndarray]) -> list[Bundle]:
    """Greedily assign each feature, highest cardinality first, to the bundle it adds fewest codes to, or a new one."""
    n_rows, bundles = len(columns[0]), []
    for feature, column in sorted(
        enumerate(columns), key=lambda entry: -np.count_nonzero(np.bincount(entry[1]))
    ):
        candidates = [_add_feature(bundle, feature, column) for bundle in bundles]
        if eligible := [
            i
            for i, bundle in enumerate(candidates)
            if bundle.n_codes * _MIN_ROWS_PER_CODE <= n_rows
        ]:
            best_idx = min(
                eligible, key=lambda i: candidates[i].n_codes - bundles[i].n_codes
            )
            bundles[best_idx] = candidates[best_idx]
        else:
            bundles.append(
                _add_feature(Bundle(np.zeros(n_rows, np.uint8), 1, {}), feature, column)
            )
    return bundles


def _add_feature(bundle: Bundle, feature: int, column: np.ndarray) -> Bundle:
    pairs = pa.array(
        column.astype(np.int64) * bundle.n_codes + bundle.codes
    ).dictionary_encode()
    new_bins, old_codes = np.divmod(pairs.dictionary.to_numpy(), bundle.n_codes)
    bins = {other: lookup.take(old_codes) for other, lookup in bundle.bins.items()} | {
        feature: new_bins.astype(column.dtype)
    }
    return Bundle(
        pairs.indices.to_numpy().astype(np.min_scalar_type(len(new_bins))),
        len(new_bins),
        bins,
    )


class BinnedColumns(dict[int, np.ndarray]):
    """Maps each feature to its per-row bins, lazily decoded from the bundles and cached."""

    def __init__(self, bundles: Sequence[Bundle]) -> None:
        self._bundles = [
            bundle._replace(codes=bundle.codes.astype(np.intp)) for bundle in bundles
        ]

    def __missing__(self, feature: int) -> np.ndarray:
        bundle = next(bundle for bundle in self._bundles if feature in bundle.bins)
        return self.setdefault(feature, bundle.bins[feature].take(bundle.codes))

    def add_to(
        self,
        histogram: np.ndarray,
        offsets: np.ndarray,
        rows: np.ndarray,
        counts: np.ndarray | None,
        totals: np.ndarray,
    ) -> None:
        """Accumulate the rows' counts (default 1) and totals into the histogram, with features at ``offsets``."""
        for bundle in self._bundles:
            codes = bundle.codes.take(rows)
            counts_by_code = np.bincount(codes, counts)
            observed_codes = np.flatnonzero(counts_by_code > 0)
            observed_counts = counts_by_code.take(observed_codes).astype(float)
            observed_totals = np.bincount(codes, totals).take(observed_codes)
            for feature, lookup in bundle.bins.items():
                bins = lookup.take(observed_codes).astype(np.intp)
                start = offsets[feature]
                end = offsets[feature + 1]
                histogram[0, start:end] += np.bincount(
                    bins, observed_counts, end - start
                )
                histogram[1, start:end] += np.bincount(
                    bins, observed_totals, end - start
                )
