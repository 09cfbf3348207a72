"""Find the pairs within one tile of a large block that can affect how offers are clustered.

Two kinds of pairs are pruned without changing the result: those already connected by
high-confidence links, and those whose match probability has an upper bound below the threshold.
The features mirror those in ``matching``, computed as pairwise offer-by-offer matrices.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Batch sizes that limit how many candidates, pairs and distinct words are in memory at once.
STEP_PARTNERS = 128
STEP_PAIRS = 32_768
STEP_WORDS = 1_024

# Allowance for floating-point rounding error when comparing probabilities.
TOLERANCE = 1e-9

Arrays = Mapping[str, np.ndarray]


class TileSearch:
    """Match search over rows with profile fields and ``offer``, ``outline`` and ``need`` columns.

    ``outline`` holds an offer's summary statistics and ``need`` is its minimum match probability.
    A pair that reaches the ``certain_threshold`` always counts as a high-confidence link.
    """

    def __init__(
        self,
        tile: pa.Table,
        weights: Mapping[str, float],
        intercept: float,
        certain_threshold: float,
    ) -> None:
        # Sort the most complete offers first so that ties can be broken by lowest row index.
        sort_keys = tile.select(["offer"]).flatten().flatten()
        order = pc.sort_indices(
            sort_keys, [(name, "descending") for name in sort_keys.column_names]
        )
        [self.rows] = tile.take(order).combine_chunks().to_batches()
        self.weights = weights
        self.intercept = intercept
        self.certain = certain_threshold
        list_columns = ("title", "specs", "description", "codes", "models")
        self.sets = {name: _SetColumn(self.rows[name]) for name in list_columns}
        self.brand = (
            self.rows["brand"].dictionary_encode().indices.fill_null(-1).to_numpy()
        )
        self.price = self.rows["log_price"].fill_null(0).to_numpy()

        outline = pa.RecordBatch.from_struct_array(self.rows["outline"])
        stats = np.array([column.to_numpy() for column in outline.columns])
        keys = np.ravel_multi_index(stats, stats.max(axis=1) + 1)
        _, unique_rows, self.kind = np.unique(
            keys, return_index=True, return_inverse=True
        )
        self.outlines = dict(zip(outline.column_names, stats[:, unique_rows]))

        self.best = self.rows["need"].to_numpy() - TOLERANCE
        self.partner = np.full(len(tile), -1)
        ids = self.rows["offer"].field("id").to_numpy()
        _, first_rows, id_indices = np.unique(
            ids, return_index=True, return_inverse=True
        )
        self.group = first_rows[id_indices]
        self.links: list[tuple[np.ndarray, ...]] = []

    def between(self, first_part: int, second_part: int) -> pa.Table:
        """Return ``(left, right, match_prob)`` pairs between the offers of two ``part`` values.

        The result contains each offer's best match, if it meets the offer's ``need`` threshold,
        and a spanning forest of the high-confidence links.
        """
        part = self.rows["part"].to_numpy()
        by_kind = np.argsort(self.kind, kind="stable")
        for sides in {(first_part, second_part), (second_part, first_part)}:
            queries, candidates = (by_kind[part[by_kind] == side] for side in sides)
            for start in range(0, len(candidates), STEP_PARTNERS):
                batch = np.sort(candidates[start : start + STEP_PARTNERS])
                threshold = np.minimum(self.best[queries], self.certain) - TOLERANCE
                self._meet(
                    queries[self._reach(batch)[self.kind[queries]] >= threshold], batch
                )
        matched = np.flatnonzero((self.partner >= 0) & (self.best < self.certain))
        edges = [(matched, self.partner[matched], self.best[matched]), *self.links]
        left, right, prob = map(np.concatenate, zip(*edges))
        offer = self.rows["offer"]
        return pa.table(
            {"left": offer.take(left), "right": offer.take(right), "match_prob": prob}
        )

    def _meet(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Compare all pairs in batches, skipping those in the component with most candidates."""
        while len(queries) and len(candidates):
            batch, queries = np.split(queries, [STEP_PAIRS // len(candidates)])
            self._compare(batch, candidates)
            components, sizes = np.unique(self.group[candidates], return_counts=True)
            largest = components[sizes.argmax()]
            in_largest = self.group[queries] == largest
            self._meet(
                queries[in_largest], candidates[self.group[candidates] != largest]
            )
            queries = queries[~in_largest]

    def _compare(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        probs = self._probabilities(queries, candidates)
        probs[np.equal.outer(self.group[queries], self.group[candidates])] = -1
        top = probs.max(axis=1)
        match = candidates[probs.argmax(axis=1)]
        current = self.best[queries]
        better = (top > current) | ((top == current) & (match < self.partner[queries]))
        self.best[queries[better]], self.partner[queries[better]] = (
            top[better],
            match[better],
        )
        rows, columns = np.nonzero(probs >= self.certain)
        self._connect(queries[rows], candidates[columns], probs[rows, columns])

    def _connect(self, left: np.ndarray, right: np.ndarray, prob: np.ndarray) -> None:
        """Merge each component into its lowest-numbered neighbour until no link spans two."""
        self.best[right] = prob
        while len(left):
            low, high = np.sort([self.group[left], self.group[right]], axis=0)
            order = np.lexsort([low, high])
            selected = order[np.diff(high[order], prepend=-1) > 0]
            self.links.append((left[selected], right[selected], prob[selected]))
            self.group[high[selected]] = low[selected]
            while ((grandparents := self.group[self.group]) != self.group).any():
                self.group = grandparents
            is_unmerged = self.group[left] != self.group[right]
            left = left[is_unmerged]
            right = right[is_unmerged]
            prob = prob[is_unmerged]

    def _probabilities(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        features = _compute_features(
            *self._outlines(self.kind[queries], self.kind[candidates]),
            code=self.sets["codes"].shared(queries, candidates) > 0,
            model=self.sets["models"].shared(queries, candidates) > 0,
            words=self.sets["title"].shared(queries, candidates),
            brand=np.equal.outer(self.brand[queries], self.brand[candidates]),
            price=np.exp(
                -5 * abs(np.subtract.outer(self.price[queries], self.price[candidates]))
            ),
            specs=self.sets["specs"].jaccard(queries, candidates),
            description=self.sets["description"].jaccard(queries, candidates),
        )
        return self._logistic(features)

    def _reach(self, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on each distinct outline's match probability with the candidates.

        Each feature lies between its values at minimum and maximum similarity, so the bound holds
        regardless of the signs of the weights.
        """
        left, right = self._outlines(slice(None), np.unique(self.kind[candidates]))
        max_overlap = {
            name: np.minimum(left[f"{name}_ahead"], right[f"{name}_ahead"])
            for name in ("code", "model", "words")
        }
        max_sim = max_overlap | dict.fromkeys(
            ["brand", "price", "specs", "description"], 1
        )
        at_min = _compute_features(
            left, right, **dict.fromkeys(max_sim, np.zeros_like(max_overlap["words"]))
        )
        at_max = _compute_features(left, right, **max_sim)
        bound_fns = {
            name: np.minimum for name, weight in self.weights.items() if weight < 0
        }
        best_case = {
            name: bound_fns.get(name, np.maximum)(at_min[name], at_max[name])
            for name in at_max
        }
        return self._logistic(best_case).max(axis=1)

    def _logistic(self, features: Arrays) -> np.ndarray:
        log_odds = np.full(features["both_titled"].shape, self.intercept, float)
        for name, weight in self.weights.items():
            log_odds += features[name] * weight
        return 1 / (1 + np.exp(-log_odds))

    def _outlines(
        self, rows: np.ndarray | slice, columns: np.ndarray
    ) -> tuple[Arrays, Arrays]:
        return (
            {name: values[rows, None] for name, values in self.outlines.items()},
            {name: values[columns] for name, values in self.outlines.items()},
        )


class _SetColumn:
    """A list column with distinct elements in each row; null is treated as an empty list."""

    def __init__(self, lists: pa.ListArray) -> None:
        self.sizes = lists.value_lengths().fill_null(0).to_numpy()
        self.words = lists.flatten().dictionary_encode().indices.to_numpy()
        self.ends = np.cumsum(self.sizes)

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise intersection sizes of the ``left`` and ``right`` rows."""
        sides = [self._listed(rows) for rows in (left, right)]
        common = np.intersect1d(sides[0][1], sides[1][1])
        counts = np.zeros((len(left), len(right)))
        for start in range(0, len(common), STEP_WORDS):
            batch = common[start : start + STEP_WORDS]
            indicators = [
                np.zeros((len(rows), len(batch)), np.float32) for rows in (left, right)
            ]
            for matrix, (row_indices, words) in zip(indicators, sides):
                col_indices = np.searchsorted(batch[:-1], words)
                in_batch = batch[col_indices] == words
                matrix[row_indices[in_batch], col_indices[in_batch]] = 1
            counts += indicators[0] @ indicators[1].T
        return counts

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _jaccard(
            self.shared(left, right), self.sizes[left, None], self.sizes[right]
        )

    def _listed(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode the given rows into parallel arrays of indices into ``rows`` and word ids."""
        sizes = self.sizes[rows]
        row_indices = np.repeat(np.arange(len(rows)), sizes)
        offsets = self.ends[rows] - np.cumsum(sizes)
        return (
            row_indices,
            self.words[offsets[row_indices] + np.arange(len(row_indices))],
        )


def _compute_features(left: Arrays, right: Arrays, **similarity: np.ndarray) -> Arrays:
    """Compute the matcher's features from both sides' outlines and their pairwise similarities."""

    def both_have(field: str) -> np.ndarray:
        return (left[field] > 0) & (right[field] > 0)

    overlap = similarity["words"]
    min_words = np.minimum(left["n_words"], right["n_words"])
    has_brand, has_price, has_specs, has_description = map(
        both_have, ["has_brand", "has_price", "has_specs", "has_description"]
    )
    return {
        "same_code": similarity["code"],
        "same_model": similarity["model"],
        "other_model": both_have("has_model") & np.logical_not(similarity["model"]),
        "both_titled": min_words > 0,
        "title_jaccard": _jaccard(overlap, left["n_words"], right["n_words"]),
        "title_containment": overlap / np.maximum(min_words, 1),
        "title_mismatches": np.log1p(min_words - overlap),
        "same_brand": has_brand * similarity["brand"],
        "other_brand": has_brand & np.logical_not(similarity["brand"]),
        "both_priced": has_price,
        "price_closeness": has_price * similarity["price"],
        "both_specified": has_specs,
        "spec_jaccard": has_specs * similarity["specs"],
        "both_described": has_description,
        "description_jaccard": has_description * similarity["description"],
    }


def _jaccard(
    overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    return overlap / np.maximum(left_size + right_size - overlap, 1)
