"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Tokens are sorted by ascending frequency (the number of sets that contain them) and split into frequency classes. A rare
token is a signature by itself. Frequent tokens are only indexed in combinations of two or three, which are far more
selective, and the prefix is extended to compensate. See Wang et al., "Local Similarity Search for Unstructured Text"
(2016).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import Any

import numpy as np


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix-filter signature scheme for a Jaccard similarity threshold.

    ``class_limits`` holds the maximum frequencies at which tokens are indexed individually, in pairs, and so on.
    """

    threshold: Fraction
    class_limits: tuple[int, ...] = (16, 512)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def is_enough(self, overlap: Any, size: Any, other_size: Any) -> Any:
        """Check whether this overlap and these set sizes meet the threshold. Accepts integers, arrays or columns."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def signatures(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> dict[int, int]:
        """Return the signatures of a set of ``size`` tokens, given the ``tokens`` that also occur in another set.

        Each signature maps to the maximum possible overlap with a set that shares no earlier signature.
        """
        order = np.lexsort((tokens, frequencies))
        arities = 1 + np.searchsorted(self.class_limits, frequencies[order])
        ranked_tokens = list(zip(tokens[order].tolist(), arities.tolist()))
        # Two similar sets are matched in the size tier of the larger set.
        tiers = range(
            size.bit_length() - 1, math.floor(size / self.threshold).bit_length()
        )
        min_overlap = math.ceil(size * self.threshold)
        entries = (
            entry
            for tier in tiers
            for entry in self._prefix(ranked_tokens, min_overlap, tier)
        )
        # If two combinations collide on a signature, keep the larger overlap bound.
        return dict(sorted(entries, key=lambda entry: entry[1]))

    def _prefix(
        self, ranked_tokens: list[tuple[int, int]], min_overlap: int, tier: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(signature, max_overlap)`` pairs until a set sharing none of them cannot reach ``min_overlap``."""
        n_groups = self._groups_per_class(tier)
        groups: dict[tuple[int, int], list[int]] = defaultdict(list)
        max_overlap = len(ranked_tokens)
        for token, arity in ranked_tokens:
            if max_overlap < min_overlap:
                return
            if arity == 1 or n_groups == 0:
                yield token, max_overlap
                max_overlap -= 1
                continue
            group_tokens = groups[arity, token % n_groups]
            for other_tokens in combinations(group_tokens, arity - 1):
                yield (tier + token + sum(other_tokens)) % 2**63, max_overlap
            group_tokens.append(token)
            max_overlap -= len(group_tokens) >= arity

    def _groups_per_class(self, tier: int) -> int:
        """Return the number of token groups per frequency class for a size tier.

        Tokens are only combined within a group, which keeps the signature count proportional to the set size. Each
        group extends the prefix by ``arity - 1`` tokens, and the smallest set in the tier must be large enough for
        that. If the tier supports far too few groups, return 0 so that all tokens are indexed individually.
        """
        prefix_extension = max(1, sum(range(len(self.class_limits) + 1)))
        max_groups = (math.ceil(2**tier * self.threshold**2) - 1) // prefix_extension
        target_groups = math.floor(2**tier * (1 - self.threshold) / 2)
        return min(target_groups, max_groups) if 4 * max_groups >= target_groups else 0
