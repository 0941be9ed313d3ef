"""Split criteria and stopping conditions for decision trees."""

from __future__ import annotations

from dataclasses import dataclass

ROOT = "T"


@dataclass(frozen=True)
class SplitStrategy:
    """Settings for scoring splits and choosing their thresholds.

    The split with the lowest size-weighted ``impurity`` is chosen even if its gain is zero; ties go to the
    earlier feature, then the lower threshold. Values at or below the threshold go left, and missing
    values go right. Thresholds are observed values or the ``midpoints`` between them. Majority-class ties
    go to the class with the lowest row id if ``first_seen_wins`` is set, otherwise to the lowest class.
    At prediction time, a row still goes left when it is at most ``slack`` above the threshold.
    """

    impurity: str
    midpoints: bool
    first_seen_wins: bool
    slack: float


ENTROPY_TREE = SplitStrategy(
    "entropy", midpoints=False, first_seen_wins=True, slack=0.0
)

# Unseen values often fall exactly on a midpoint; the tolerance stops rounding errors from scaling changing the branch.
GINI_TREE = SplitStrategy("gini", midpoints=True, first_seen_wins=False, slack=1e-9)


@dataclass(frozen=True)
class TreeLimits:
    """Stopping conditions for tree growth.

    A node becomes a leaf at ``max_depth`` (the root is at 0), with fewer than ``min_split`` rows, or when no
    split leaves ``min_leaf`` rows on both sides. In depth-first order, any node visited after
    ``leaf_budget`` leaves are complete also becomes a leaf, so a tree may exceed its budget by a few leaves.
    """

    max_depth: int | None = None
    min_leaf: int = 1
    min_split: int = 2
    leaf_budget: int | None = None

    def __post_init__(self):
        if self.min_leaf < 1:
            raise ValueError(
                f"the minimum leaf size must be at least 1, not {self.min_leaf}"
            )
        if self.min_split < 2:
            raise ValueError(
                f"the minimum size for a split must be at least 2, not {self.min_split}"
            )
        if self.max_depth is not None and self.max_depth < 0:
            raise ValueError(
                f"the maximum depth must not be negative, as {self.max_depth} is"
            )
        if self.leaf_budget is not None and self.leaf_budget < 1:
            raise ValueError(
                f"the leaf budget must be at least 1, not {self.leaf_budget}"
            )


@dataclass(frozen=True)
class GrowthConfig:
    """Settings for a training run, which grows one tree (a *variant*) per model and entry of ``min_leaves``."""

    style: SplitStrategy
    classes: tuple[int, ...]
    width: int
    min_leaves: tuple[int, ...]
    min_split: int
    max_depth: int | None

    @property
    def all_variants(self) -> int:
        """The bitmask of all variants. Every root node is shared by all of them."""
        return 2 ** len(self.min_leaves) - 1

    def may_split_at(self, depth: int) -> bool:
        """Return whether ``max_depth`` allows splitting a node at this depth."""
        return self.max_depth is None or depth < self.max_depth
