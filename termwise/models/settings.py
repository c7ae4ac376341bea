"""Training configuration: tree hyperparameters, ensemble members and compute budgets."""

from dataclasses import dataclass, replace

from termwise.operators.splits import SEED


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted regression trees with squared error loss.

    Attributes:
        n_trees: Number of boosting rounds, or the maximum when early stopping is enabled.
        learning_rate: Shrinkage factor applied to each tree's contribution.
        max_depth: Maximum number of splits from root to leaf.
        row_share: Fraction of rows sampled for each tree.
        input_share: Fraction of features sampled for each split.
        min_leaf: Minimum number of rows per leaf.
        patience: Stop this many rounds after the best validation error; None uses all rounds.
        weighted: Weight each row's error by its registered credits.
        unordered_categories: Allow splits on any subset of categories, not just a range.
        seed: Random seed for all sampling.
    """

    n_trees: int = 2_000
    learning_rate: float = 0.02
    max_depth: int = 6
    row_share: float = 0.8
    input_share: float = 0.8
    min_leaf: int = 1
    patience: int | None = None
    weighted: bool = False
    unordered_categories: bool = False
    seed: int = SEED


@dataclass(frozen=True)
class SearchSpace:
    """Inclusive ranges to sample hyperparameters from during tuning.

    Learning rates come from the budget, since they depend on the number of trees.
    """

    max_depth: tuple[int, int] = (3, 10)
    min_leaf: tuple[int, int] = (1, 10)
    row_share: tuple[float, float] = (0.6, 1.0)
    input_share: tuple[float, float] = (0.6, 1.0)


@dataclass(frozen=True)
class Member:
    """A named model with its ensemble weight and hyperparameter search space."""

    name: str
    settings: TreeSettings
    weight: float = 1.0
    space: SearchSpace = SearchSpace()

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} cannot name a member's column and folder")


EARLY_STOPPING_PATIENCE = 50

MEMBER_A = Member("a", TreeSettings(), weight=0.4)
MEMBER_B = Member(
    "b", TreeSettings(min_leaf=20, patience=EARLY_STOPPING_PATIENCE), weight=0.3
)
MEMBER_C = Member(
    "c",
    TreeSettings(row_share=1.0, input_share=1.0, patience=EARLY_STOPPING_PATIENCE),
    weight=0.3,
    space=SearchSpace(min_leaf=(1, 20)),
)
ENSEMBLE = (MEMBER_A, MEMBER_B, MEMBER_C)
WEIGHTED = Member(
    "weighted", TreeSettings(patience=100, weighted=True, unordered_categories=True)
)


@dataclass(frozen=True)
class Budget:
    """Compute limits for a training run. Limits set to None keep each member's own settings.

    Attributes:
        n_trees: Number of boosting rounds for every fit.
        learning_rate: Learning rate suited to that number of rounds.
        patience: Patience for members that use early stopping.
        n_trials: Maximum number of trials per hyperparameter search.
        search_seconds: Time limit after which a search starts no new trials.
        search_rates: Range of learning rates to search.
    """

    n_trees: int | None = None
    learning_rate: float | None = None
    patience: int | None = None
    n_trials: int = 50
    search_seconds: float = 3_600
    search_rates: tuple[float, float] = (0.005, 0.05)

    def apply(self, settings: TreeSettings) -> TreeSettings:
        """Return a copy of the settings with this budget's overrides applied."""
        return replace(
            settings,
            n_trees=self.n_trees or settings.n_trees,
            learning_rate=self.learning_rate or settings.learning_rate,
            patience=settings.patience and (self.patience or settings.patience),
        )


FULL = Budget()
# For quick experiments. Each level of each tree requires a pass over the training data, and a few
# rounds at a high learning rate already achieve most of the improvement.
QUICK = Budget(
    n_trees=10, learning_rate=0.25, patience=3, n_trials=3, search_rates=(0.1, 0.4)
)
