"""Feature window specification: ordered history weeks, target week and top-k sizes."""

from __future__ import annotations

from dataclasses import dataclass

from freshcast.schema import DEFAULT_REL_DEPOTS, DEFAULT_REL_PRODUCTS, feature_columns


@dataclass(frozen=True)
class FeatureSpec:
    """History weeks in slot order (gaps allowed), the target week(s) and top-k sizes.

    Every slot uses co-occurrence weights and popularity summed over the whole history, so a
    target week must come after every history week; otherwise the label would leak into the
    features.
    """

    history: tuple[int, ...]
    targets: tuple[int, ...]
    rel_products: int = DEFAULT_REL_PRODUCTS
    rel_depots: int = DEFAULT_REL_DEPOTS

    def __post_init__(self):
        history = tuple(int(w) for w in self.history)
        targets = tuple(int(w) for w in self.targets)
        object.__setattr__(self, "history", history)
        object.__setattr__(self, "targets", targets)
        if not history:
            raise ValueError("history weeks must not be empty")
        if len(set(history)) != len(history):
            raise ValueError(f"history weeks repeat: {history}")
        if not targets:
            raise ValueError("at least one target week is needed")
        for target in targets:
            if target <= max(history):
                raise ValueError(f"target week {target} is not after every history week {history}")
        if self.rel_products < 1 or self.rel_depots < 1:
            raise ValueError("top-k sizes must be positive")

    @property
    def n_slots(self) -> int:
        return len(self.history)

    @property
    def columns(self) -> list[str]:
        return feature_columns(self.n_slots, self.rel_products, self.rel_depots)


def forecast_specs(last_week: int, slots: int = 5) -> tuple[FeatureSpec, FeatureSpec, FeatureSpec]:
    """Training specs of the next-week and two-weeks models, and the scoring spec, when ``last_week`` is the last one with sales.

    Both models learn from the history that ends two weeks earlier; the scoring rows are for the two weeks that follow.
    """
    learned = tuple(range(last_week - 1 - slots, last_week - 1))
    return (FeatureSpec(learned, (last_week - 1,)), FeatureSpec(learned, (last_week,)),
            FeatureSpec(tuple(range(last_week - slots + 1, last_week + 1)), (last_week + 1, last_week + 2)))


LAST_WEEK = 9
NEXT_WEEK, TWO_WEEKS, SCORING = forecast_specs(LAST_WEEK)
