"""Labels from rules that vote and may be wrong.

Each rule votes good (1), bad (0) or abstains (-1).  Expectation-maximisation
finds how often each rule is right on good and on bad items, and how many
items are good, from nothing but how the votes agree.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

ROUNDS = 100
# Most good items are voted good by every rule, which fixes which side is good.  A rule may miss most bad
# items, as long as it votes bad on them at least twice as often as on good ones.
LEAST_RIGHT, MOST_RIGHT = 0.6, 0.995


@dataclass(frozen=True)
class VoteModel:
    """``right`` holds, for each rule, how often it is right on bad and on good items."""

    good: float
    right: list[tuple[float, float]]

    def evidence(self, rule: int) -> tuple[float, float]:
        """What a bad and a good vote of the rule add to the log odds of good."""
        on_bad, on_good = self.right[rule]
        return math.log((1 - on_good) / on_bad), math.log(on_good / (1 - on_bad))

    def prior(self) -> float:
        return math.log(self.good / (1 - self.good))

    def probability(self, votes: tuple[int, ...]) -> float:
        """Posterior probability that an item with these votes is good."""
        odds = self.prior() + sum(self.evidence(rule)[vote] for rule, vote in enumerate(votes) if vote >= 0)
        return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def fit_votes(counts: dict[tuple[int, ...], int], rules: int) -> VoteModel:
    """Fit the model to how often each combination of votes occurs.

    There are at most ``3 ** rules`` combinations, however many items.
    The search starts from, and without items returns, rules that are nearly
    always right on good items and catch a third of the bad ones: bad items
    come in kinds, and most rules know one kind.
    """
    model = VoteModel(0.9, [(0.35, 0.98)] * rules)
    total = sum(counts.values())
    if not total:
        return model
    for _ in range(ROUNDS):
        sums = [[1.0, 0.35, 1.0, 0.98] for _ in range(rules)]  # votes and right votes on bad, then on good items
        good = 1.0
        for votes, count in counts.items():
            chance = model.probability(votes)
            good += count * chance
            for held, vote in zip(sums, votes, strict=True):
                if vote >= 0:
                    held[0] += count * (1 - chance)
                    held[1] += count * (1 - chance) * (1 - vote)
                    held[2] += count * chance
                    held[3] += count * chance * vote
        right = []
        for bad_votes, bad_right, good_votes, good_right in sums:
            on_good = min(MOST_RIGHT, max(LEAST_RIGHT, good_right / good_votes))
            right.append((min(MOST_RIGHT, max(2 * (1 - on_good), bad_right / bad_votes)), on_good))
        new = VoteModel(min(0.99, max(0.01, good / (total + 2))), right)
        if abs(new.good - model.good) < 1e-9:
            return new
        model = new
    return model
