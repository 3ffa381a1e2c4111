"""Unsupervised label model of how rules vote on good and bad documents.

Votes are assumed to be conditionally independent given a document's latent class (Dawid and Skene,
1979), so fitting only needs the document count for each vote pattern.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, lit

REJECT, ABSTAIN, ACCEPT = range(3)

# Prior probability of each vote, given a bad or a good document.
PRIOR_IF_BAD = (0.30, 0.30, 0.40)
PRIOR_IF_GOOD = (0.02, 0.28, 0.70)
PRIOR_PROB_GOOD = 0.8
# Each prior's pseudo-count is this fraction of the corpus plus this many documents. This stops the
# model from splitting the good documents into two classes when a corpus has no bad ones.
PRIOR_SHARE, PRIOR_DOCS = 0.05, 20

MAX_ITERATIONS = 200
TOLERANCE = 1e-7

VoteProbabilities = Sequence[Sequence[float]]


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's class-conditional vote probabilities."""

    share_good: float
    if_good: VoteProbabilities
    if_bad: VoteProbabilities

    @classmethod
    def fit(cls, counts: Mapping[tuple[int, ...], int], n_rules: int) -> "LabelModel":
        """Fit the model by expectation-maximisation on document counts per vote pattern."""
        n_docs = sum(counts.values())
        prior_weight = PRIOR_SHARE * n_docs + PRIOR_DOCS
        model = cls(
            PRIOR_PROB_GOOD, [PRIOR_IF_GOOD] * n_rules, [PRIOR_IF_BAD] * n_rules
        )
        good = dict.fromkeys(sorted(counts), math.inf)
        for _ in range(MAX_ITERATIONS):
            prev_good, good = good, {
                votes: counts[votes] * model.chance(votes) for votes in good
            }
            bad = {votes: counts[votes] - good[votes] for votes in good}
            model = cls(
                (sum(good.values()) + prior_weight * PRIOR_PROB_GOOD)
                / (n_docs + prior_weight),
                _estimate_vote_probabilities(
                    good, n_rules, PRIOR_IF_GOOD, prior_weight
                ),
                _estimate_vote_probabilities(bad, n_rules, PRIOR_IF_BAD, prior_weight),
            )
            if (
                sum(abs(good[votes] - prev_good[votes]) for votes in good)
                <= TOLERANCE * n_docs
            ):
                break
        return model

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        class_probs = (self.share_good, 1 - self.share_good)
        result = []
        for good, bad in zip(self.if_good, self.if_bad, strict=True):
            p_correct = math.sumprod(class_probs, (good[ACCEPT], bad[REJECT]))
            p_incorrect = math.sumprod(class_probs, (good[REJECT], bad[ACCEPT]))
            result.append(p_correct / (p_correct + p_incorrect))
        return result

    def chance(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these ``votes`` is good."""
        p_good = self.share_good
        p_bad = 1 - self.share_good
        for rule, vote in enumerate(votes):
            p_good = p_good * self.if_good[rule][vote]
            p_bad = p_bad * self.if_bad[rule][vote]
        return p_good / (p_good + p_bad)

    def chance_column(self, votes: Column) -> Column:
        """Return the posterior probability of the good class for a column of vote arrays."""
        odds_bad = lit((1 - self.share_good) / self.share_good)
        for rule, vote_probs in enumerate(zip(self.if_bad, self.if_good, strict=True)):
            ratios = array(
                *(lit(bad / good) for bad, good in zip(*vote_probs, strict=True))
            )
            odds_bad *= ratios[votes[rule]]
        return 1 / (1 + odds_bad)


def _estimate_vote_probabilities(
    counts: Mapping[tuple[int, ...], float],
    n_rules: int,
    prior: Sequence[float],
    weight: float,
) -> VoteProbabilities:
    totals = [[weight * prob for prob in prior] for _ in range(n_rules)]
    for votes, n_docs in counts.items():
        for rule, vote in enumerate(votes):
            totals[rule][vote] += n_docs
    return [
        [total / sum(rule_totals) for total in rule_totals] for rule_totals in totals
    ]
