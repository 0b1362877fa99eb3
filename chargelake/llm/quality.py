"""Quality filtering by weak supervision: a label model combines the votes of labeling rules.

No rule acts as a hard filter. Each votes good or bad or abstains, and expectation-maximisation
estimates each rule's confusion matrix from their agreement over the whole corpus (Dawid and
Skene, 1979). A text is accepted if its posterior probability of being good meets a threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelake.llm.signals import compute_text_signals
from chargelake.sources.scratch import materialize

BAD, ABSTAIN, GOOD = range(3)

# The model is fitted on counts of distinct vote patterns, of which there are at most 3 ** 12.
MAX_RULES = 12

# Priors for each rule's votes on bad and good texts, and for the two classes. Their weight is a
# fraction of the corpus size, so that a corpus of any size with no bad texts is not split into two
# spurious classes.
_PRIOR_VOTE_PROBS = np.array([[0.4, 0.45, 0.15], [0.02, 0.38, 0.6]])
_PRIOR_CLASS_PROBS = np.array([0.2, 0.8])
_PRIOR_WEIGHT_FRACTION = 0.02
_PRIOR_PSEUDO_COUNT = 10
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function defined by SQL predicates on text signals. ``bad`` takes precedence."""

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote, or ``ABSTAIN`` if neither predicate matches."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


LABELING_RULES = (
    LabelingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabelingRule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    LabelingRule(
        "short_words",
        "n_short_words < 0.05 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    LabelingRule(
        "capitals",
        "n_capital_words > 0.3 * n_words",
        "n_capital_words < 0.05 * n_words",
    ),
    LabelingRule("exclamations", "n_exclamations > 0.2 * n_words"),
    LabelingRule(
        "sentences",
        "n_sentence_ends < 0.005 * n_words",
        "n_sentence_ends > 0.02 * n_words",
    ),
    LabelingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    LabelingRule("digits", "n_digits > 0.25 * word_chars"),
    LabelingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_words", "n_repeat_words > 0.4 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """Bad and good class priors (``shares``) and likelihoods (``chances[rule, quality, vote]``)."""

    shares: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model by expectation-maximisation on distinct vote patterns and their counts."""
        one_hot_votes = np.eye(3)[patterns]
        prior_weight = _PRIOR_PSEUDO_COUNT + _PRIOR_WEIGHT_FRACTION * counts.sum()
        model = cls(
            _PRIOR_CLASS_PROBS, np.tile(_PRIOR_VOTE_PROBS, (patterns.shape[1], 1, 1))
        )
        vote_priors = _build_vote_priors(one_hot_votes)
        for _ in range(_MAX_ITERATIONS):
            log_odds = model.prior_log_odds + np.einsum(
                "prv,rv->p", one_hot_votes, model.evidence
            )
            p_good = 1 / (1 + np.exp(-log_odds))
            expected_counts = np.column_stack((1 - p_good, p_good)) * counts[:, None]
            vote_counts = (
                np.einsum("pq,prv->rqv", expected_counts, one_hot_votes)
                + prior_weight * vote_priors
            )
            class_counts = (
                expected_counts.sum(axis=0) + prior_weight * _PRIOR_CLASS_PROBS
            )
            previous = model
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(2, keepdims=True),
            )
            if np.abs(model.chances - previous.chances).max() < 1e-9:
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a text is good."""
        return float(np.log(self.shares[1] / self.shares[0]))

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio of good to bad for each rule and vote."""
        return np.log(self.chances[:, 1] / self.chances[:, 0])

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint = self.chances * self.shares[:, None]
        p_correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        return p_correct / (p_correct + joint[:, 0, GOOD] + joint[:, 1, BAD])

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        terms = (
            F.lit(log_ratios)[votes[rule_index]]
            for rule_index, log_ratios in enumerate(self.evidence.tolist())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.prior_log_odds))))


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_probability: float = 0.5,
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model on all ``(doc_id, text)`` rows and return the scored rows and the model.

    The output has the ``compute_text_signals`` columns plus ``votes``, ``p_good`` and ``accepted``.
    Texts are not truncated. Null texts and texts without words are always rejected and are excluded
    from fitting. Ids are passed through unchanged, and rows are not deduplicated.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    signals = materialize(compute_text_signals(docs), "signals")
    with_votes = signals.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    pattern_counts = (
        with_votes.where("n_words > 0")
        .groupBy("votes")
        .count()
        .orderBy("votes")
        .toArrow()
    )
    patterns = (
        pattern_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(rules))
    )
    model = LabelModel.fit(patterns, pattern_counts["count"].to_numpy())

    p_good = F.when(F.col("n_words") > 0, model.posterior(F.col("votes"))).otherwise(
        0.0
    )
    accepted = (F.col("n_words") > 0) & (F.col("p_good") >= min_probability)
    return (
        with_votes.withColumn("p_good", p_good).withColumn("accepted", accepted),
        model,
    )


def _build_vote_priors(one_hot_votes: np.ndarray) -> np.ndarray:
    """Build per-rule vote priors. If a rule never votes good, that mass moves to ``ABSTAIN``."""
    priors = np.tile(_PRIOR_VOTE_PROBS, (one_hot_votes.shape[1], 1, 1))
    never_votes_good = ~one_hot_votes[:, :, GOOD].any(axis=0)
    priors[never_votes_good, :, ABSTAIN] += priors[never_votes_good, :, GOOD] - 1e-6
    priors[never_votes_good, :, GOOD] = 1e-6
    return priors
