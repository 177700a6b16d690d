"""Quality rules combined by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule votes good, votes bad or abstains. Expectation-maximisation estimates each rule's accuracy
on good and bad documents from the rules' agreement, without labels. Documents are then classified
by their posterior probability of being good, so a single unreliable rule can't reject one.

Executors run only built-in expressions. Only the count of each vote pattern is collected to the
driver, and there are at most ``3 ** len(rules)`` patterns.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from epiledger.llm.text_measures import compute_text_measures
from epiledger.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_RULES = 12

# Prior on each rule's accuracy, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10


@dataclass(frozen=True)
class Rule:
    """A threshold rule on ``share``, a SQL expression over the ``compute_text_measures`` counts.

    It votes good at or beyond the ``good`` threshold and bad at or beyond the ``bad`` threshold.
    It abstains when the value is null or between the two.
    """

    name: str
    share: str
    good: float
    bad: float

    def vote(self) -> Column:
        sign = 1 if self.good > self.bad else -1
        value = expr(self.share) * sign
        vote_expr = when(value >= self.good * sign, GOOD).when(
            value <= self.bad * sign, BAD
        )
        return vote_expr.otherwise(ABSTAIN)


RULES = (
    Rule("plain_words", "try_divide(n_plain_words, n_words)", good=0.75, bad=0.6),
    Rule("non_letters", "try_divide(n_non_letters, n_words)", good=0.35, bad=0.5),
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.02, bad=0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", good=0.15, bad=0.3),
    Rule("sentence_ends", "try_divide(n_sentence_lines, n_lines)", good=0.6, bad=0.2),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.3),
    Rule("repeated_passages", "try_divide(n_repeat_words, n_words)", good=0.1, bad=0.5),
    Rule("stutter", "try_divide(n_stuttered_words, n_words)", good=0.05, bad=0.2),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    @property
    def evidence(self) -> list[dict[int, float]]:
        """The log-likelihood ratio (good versus bad) of each possible vote, per rule."""
        return [
            {
                GOOD: math.log(tpr / (1 - tnr)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - tpr) / tnr),
            }
            for tpr, tnr in zip(self.right_on_good, self.right_on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        log_odds = lit(self.prior_log_odds)
        for rule_idx, weights in enumerate(self.evidence):
            log_odds += lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
                votes[rule_idx] - BAD
            ]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    num_rules: int,
    max_iterations: int = 500,
) -> LabelModel:
    """Fit a label model by expectation-maximisation on the document count per vote pattern."""
    model = LabelModel(
        0.5, (PRIOR_ACCURACY,) * num_rules, (PRIOR_ACCURACY,) * num_rules
    )
    for _ in range(max_iterations):
        weights, good_counts, bad_counts = model.evidence, {}, {}
        for votes, count in sorted(pattern_counts.items()):
            log_odds = model.prior_log_odds + sum(
                w[vote] for w, vote in zip(weights, votes)
            )
            good_counts[votes] = count / (1 + math.exp(-log_odds))
            bad_counts[votes] = count - good_counts[votes]
        previous_model = model
        model = LabelModel(
            (sum(good_counts.values()) + 1) / (sum(pattern_counts.values()) + 2),
            tuple(
                _smoothed_accuracy(good_counts, rule_idx, GOOD)
                for rule_idx in range(num_rules)
            ),
            tuple(
                _smoothed_accuracy(bad_counts, rule_idx, BAD)
                for rule_idx in range(num_rules)
            ),
        )
        if (
            math.dist(_flatten_parameters(previous_model), _flatten_parameters(model))
            < 1e-9
        ):
            break
    return model


def _smoothed_accuracy(
    counts: Mapping[tuple[int, ...], float], rule_idx: int, label: int
) -> float:
    total_votes = sum(
        count for votes, count in counts.items() if votes[rule_idx] != ABSTAIN
    )
    correct_votes = sum(
        count for votes, count in counts.items() if votes[rule_idx] == label
    )
    return (correct_votes + PRIOR_ACCURACY * PRIOR_VOTES) / (total_votes + PRIOR_VOTES)


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return model.good_share, *model.right_on_good, *model.right_on_bad


def classify_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model on all rows and return the per-row predictions and the model.

    Each row has ``doc_id``, the ``compute_text_measures`` counts, the rules' ``votes``, ``p_good``,
    ``base_failed`` (under 20 words, or over 30% of them in repeated runs) and ``kept`` (base check
    passed and ``p_good`` at least the threshold). On a null or empty text, all rules abstain and
    the base check fails. Rows with null or duplicate IDs are classified individually. Empty input
    yields no rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    with_votes = materialize(compute_text_measures(docs)).withColumn(
        "votes", array(*(r.vote() for r in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    p_good = model.posterior(col("votes"))
    passed = ~base_failed & (p_good >= threshold)
    return (
        with_votes.withColumns(
            {"p_good": p_good, "base_failed": base_failed, "kept": passed}
        ),
        model,
    )
