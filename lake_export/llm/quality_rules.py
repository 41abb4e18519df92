"""Judge documents by rules that vote or abstain, weighed by how accurate they prove to be."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .statistics import document_counts

GOOD, BAD, ABSTAIN = 1, 0, 2


def rule_votes(counts: Column) -> dict[str, Column]:
    """Each rule's vote on a document, from its ``document_counts`` struct.

    Most rules know one kind of poor text and have no opinion on the rest, because a text
    free of one fault may well have another. No rule votes on length alone: votes that
    follow length would make the estimate tell long from short texts. Repeated lines count
    by the words they hold, so a short line that occurs twice in a long text is no fault.
    """
    words = F.greatest(counts["n_words"], F.lit(1))
    chars = F.greatest(counts["word_chars"], F.lit(1))
    length, variety = chars / words, counts["n_distinct"] / F.sqrt(words)
    fault = lambda found: F.when(found, BAD).otherwise(ABSTAIN)
    return {
        "symbols": fault(counts["n_symbols"] / words > 0.2),
        "capitals": fault(counts["n_upper"] / chars > 0.4),
        "exclamations": fault(counts["n_marks"] / words > 0.3),
        "repeated_runs": fault(counts["n_repeat_words"] / words > 0.2),
        "repeated_lines": fault(counts["n_dup_line_words"] / words > 0.3),
        "variety": fault((words >= 20) & (variety < 2.5)),
        "digits": fault(counts["n_digits"] / chars > 0.4),
        "word_length": F.when(length.between(3, 9), GOOD).when(length.between(2, 15), ABSTAIN).otherwise(BAD),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, good_share: float = 0.8,
             rounds: int = 100) -> tuple[float, np.ndarray]:
    """Fit by expectation-maximisation how accurate each rule is.

    ``patterns`` holds the distinct vote combinations (one column per rule) and ``counts``
    how many documents show each. ``good_share`` is the share of good documents before any
    vote. Each rule starts with the credit of having been right as often as it voted, so
    only contradicting votes of other rules can take away its weight; without that, rules
    that see different faults would count as noise beside rules that see the same one.

    Returns the prior log odds of a good document and, per rule and vote, the log odds that
    the vote adds. An abstention adds nothing.
    """
    votes = np.stack([patterns == v for v in (BAD, GOOD, ABSTAIN)], axis=2).astype(float)
    prior = float(np.log(good_share / (1 - good_share)))
    cast = np.einsum("p,prv->rv", counts, votes)
    credit = np.zeros((2, *cast.shape))
    credit[BAD, :, BAD], credit[GOOD, :, GOOD] = cast[:, BAD], cast[:, GOOD]
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        weights = np.stack([1 - good, good]) * counts
        right = np.einsum("cp,prv->crv", weights, votes) + credit + 0.5
        share = right / (weights.sum(axis=1)[:, None, None] + credit.sum(axis=2, keepdims=True) + 1.5)
        added = np.log(share[GOOD] / share[BAD])
        added[:, ABSTAIN] = 0.0
        before, good = good, 1 / (1 + np.exp(-(prior + np.einsum("prv,rv->p", votes, added))))
        if np.abs(good - before).max(initial=0) < 1e-9:
            break
    return prior, added


def judge(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """Add ``counts`` (struct), ``base_failed``, ``quality`` (0 to 1) and ``kept``.

    Eight rules vote on every document. The combinations of votes, at most 3^8, are
    counted over all documents, and expectation-maximisation learns from them how far to
    trust each rule. ``quality`` is the posterior probability of a good document. ``kept``
    is false below ``min_words`` words, where more than ``max_repeat_percent`` of the words
    lie in repeated five-word runs, or where ``quality`` is under 0.5.

    A null or empty text has no words and fails the base conditions. Columns with the
    names of the added ones are replaced; all rows and other columns stay as they are.
    """
    counted = docs.withColumn("counts", document_counts("text"))
    votes = rule_votes(F.col("counts"))
    table = counted.select(*[v.alias(k) for k, v in votes.items()]).groupBy(*votes).count().collect()
    rows = np.array(table, dtype=np.int64).reshape(-1, len(votes) + 1)
    prior, added = estimate(rows[:, :-1], rows[:, -1].astype(float))
    odds = sum((F.when(vote == GOOD, float(w[GOOD])).when(vote == BAD, float(w[BAD])).otherwise(0.0)
                for vote, w in zip(votes.values(), added)), F.lit(prior))
    words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    return (counted.withColumn("base_failed", (words < min_words) | (100 * repeated > max_repeat_percent * words))
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))
