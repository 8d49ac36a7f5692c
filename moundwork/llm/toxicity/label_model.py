"""A generative label model over labeling function votes, based on Ratner et al., "Data Programming" (2016).

Labeling functions (voters) that share keywords are correlated, and treating them as independent would compound their
errors. Each voter is therefore conditioned on the latent label and on one other voter, its parent in the Chow-Liu
tree (Chow and Liu, 1968).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from moundwork.llm.arrays import sigmoid

_EM_ITERATIONS = 30
_SMOOTHING = 0.25
# Vote count at which the initial probability of toxicity is 0.5, before the first EM iteration.
_INITIAL_VOTE_THRESHOLD = 2.5


@dataclass(frozen=True)
class LabelModel:
    """`joint[label, i, j, a, b]` is the probability, given the label, that voter i votes a and voter j votes b."""

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @property
    def vote_rates(self) -> np.ndarray:
        """Each voter's positive vote rate on clean texts and on toxic texts."""
        return np.einsum("lii->li", self.joint[..., 1, :].sum(axis=-1))

    @property
    def accuracies(self) -> np.ndarray:
        """Each voter's precision: the probability that a text it flags is toxic."""
        false_positives, true_positives = self.vote_rates * np.array(
            [[1 - self.prior], [self.prior]]
        )
        return true_positives / (false_positives + true_positives)

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote bitmask."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        voter_ids = np.arange(len(self.parents))
        cond_probs = self.joint[:, voter_ids, self.parents]
        cond_probs = cond_probs / cond_probs.sum(axis=2, keepdims=True)
        cond_probs[:, 0] = self.joint[:, 0, 0].sum(axis=2, keepdims=True)
        clean_loglik, toxic_loglik = np.log(cond_probs)[
            :, voter_ids, votes, votes[:, self.parents]
        ].sum(axis=2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + toxic_loglik - clean_loglik
        )


def fit_label_model(
    vote_masks: np.ndarray, counts: np.ndarray, labels: np.ndarray, voters: int
) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote bitmasks and their counts.

    Labels are optional, with NaN marking unlabelled rows. Labelled rows are upweighted so their total weight is at
    least that of the unlabelled rows, which keeps the latent class from drifting to another feature of a large corpus.
    """
    votes = _unpack_votes(vote_masks, voters)
    is_latent = np.isnan(labels)
    counts = np.where(
        is_latent,
        counts,
        counts * max(1, counts[is_latent].sum() / max(counts[~is_latent].sum(), 1)),
    )
    one_hot_votes = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * voters)
        .astype(np.float64)
    )
    posterior = sigmoid(2 * (votes.sum(axis=1) - _INITIAL_VOTE_THRESHOLD))
    for _ in range(_EM_ITERATIONS):
        n_toxic = counts * np.where(is_latent, posterior, labels)
        n_joint = np.stack(
            [
                (one_hot_votes.T * weights) @ one_hot_votes
                for weights in (counts - n_toxic, n_toxic)
            ]
        )
        n_joint = n_joint.reshape(2, voters, 2, voters, 2).swapaxes(2, 3) + _SMOOTHING
        joint = n_joint / n_joint.sum(axis=(3, 4), keepdims=True)
        prior = (n_toxic.sum() + 0.1) / (counts.sum() + 1)
        model = LabelModel(prior, joint, _build_chow_liu_tree(joint, prior))
        posterior = model.posterior(vote_masks)
    return model


def _unpack_votes(vote_masks: np.ndarray, voters: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(voters) & 1


def _build_chow_liu_tree(joint: np.ndarray, prior: float) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree of conditional mutual information, rooted at voter 0."""
    marginal_product = joint.sum(axis=3, keepdims=True) * joint.sum(
        axis=4, keepdims=True
    )
    mutual_info = np.tensordot(
        [1 - prior, prior],
        (joint * np.log(joint / marginal_product)).sum(axis=(3, 4)),
        1,
    )
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
