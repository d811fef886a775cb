"""Exchange clustering: find the classes that maximise the likelihood of a class bigram model.

See Martin, Liermann and Ney, "Algorithms for bigram and trigram word clustering" (1998).
"""

import numpy as np


def fit_exchange_clustering(
    bigram_counts: np.ndarray, classes: int, sweeps: int
) -> np.ndarray:
    """Assign each item a class, given how often item i precedes item j.

    Class 0 is reserved for item 0. Other items are initialised round-robin in frequency order. Each
    sweep reassigns every observed item to the class with the largest likelihood gain, stopping
    early if no assignment changes.
    """
    item_counts = bigram_counts.sum(axis=0)
    order = 1 + np.argsort(-item_counts[1:], kind="stable")
    labels = np.zeros(len(bigram_counts), np.int64)
    labels[order] = 1 + np.arange(len(order)) % (classes - 1)
    class_bigrams = count_class_bigrams(bigram_counts, labels, classes)
    class_counts = class_bigrams.sum(axis=0)

    for _ in range(sweeps):
        previous_labels = labels.copy()
        for item in order[item_counts[order] > 0]:
            label = labels[item]
            self_count = bigram_counts[item, item]
            outgoing = np.bincount(labels, bigram_counts[item], classes)
            incoming = np.bincount(labels, bigram_counts[:, item], classes)
            outgoing[label] -= self_count
            incoming[label] -= self_count
            _update_bigram_counts(
                class_bigrams, label, -outgoing, -incoming, -self_count
            )
            class_counts[label] -= item_counts[item]

            gains = _compute_bigram_gains(class_bigrams, outgoing, incoming, self_count)
            gains -= 2 * (
                _xlogx(class_counts + item_counts[item]) - _xlogx(class_counts)
            )
            best_label = 1 + gains[1:].argmax()
            labels[item] = label = (
                best_label if gains[best_label] > gains[label] + 1e-6 else label
            )
            _update_bigram_counts(class_bigrams, label, outgoing, incoming, self_count)
            class_counts[label] += item_counts[item]
        if np.array_equal(previous_labels, labels):
            break
    return labels


def count_class_bigrams(
    bigram_counts: np.ndarray, labels: np.ndarray, classes: int
) -> np.ndarray:
    """Count how often class i precedes class j."""
    one_hot = np.eye(classes)[labels]
    return one_hot.T @ bigram_counts @ one_hot


def _update_bigram_counts(
    class_bigrams: np.ndarray,
    label: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_count,
) -> None:
    class_bigrams[label] += outgoing
    class_bigrams[:, label] += incoming
    class_bigrams[label, label] += self_count


def _compute_bigram_gains(
    class_bigrams: np.ndarray, outgoing: np.ndarray, incoming: np.ndarray, self_count
) -> np.ndarray:
    """Return the gain in sum(n log n) over all class bigrams from adding an item to each class."""
    baseline = _xlogx(class_bigrams)
    deltas = (
        _xlogx(class_bigrams + outgoing)
        - baseline
        + (_xlogx(class_bigrams + incoming[:, None]) - baseline).T
    )
    diagonal_gains = (
        _xlogx(class_bigrams.diagonal() + outgoing + incoming + self_count)
        - baseline.diagonal()
    )
    return deltas.sum(axis=1) - deltas.diagonal() + diagonal_gains


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
