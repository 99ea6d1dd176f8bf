"""Linear text classifiers over hashed character n-grams.

A text is read as code points in lower case.  Every run of n of them is hashed
to one of ``2 ** bits`` slots, for each n asked for.  Everything here works on
one text at a time with arrays, inside Spark tasks or, for fitting on a
bounded sample, on the driver.
"""

from __future__ import annotations

import numpy as np

_MIX = np.uint32(0x9E3779B1)


def ngram_slots(text: str, lengths: tuple[int, ...], bits: int) -> np.ndarray:
    """The slot of every n-gram of a text, repeats included, one length after the other."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    shift = np.uint32(32 - bits)
    found = []
    hashed = np.zeros(len(codes), np.uint32)
    for n in range(1, max(lengths) + 1):
        if len(codes) < n:
            break
        hashed = (hashed[: len(codes) - n + 1] + codes[n - 1 :]) * _MIX
        hashed ^= hashed >> np.uint32(15)
        if n in lengths:
            found.append((hashed * _MIX) >> shift)
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_ftrl(examples, n_slots: int, n_classes: int, passes: int, rate: float, l1: float, l2: float):
    """Weights (slot, class) and biases of a multinomial logistic regression.

    ``examples`` are (slots, values, class) with distinct slots.  Every
    example moves the weights by the follow-the-regularised-leader rule with
    elastic-net penalties: ``l1`` leaves most weights at exactly zero, ``l2``
    shrinks the rest.  The order is the given one, so fitting is repeatable.
    """
    pull = np.zeros((n_slots + 1, n_classes))
    seen = np.zeros((n_slots + 1, n_classes))

    def weights(at):
        z = pull[at]
        penalty = np.full(len(z), l1)
        penalty[-1] = 0.0  # the bias, which always comes last
        shrunk = np.sign(z) * np.maximum(np.abs(z) - penalty[:, None], 0)
        return -shrunk / ((1.0 + np.sqrt(seen[at])) / rate + l2)

    for _ in range(passes):
        for slots, values, label in examples:
            at = np.append(slots, n_slots)
            x = np.append(values, 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[label] -= 1.0
            gradient = x[:, None] * error
            before = seen[at]
            after = before + gradient**2
            pull[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / rate * w
            seen[at] = after
    fitted = weights(np.arange(n_slots + 1))
    return fitted[:-1].astype(np.float32), fitted[-1]
