"""Hashed text features and linear models on them, in numpy."""

from __future__ import annotations

import numpy as np

#: Letters lower-cased; digits, punctuation and white space each as one sign.
LETTERS = bytes(
    b if b >= 128 or chr(b).isalpha() else 32 if chr(b).isspace() else 48 if chr(b).isdigit() else 46
    for b in range(256)
).lower()


def trigrams(text: str | None, signs: bytes, size: int = 4096) -> np.ndarray:
    """How often each hashed three-byte sequence occurs, scaled to length 1; ``signs`` maps the bytes first."""
    data = np.frombuffer((" " + (text or "") + " ").encode("utf-8", "replace").translate(signs), np.uint8)
    codes = data.astype(np.uint32)
    codes = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA6B + codes[2:] * 0xC2B2AE35) >> np.uint32(8)
    counts = np.sqrt(np.bincount(codes % np.uint32(size), minlength=size)).astype(np.float32)
    return counts / max(1e-9, float(np.sqrt(counts @ counts)))


def word_starts(text: str | None, signs: bytes, lengths: tuple[int, ...], size: int) -> np.ndarray:
    """The distinct hashed beginnings of a text's words, of each of the given lengths in bytes.

    A word shorter than a length counts whole, so the longest length stands for most whole words.
    """
    data = (" " + (text or "") + " " * (max(lengths) + 1)).encode("utf-8", "replace").translate(signs)
    data = np.frombuffer(data, np.uint8)
    at = np.flatnonzero((data[:-1] == 32) & (data[1:] != 32)) + 1
    inside, code, found = np.ones(len(at), bool), np.zeros(len(at), np.uint64), []
    for i in range(max(lengths)):
        byte = data[at + i]
        inside &= byte != 32
        code = np.where(inside, (code + byte + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), code)
        if i + 1 in lengths:
            found.append(((code ^ np.uint64(i << 40)) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(40))
    return np.unique(np.concatenate(found) % np.uint64(size)).astype(np.int64)


def fit_linear(x: np.ndarray, y: np.ndarray, hinge: bool = False, l2: float = 1e-4, steps: int = 250) -> np.ndarray:
    """Weights of a linear classifier of 0/1 classes ``y``, the last one for a constant.

    ``hinge`` asks for a support vector machine (squared hinge loss), else logistic regression. Both classes
    weigh the same, and the descent is accelerated (Nesterov).
    """
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float32)
    sign = (2 * y - 1).astype(np.float32)
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum())).astype(np.float32)
    rate = np.float32(1 / ((2 if hinge else 0.25) * float(np.einsum("ij,ij->i", x, x).max(initial=1)) + l2))
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        margin = sign * (x @ ahead)
        pull = 2 * np.maximum(0, 1 - margin) if hinge else 1 / (1 + np.exp(np.clip(margin, -50, 50)))
        new = ahead + rate * (x.T @ (weight * sign * pull) - np.float32(l2) * ahead)
        ahead = new + np.float32(step / (step + 3)) * (new - w)
        w = new
    return w
