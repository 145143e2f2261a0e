"""Eigenvalues and eigenvectors of a symmetric integer matrix without negative eigenvalues, to any wanted precision.

The characteristic polynomial is computed exactly: modulo many primes by reduction to Hessenberg form, then put
together by Chinese remaindering. Its roots are isolated by counting changes of sign, and each root gives its
eigenvectors by inverse iteration on the nearly singular matrix, in decimal arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import comb, isqrt

import numpy as np

Matrix = list[list[int]]


def primes_over(bound: int) -> list[int]:
    """Primes just under 2^31 whose product is larger than ``bound``."""
    small = [p for p in range(2, 46341) if all(p % q for q in range(2, isqrt(p) + 1))]
    found, candidate, product = [], 2**31 - 1, 1
    small = np.array(small)
    while product <= bound:
        if (candidate % small).all():
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def coefficient_bound(matrix: Matrix) -> int:
    """No coefficient of the characteristic polynomial is larger: they are largest when all eigenvalues are equal."""
    size, trace = len(matrix), sum(row[i] for i, row in enumerate(matrix))
    return max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))


def polynomial_modulo(matrix: Matrix, prime: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo a prime under 2^31, the constant first."""
    size = len(matrix)
    h = np.array([[value % prime for value in row] for row in matrix], np.int64)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if len(below) == 0:
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factor = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factor[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factor % prime).sum(axis=1)) % prime
    minors = np.zeros((size + 1, size + 1), np.int64)  # of the leading blocks, by size
    minors[0, 0] = 1
    for k in range(size):
        minors[k + 1, 1:] = minors[k, :-1]
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * chain % prime
            chain = chain * int(h[i, i - 1]) % prime if i else 0
        minors[k + 1] = (minors[k + 1] - (minors[:k + 1] * weights[:, None] % prime).sum(axis=0)) % prime
    return minors[size].tolist()


def combined(residues: dict[int, list[int]]) -> list[int]:
    """The polynomial whose coefficients leave these residues, with signs that alternate from +1 at the top."""
    product = 1
    for prime in residues:
        product *= prime
    parts = {p: product // p * pow(product // p, -1, p) for p in residues}
    size = len(next(iter(residues.values())))
    whole = []
    for k in range(size):
        value = sum(parts[p] * r[k] for p, r in residues.items())
        whole.append(value % product if (size - 1 - k) % 2 == 0 else -(-value % product))
    return whole


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots are larger than ``point``, repeated ones each counted.

    Descartes' rule of signs is exact for a polynomial that has only real roots.
    """
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += shifted[i - 1] * point
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def top_roots(polynomial: list[int], count: int, bits: int) -> Iterator[tuple[int, int]]:
    """The largest ``count`` positive roots as (root times 2^``bits``, how often it occurs), falling.

    Roots closer together than 2^-``bits`` count as one.
    """
    degree = len(polynomial) - 1
    scaled = [c << bits * (degree - k) for k, c in enumerate(polynomial)]
    high = 1 - scaled[degree - 1]  # more than all roots together
    open_ranges = [(0, high, roots_above(scaled, 0), 0)]
    while open_ranges and count > 0:
        low, high, over_low, over_high = open_ranges.pop()
        if over_low == over_high:
            continue
        if high - low == 1:
            yield high, over_low - over_high
            count -= over_low - over_high
        elif over_low - over_high == 1:
            yield _refined(scaled, low, high), 1
            count -= 1
        else:
            middle = (low + high) // 2
            over = roots_above(scaled, middle)
            open_ranges += [(low, middle, over_low, over), (middle, high, over, over_high)]


def _refined(polynomial: list[int], low: int, high: int) -> int:
    """The only root in (low, high], rounded up, by halving on the polynomial's sign."""
    def sign(point: int) -> int:
        value = 0
        for c in reversed(polynomial):
            value = value * point + c
        return (value > 0) - (value < 0)

    after = sign(high)
    while after and high - low > 1:
        middle = (low + high) // 2
        here = sign(middle)
        if here == 0:
            return middle
        low, high = (low, middle) if here == after else (middle, high)
    return high


def null_vectors(matrix: Matrix, root: int, bits: int, times: int, digits: int = 100) -> np.ndarray:
    """``times`` orthogonal unit eigenvectors (rows) for the eigenvalue ``root`` / 2^``bits``."""
    size = len(matrix)
    with localcontext(prec=digits):
        lower = np.array([[Decimal(v) for v in row] for row in matrix], object)
        lower[np.diag_indices(size)] -= Decimal(root) / Decimal(2**bits)
        tiny = Decimal(1).scaleb(-digits)  # stands in for a pivot of exactly zero
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(abs(lower[k:, k])))
            lower[[k, pivot]], order[[k, pivot]] = lower[[pivot, k]], order[[pivot, k]]
            lower[k, k] = lower[k, k] or tiny
            lower[k + 1:, k] /= lower[k, k]
            lower[k + 1:, k + 1:] -= np.outer(lower[k + 1:, k], lower[k, k + 1:])
        start = np.random.default_rng(7).standard_normal((size, times))
        block = np.array([[Decimal(float(v)) for v in row] for row in start], object)
        for _ in range(4):
            block = block[order]
            for k in range(size):
                block[k + 1:] -= np.outer(lower[k + 1:, k], block[k])
            for k in reversed(range(size)):
                block[k] = (block[k] - lower[k, k + 1:] @ block[k + 1:]) / lower[k, k]
            for j in range(times):
                for _ in range(2):
                    for i in range(j):
                        block[:, j] -= block[:, i] * (block[:, i] @ block[:, j])
                    block[:, j] /= (block[:, j] @ block[:, j]).sqrt()
        return block.T.astype(float)
