"""Exact characteristic polynomials of integer matrices, their real roots and null spaces.

Everything here works on Python integers or on decimals of a stated precision,
so no eigenvalue is lost or blurred by rounding, however close two of them lie.
"""

from __future__ import annotations

import decimal
from collections.abc import Sequence

import numpy as np

# Binary digits to which roots are found, counted from the largest root's first.
ROOT_BITS = 220
DIGITS = 110


def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``top`` (at most 2**31)."""
    out: list[int] = []
    small = [p for p in range(3, 1 << 16, 2) if all(p % q for q in range(3, int(p ** 0.5) + 1, 2))]
    high = top
    while len(out) < count:
        low = max(3, high - (1 << 20))
        free = np.ones(high - low, bool)
        free[(low & 1)::2] = False
        for p in small:
            if p * p >= high:
                break
            free[max(p * p, -(-low // p) * p) - low::p] = False
        out += [int(p) for p in (np.flatnonzero(free) + low)[::-1]]
        high = low
    return out[:count]


def polynomial_mod(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime below 2**31, constant term first.

    Similarity steps bring the matrix to Hessenberg form; the polynomials of its
    leading blocks then follow from one another.
    """
    h, n = matrix % p, len(matrix)
    for k in range(1, n - 1):
        at = np.flatnonzero(h[k:, k - 1])
        if not len(at):
            continue
        i = k + int(at[0])
        if i != k:
            h[[i, k]] = h[[k, i]]
            h[:, [i, k]] = h[:, [k, i]]
        u = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - u[:, None] * h[k] % p) % p
        # Column k gains the others in the same proportions; sums are cut as they grow.
        h[:, k] = (h[:, k] + (h[:, k + 1:] * u % p).sum(1)) % p
    blocks = np.zeros((n + 1, n + 1), np.int64)
    blocks[0, 0] = 1
    for m in range(1, n + 1):
        q = -h[m - 1, m - 1] * blocks[m - 1] % p
        q[1:] += blocks[m - 1, :-1]
        t = 1
        factors = np.zeros(m - 1, np.int64)
        for i in range(1, m):
            t = t * int(h[m - i, m - i - 1]) % p
            factors[i - 1] = int(h[m - i - 1, m - 1]) * t % p
        if m > 1:
            q -= (factors[:, None] * blocks[m - 2::-1][:m - 1] % p).sum(0)
        blocks[m] = q % p
    return blocks[n]


def primes_needed(matrix: Sequence[Sequence[int]]) -> int:
    """How many primes just below 2**31 fix the polynomial of a positive semidefinite matrix.

    Its roots add up to the trace, so no coefficient exceeds (1 + trace) ** n.
    """
    trace = sum(int(row[i]) for i, row in enumerate(matrix))
    return (len(matrix) * (trace + 1).bit_length() + 2) // 30 + 1


def combined(parts: Sequence[tuple[int, Sequence[int]]]) -> list[int]:
    """The integer coefficients behind their values modulo several primes."""
    product = 1
    for p, _ in parts:
        product *= p
    total = [0] * len(parts[0][1])
    for p, values in parts:
        rest = product // p
        unit = rest * pow(rest, -1, p)
        for i, v in enumerate(values):
            total[i] = (total[i] + int(v) * unit) % product
    return [c - product if c > product // 2 else c for c in total]


def _above(poly: Sequence[int], point: int) -> int:
    """How many roots lie above an integer point, for a polynomial whose roots are all real.

    By Descartes' rule, which is exact here: sign changes of the polynomial moved to that point.
    """
    c = list(poly)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += point * c[j + 1]
    signs = [a > 0 for a in c if a]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(poly: Sequence[int], point: int) -> int:
    value = 0
    for a in reversed(poly):
        value = value * point + a
    return (value > 0) - (value < 0)


def largest_roots(poly: Sequence[int], count: int) -> tuple[list[tuple[int, int]], int]:
    """The largest positive roots as (root times 2**places, multiplicity), falling, and the places.

    ``poly`` has integer coefficients, constant term first, and only real roots, none
    below zero. Stops once ``count`` roots are named, each counted as often as it occurs;
    roots at zero are left out. Results are exact to ``ROOT_BITS`` binary digits of the
    largest root; roots that agree so far count as one.
    """
    poly = list(poly[next(i for i, a in enumerate(poly) if a):])
    n = len(poly) - 1
    if not n:
        return [], 0
    total = -poly[-2]  # no root exceeds the sum of all, and the largest reaches their mean
    places = max(0, ROOT_BITS - (total // n).bit_length())
    poly = [a << (places * (n - i)) for i, a in enumerate(poly)]
    roots: list[tuple[int, int]] = []
    # Intervals (low, high] with the number of roots above either end, highest interval last.
    work = [(0, total << places, n, 0)]
    while work and sum(m for _, m in roots) < count:
        low, high, above_low, above_high = work.pop()
        inside = above_low - above_high
        if inside > 1 and high - low > 1:
            middle = (low + high) // 2
            above = _above(poly, middle)
            work += [(low, middle, above_low, above), (middle, high, above, above_high)]
        elif inside:
            at_high = _sign(poly, high) if inside == 1 else 0
            while at_high and high - low > 1:
                middle = (low + high) // 2
                at_middle = _sign(poly, middle)
                if at_middle in (0, at_high):
                    high, at_high = middle, at_middle
                else:
                    low = middle
            roots.append((high, inside))
    return roots, places


def null_vectors(matrix: Sequence[Sequence[int]], root: int, places: int, multiplicity: int) -> list[list[float]]:
    """Orthonormal vectors that ``matrix - root / 2**places`` sends to zero, by inverse iteration.

    The matrix is symmetric. Elimination and iteration run on decimals of ``DIGITS`` digits.
    """
    n = len(matrix)
    with decimal.localcontext(decimal.Context(prec=DIGITS, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN)):
        number = np.frompyfunc(decimal.Decimal, 1, 1)
        a = number(np.array([[int(x) for x in row] for row in matrix], object)).reshape(n, n)
        least = (max(abs(a).max(), 1)) * decimal.Decimal(10) ** -DIGITS
        a[np.diag_indices(n)] -= decimal.Decimal(root) / (1 << places)
        order = np.arange(n)
        for k in range(n):
            i = k + int(np.argmax(abs(a[k:, k])))
            a[[k, i]], order[[k, i]] = a[[i, k]], order[[i, k]]
            if abs(a[k, k]) < least:
                a[k, k] = least
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
        rng = np.random.default_rng(n)
        found = number(rng.integers(1, 1 << 20, (multiplicity, n)).astype(object))
        for _ in range(3):
            for j in range(multiplicity):
                x = found[j][order]
                for k in range(n):
                    x[k + 1:] -= a[k + 1:, k] * x[k]
                for k in range(n - 1, -1, -1):
                    x[k] /= a[k, k]
                    x[:k] -= a[:k, k] * x[k]
                for _ in range(2):
                    x = x / (x * x).sum().sqrt()
                    for other in found[:j]:
                        x = x - (x * other).sum() * other
                found[j] = x / (x * x).sum().sqrt()
        return [[float(v) for v in x] for x in found]
