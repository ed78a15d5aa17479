"""Small numpy model fits run inside grouped pandas tasks, one series per call.

Spark partitions the series and runs these in parallel; each call sees one symbol's rows,
at most one per calendar day. They are deliberately compact: a Gaussian HMM (Baum-Welch
and Viterbi, after Rabiner 1989), Lloyd's k-means with k-means++ starts, histogram
gradient-boosted regression trees, and an ARMA fit by Hannan-Rissanen regression.
"""

from __future__ import annotations

from copy import copy
from typing import NamedTuple

import numpy as np


# --- Gaussian hidden Markov model -----------------------------------------------------------

def _log_gauss(x: np.ndarray, mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    d = x.shape[1]
    chol = np.linalg.cholesky(cov)
    z = np.linalg.inv(chol) @ (x - mean).T
    return -0.5 * (d * np.log(2 * np.pi) + 2 * np.log(np.diag(chol)).sum() + (z * z).sum(axis=0))


def _chains(first: np.ndarray, steps: np.ndarray, block: int = 48) -> np.ndarray:
    """For each chain c, the rows first[c], first[c] @ steps[c, 0], first[c] @ steps[c, 0] @ steps[c, 1] and so on, scaled to sum 1.

    ``first`` is (chains, k), ``steps`` (chains, n, k, k). A chain is cut into blocks. All blocks are run side by side from
    each of the k states, then joined by the weights with which the chain enters them.
    """
    chains, n, k = steps.shape[:3]
    blocks, ones = -(-n // block), np.ones((k, 1))
    padded = np.concatenate([steps, np.broadcast_to(np.eye(k), (chains, blocks * block - n, k, k))], axis=1)
    padded = np.ascontiguousarray(padded.reshape(chains, blocks, block, k, k).transpose(2, 0, 1, 3, 4))
    runs, sums = np.empty_like(padded), np.empty((block, chains, blocks * k, 1))
    now = np.broadcast_to(np.eye(k), padded.shape[1:])
    for t in range(block):
        now = np.matmul(now, padded[t], out=runs[t])
        lines = now.reshape(chains, -1, k)  # one product with all of them takes less time than one for each block
        lines /= np.maximum(np.matmul(lines, ones, out=sums[t]), 1e-300, out=sums[t])
    logs = np.cumsum(np.log(sums), axis=0).reshape(block, chains, blocks, k)  # how likely each run is up to each step
    enter, row = np.empty((chains, blocks, k)), first / first.sum(axis=1, keepdims=True)
    ends = np.exp(logs[-1] - logs[-1].max(axis=2, keepdims=True))[..., None] * runs[-1]
    for j in range(blocks):
        enter[:, j] = row
        row = (row[:, None] @ ends[:, j])[:, 0]
        row /= row @ ones
    with np.errstate(divide="ignore"):
        weights = np.log(enter) + logs
    weights = np.exp(weights - weights.max(axis=3, keepdims=True))
    rows = np.einsum("tcbi,tcbij->cbtj", weights, runs).reshape(chains, -1, k)[:, :n]
    return np.concatenate([enter[:, :1], rows / (rows @ ones)], axis=1)


def fit_gaussian_hmm(x: np.ndarray, k: int = 3, iterations: int = 200, tol: float = 1e-6,
                     floor: float = 1e-6):
    """Fit a k-state HMM with full-covariance Gaussian emissions by EM from a deterministic
    start (rows split into k groups by the first column's rank). Returns (states, loglik
    history, means)."""
    n, d = x.shape
    if n < 5 * k:
        raise ValueError("too few rows")
    scale = np.var(x, axis=0)
    if np.any(scale <= 0):
        raise ValueError("constant observation column")
    reg = np.diag(floor * scale + 1e-12)
    order = np.argsort(x[:, 0], kind="mergesort")
    groups = np.array_split(order, k)
    means = np.array([x[g].mean(axis=0) for g in groups])
    covs = np.array([np.cov(x.T) + reg for _ in range(k)])
    trans = np.full((k, k), 0.1 / (k - 1))
    np.fill_diagonal(trans, 0.9)
    start = np.full(k, 1.0 / k)
    history = []
    for _ in range(iterations):
        logb = np.stack([_log_gauss(x, means[j], covs[j]) for j in range(k)], axis=1)
        shift = logb.max(axis=1, keepdims=True)
        b = np.exp(logb - shift)
        first = start * b[0]
        ahead = trans * b[1:, None, :]
        alpha, beta = _chains(np.stack([first, np.ones(k)]), np.stack([ahead, ahead[::-1].transpose(0, 2, 1)]))
        beta = beta[::-1]
        reached = (alpha[:-1] @ trans) * b[1:]
        loglik = np.log(first.sum()) + np.log(reached.sum(axis=1)).sum() + shift.sum()
        history.append(loglik)
        gamma = alpha * beta
        gamma /= gamma.sum(axis=1, keepdims=True)
        start = gamma[0] / gamma[0].sum()
        trans = trans * (alpha[:-1].T @ (b[1:] * beta[1:] / (reached * beta[1:]).sum(axis=1, keepdims=True)))
        trans /= trans.sum(axis=1, keepdims=True)
        w = gamma.sum(axis=0)
        means = (gamma.T @ x) / w[:, None]
        for j in range(k):
            diff = x - means[j]
            covs[j] = (gamma[:, j, None] * diff).T @ diff / w[j] + reg
        if len(history) > 1 and abs(history[-1] - history[-2]) < tol * max(1.0, abs(history[-1])):
            break
    logb = np.stack([_log_gauss(x, means[j], covs[j]) for j in range(k)], axis=1)
    states = viterbi(np.log(start + 1e-300), np.log(trans + 1e-300), logb)
    return states, history, means


def viterbi(log_start: np.ndarray, log_trans: np.ndarray, logb: np.ndarray) -> np.ndarray:
    n, k = logb.shape
    score = log_start + logb[0]
    back = np.zeros((n, k), dtype=np.int64)
    for t in range(1, n):
        cand = score[:, None] + log_trans
        back[t] = cand.argmax(axis=0)
        score = cand.max(axis=0) + logb[t]
    path = np.empty(n, dtype=np.int64)
    path[-1] = int(score.argmax())
    for t in range(n - 1, 0, -1):
        path[t - 1] = back[t, path[t]]
    return path


# --- k-means --------------------------------------------------------------------------------

def kmeans(x: np.ndarray, k: int = 3, starts: int = 10, seed: int = 42, iterations: int = 300):
    """Best of ``starts`` Lloyd runs from k-means++ seeds: (labels, centres, inertia)."""
    rng = np.random.default_rng(seed)
    best = None
    n, columns = len(x), np.ascontiguousarray(x.T)

    def distances(centres: np.ndarray) -> np.ndarray:
        """The squared distance of every row to each centre, one line per centre."""
        return ((columns - centres[:, :, None]) ** 2).sum(axis=1)

    for _ in range(starts):
        centres = [x[rng.integers(n)]]
        for _ in range(1, k):
            d2 = np.min(distances(np.array(centres)), axis=0)
            total = d2.sum()
            centres.append(x[rng.integers(n)] if total <= 0 else x[rng.choice(n, p=d2 / total)])
        c = np.array(centres, dtype=float)
        labels = np.full(n, -1)
        for _ in range(iterations):
            new = distances(c).argmin(axis=0)
            if np.array_equal(new, labels):
                break
            labels = new
            size = np.bincount(labels, minlength=k)
            for i, column in enumerate(columns):
                np.divide(np.bincount(labels, column, k), size, out=c[:, i], where=size > 0)
        inertia = float(((x - c[labels]) ** 2).sum())
        if best is None or inertia < best[2]:
            best = (labels.copy(), c.copy(), inertia)
    return best


# --- gradient-boosted regression trees ------------------------------------------------------

def _bin_edges(col: np.ndarray, bins: int) -> np.ndarray:
    values = np.unique(col[~np.isnan(col)])
    if len(values) <= bins:
        return (values[:-1] + values[1:]) / 2.0
    qs = np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])
    return np.unique(qs)


class Tree(NamedTuple):
    """Nodes by number, the root first. A row goes to ``left`` if its code of ``feature`` is at most ``cut``, else to the
    node after; a leaf leads to itself."""
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def step(self, node: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """From the ``node`` of each row to the next one."""
        code = codes.ravel().take(self.feature[node] * codes.shape[1] + np.arange(codes.shape[1]))
        return self.left[node] + (code > self.cut[node])


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class _Whole:
    """The residuals of one or several models as whole numbers of up to ``bits`` bits, each with a one above them that counts its row.

    Sums and differences of such numbers are exact, and one histogram holds both the sums and the counts.
    """

    def __init__(self, parts: list[np.ndarray], bits: int = 20):
        length = max(map(len, parts)).bit_length()
        bits = min(bits, 52 - 2 * length)
        self.one = 2.0 ** (bits + length + 1)
        self.values = np.rint(np.concatenate([g * (2.0 ** bits / (np.abs(g).max() or 1.0)) for g in parts])) + self.one

    def histograms(self, cells: np.ndarray, values: np.ndarray, nodes: int, width: int) -> np.ndarray:
        """(node, feature, code): the sum of the node's ``values`` up to that code; ``cells`` has a line per feature."""
        f = len(cells)
        sums = np.bincount(cells.ravel(), np.tile(values, f), nodes * f * width).reshape(nodes, f, width)
        return np.cumsum(sums, axis=2, out=sums)

    def counts(self, sums: np.ndarray) -> np.ndarray:
        counts = sums * (1 / self.one)
        return np.rint(counts, out=counts)

    def promising(self, sums: np.ndarray, ml: np.ndarray, count: np.ndarray, min_leaf: int) -> np.ndarray:
        """(node, feature): whether the feature can have the node's best cut.

        Rounding moves the root of a gain by at most half the root of the number of rows; twice the room is left.
        """
        n = count[:, None, None].astype(float)
        sl = sums - ml * self.one
        mr, gain = n - ml, sl * n
        gain -= ml * sl[:, :, -1:]
        gain *= gain
        if min_leaf > 1:
            np.copyto(gain, 0.0, where=np.minimum(ml, mr) < min_leaf)
        mr *= ml
        gain /= np.maximum(mr, 1.0, out=mr)
        root = np.sqrt(gain.max(axis=2) / n[:, 0])
        return root >= root.max(axis=1, keepdims=True) - 2 * np.sqrt(n[:, 0])


class BoostedTrees:
    """Squared-error gradient boosting with depth-limited trees on quantile bins.

    Importance of a feature is its total squared-error reduction over all splits, as a
    share of the total.
    """

    def __init__(self, trees: int = 100, depth: int = 4, rate: float = 0.05, row_sample: float = 1.0,
                 col_sample: float = 1.0, seed: int = 42, bins: int = 64, min_leaf: int = 1):
        self.trees, self.depth, self.rate = trees, depth, rate
        self.row_sample, self.col_sample, self.seed = row_sample, col_sample, seed
        self.bins, self.min_leaf = bins, min_leaf

    def fit(self, x: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        return self.fit_each([(x, y)])[0]

    def fit_each(self, sets: list[tuple[np.ndarray, np.ndarray]]) -> list["BoostedTrees"]:
        """A model for each (x, y) of ``sets``, which have the same number of features; the first is this one.

        The models do not depend on each other. They grow side by side, as most steps take hardly longer for several.
        """
        models = [self, *(copy(self) for _ in sets[1:])]
        for root, (model, (x, y)) in enumerate(zip(models, sets)):
            model.edges = [_bin_edges(x[:, j], self.bins) for j in range(x.shape[1])]
            model.root, model.base = root, float(y.mean())
        lengths, f = [len(y) for _, y in sets], sets[0][0].shape[1]
        offsets, owner = np.cumsum([0, *lengths[:-1]]), np.repeat(np.arange(len(sets)), lengths)
        codes = np.concatenate([m._codes(x) for m, (x, _) in zip(models, sets)], axis=1)
        width = max(2, *(len(e) + 1 for m in models for e in m.edges))
        target, pred = np.concatenate([y for _, y in sets]), np.repeat([m.base for m in models], lengths)
        rngs, gains, forest = [np.random.default_rng(self.seed) for _ in sets], np.zeros((len(sets), f)), []
        for _ in range(self.trees):
            rows, cols = zip(*((self._sample(rng, n, self.row_sample), self._sample(rng, f, self.col_sample)) for rng, n in zip(rngs, lengths)))
            tree, leaf = self._grow(codes, target - pred, owner, [r + o for r, o in zip(rows, offsets)], np.array(cols), width, gains)
            forest.append(tree)
            pred = pred + self.rate * tree.value[leaf]
        for model, gain in zip(models, gains):
            model.gain, model.forest = gain, forest
        return models

    @staticmethod
    def _sample(rng: np.random.Generator, n: int, share: float) -> np.ndarray:
        return np.arange(n) if share >= 1 else np.sort(rng.choice(n, max(1, int(round(share * n))), replace=False))

    def _codes(self, x: np.ndarray) -> np.ndarray:
        """The bin of every value, one row per feature, in few bytes."""
        return np.stack([np.searchsorted(e, x[:, j], side="right").astype(np.min_scalar_type(self.bins)) for j, e in enumerate(self.edges)])

    def _grow(self, codes: np.ndarray, resid: np.ndarray, owner: np.ndarray, rows: list[np.ndarray], cols: np.ndarray, width: int,
              gains: np.ndarray) -> tuple[Tree, np.ndarray]:
        """A tree for each model on its ``rows`` and ``cols``, all in one table of nodes, and the leaf of every row.

        They grow level by level. Whole numbers stand for the residuals in the histograms of all features, so that the
        larger of two siblings is what the smaller leaves of their parent. They tell which features can have the best cut;
        only these are added up from the residuals themselves.
        """
        models, f = cols.shape
        size = models * 2 ** (self.depth + 1)
        tree = Tree(np.zeros(size, int), np.full(size, width), np.arange(size), np.zeros(size))
        node, used = owner, models
        cells = np.concatenate([codes.take(c, axis=0).take(r, axis=1) for c, r in zip(cols, rows)], axis=1)
        own = np.arange(f)[:, None] * width  # each feature's codes get a range of their own in a node's histogram
        parts = [resid[r] for r in rows]
        whole, rows, g = _Whole(parts), np.concatenate(rows), np.concatenate(parts)
        tree.value[:models] = [part.mean() for part in parts]
        level, count, total = np.arange(models), np.array([len(part) for part in parts]), np.array([part.sum() for part in parts])
        order, starts, model = np.arange(len(g)), np.cumsum(count) - count, level
        sums = whole.histograms(cells + (own + np.repeat(level * (f * width), count)), whole.values, models, width)
        for depth in range(1, self.depth + 1):
            large = count >= max(1, 2 * self.min_leaf)
            if not large.all():
                level, count, total, starts, model, sums = (a[large] for a in (level, count, total, starts, model, sums))
            if not len(level):
                break
            gain, place, cut = self._best_cuts(whole, sums, cells, g, order, starts, count, total)
            split = np.isfinite(gain) & (gain > 1e-12 * np.maximum(1.0, np.abs(total)))
            cut, level, model = cut[split], level[split], model[split]
            feature = cols[model, place[split]]
            np.add.at(gains, (model, feature), gain[split])
            tree.feature[level], tree.cut[level], tree.left[level] = feature, cut, used + 2 * np.arange(len(level))
            node = tree.step(node, codes)
            level, used, model = np.arange(used, used + 2 * len(level)), used + 2 * len(level), np.repeat(model, 2)
            inside = node[rows].astype(np.uint16)
            order = np.argsort(inside, kind="stable")
            ordered, (starts, ends) = g[order], (np.searchsorted(inside[order], level, side) for side in ("left", "right"))
            count, total = ends - starts, np.array([ordered[a:b].sum() for a, b in zip(starts, ends)])
            tree.value[level] = total / count
            if depth < self.depth and len(level):
                less = np.arange(0, len(level), 2) + (count[1::2] < count[::2])  # the smaller child of each pair
                inner = order[_ranges(starts[less], count[less])]
                places = own + np.repeat(np.arange(len(less)) * (f * width), count[less])
                places += cells.take(inner, axis=1)
                smaller = whole.histograms(places, whole.values[inner], len(less), width)
                parents, sums = sums[split], np.empty((len(level), f, width))
                sums[less], sums[less ^ 1] = smaller, parents - smaller
        return tree, node

    def _best_cuts(self, whole: _Whole, sums: np.ndarray, cells: np.ndarray, g: np.ndarray, order: np.ndarray,
                   starts: np.ndarray, count: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The gain, feature and code of the best cut of each node, whose rows are ``order`` from ``starts`` on."""
        counts, width = whole.counts(sums), sums.shape[2]
        at, feature = np.nonzero(whole.promising(sums, counts, count, self.min_leaf))
        lengths, pair = count[at], np.arange(len(at))
        rows = order[_ranges(starts[at], lengths)]
        flat = cells.ravel().take(rows + np.repeat(feature * cells.shape[1], lengths)) + np.repeat(pair * width, lengths)
        sl, ml = np.bincount(flat, g[rows], len(at) * width).reshape(-1, width), counts[at, feature]
        np.cumsum(sl, axis=1, out=sl)
        total_, count_ = total[at, None], count[at, None].astype(float)
        sr, mr = total_ - sl, count_ - ml
        small = np.minimum(ml, mr) < self.min_leaf
        small[:, -1] = True
        with np.errstate(divide="ignore", invalid="ignore"):
            score = sl * sl / ml + sr * sr / mr
        score -= total_ * total_ / count_
        np.copyto(score, -np.inf, where=small)
        cut = score.argmax(axis=1)
        gain = score[pair, cut]
        best = np.lexsort((feature, -gain, at))[np.searchsorted(at, np.arange(len(count)))]
        return gain[best], feature[best], cut[best]

    def predict(self, x: np.ndarray) -> np.ndarray:
        codes = self._codes(x)
        pred = np.full(len(x), self.base)
        for tree in self.forest:
            node = np.full(len(x), self.root)
            for _ in range(self.depth):
                node = tree.step(node, codes)
            pred = pred + self.rate * tree.value[node]
        return pred

    def importances(self) -> np.ndarray:
        total = self.gain.sum()
        return self.gain / total if total > 0 else np.zeros_like(self.gain)


# --- ARMA on differences ----------------------------------------------------------------------

def _lagmat(x: np.ndarray, lags: int) -> np.ndarray:
    n = len(x)
    return np.column_stack([x[lags - i - 1:n - i - 1] for i in range(lags)]) if lags else np.empty((n - lags, 0))


def fit_arma(d: np.ndarray, p: int = 5, q: int = 2, long_ar: int = 20):
    """ARMA(p, q) without constant by Hannan-Rissanen: a long AR gives residuals, then
    regress on p lags of the series and q lags of those residuals. Returns (phi, theta, resid)."""
    n = len(d)
    m = min(long_ar, max(p + q, n // 4))
    if n < m + max(p, q) + 10:
        raise ValueError("too few rows")
    X = _lagmat(d, m)
    coef, *_ = np.linalg.lstsq(X, d[m:], rcond=None)
    e = np.zeros(n)
    e[m:] = d[m:] - X @ coef
    start = m + max(p, q)
    design = np.column_stack([_lagmat(d, p)[start - p:], _lagmat(e, q)[start - q:]])
    beta, *_ = np.linalg.lstsq(design, d[start:], rcond=None)
    phi, theta = beta[:p], beta[p:]
    resid = np.zeros(n)
    for t in range(max(p, q), n):
        ar = sum(phi[i] * d[t - 1 - i] for i in range(p))
        ma = sum(theta[i] * resid[t - 1 - i] for i in range(q))
        resid[t] = d[t] - ar - ma
    return phi, theta, resid


def arma_forecast(d: np.ndarray, phi: np.ndarray, theta: np.ndarray, resid: np.ndarray, steps: int) -> np.ndarray:
    """Multi-step forecast of the differenced series (future shocks are zero)."""
    hist = list(d)
    shocks = list(resid)
    out = []
    for _ in range(steps):
        ar = sum(phi[i] * hist[-1 - i] for i in range(len(phi)))
        ma = sum(theta[i] * shocks[-1 - i] for i in range(len(theta)))
        val = ar + ma
        out.append(val)
        hist.append(val)
        shocks.append(0.0)
    return np.array(out)
