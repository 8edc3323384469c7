"""Stretches of a text that repeat with a fixed period, found on a grammar of its words.

Boilerplate loops, stuck generators and repeated menus show as runs: at least two
copies of the same words in a row. Re-Pair replaces frequent pairs of neighbouring
symbols by a new symbol until each text is one symbol. A run lies inside the
smallest symbol that holds all of it and crosses that symbol's middle, so
runs are searched once per symbol, around its middle, and copied to
all places where the symbol stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from seriesworks.llm.words import BASE, in_chunks, mix, range_hashes, split_words, window_hashes

LEAST_WORDS = 12
# A run of LEAST_WORDS or more equals itself one period on over at least half of these words.
SEED_WORDS = LEAST_WORDS // 2
PROBE_WORDS = SEED_WORDS // 2


def repeated_stretches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start and end of every stretch whose words all lie in a SEED_WORDS-gram that its text repeats.

    A run consists of such grams, so it lies inside one stretch, and a text without
    repeats needs no grammar.
    """
    grams = window_hashes(hashes, SEED_WORDS)
    if not len(grams):
        return np.zeros((0, 2), np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:len(grams)] == text[SEED_WORDS - 1:]
    places = np.flatnonzero(inside)
    own = mix(grams[places] + text[places].astype(np.uint64) * np.uint64(BASE))
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    repeated = places[np.union1d(order[1:][same], order[:-1][same])]
    change = np.bincount(repeated, minlength=len(hashes) + 1) - np.bincount(repeated + SEED_WORDS, minlength=len(hashes) + 1)
    covered = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    # Stretches of neighbouring texts may touch: cut them at the text's start.
    starts = np.flatnonzero(covered[1:-1] & (~covered[:-2] | np.isin(np.arange(len(hashes)), bounds)))
    ends = np.flatnonzero(covered[1:-1] & (~covered[2:] | np.isin(np.arange(1, len(hashes) + 1), bounds))) + 1
    return np.column_stack([starts, ends])


class _Equality:
    """How far two places of a word sequence agree, by halving over prefix hashes."""

    def __init__(self, words: np.ndarray):
        self.levels = [words]  # hash of the 2**k words from each place on
        while len(self.levels[-1]) > 1 << len(self.levels) - 1:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(mix(last[:-half] * np.uint64(BASE) + mix(last[half:])))

    def ahead(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Number of equal words from a and b on, up to ``most``."""
        return self._extend(a, b, most, 1)

    def behind(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Number of equal words that end before a and b, up to ``most``."""
        return self._extend(a, b, most, -1)

    def _extend(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, side: int) -> np.ndarray:
        done = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            step, table = 1 << k, self.levels[k]
            # At the highest level a stretch may go on for more than one step.
            while True:
                fits = np.flatnonzero(done + step <= most)
                shift = done[fits] if side > 0 else -done[fits] - step
                equal = fits[table[a[fits] + shift] == table[b[fits] + shift]]
                done[equal] += step
                if k < len(self.levels) - 1 or not len(equal):
                    break
        return done


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, ``counts[i]`` consecutive numbers from ``first[i]`` on; with i itself beside each."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Rows of key, start, end, period: one per key and interval, with the smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(1))] if len(runs) else runs


def _crossing_runs(equality: _Equality, probes: np.ndarray, places: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Runs inside begin:end that reach the middle, as rows of index, start, end, period.

    Such a run repeats either the words just after or just before the middle one
    period away, so only the places of these two probes are tried. ``probes`` numbers
    the probe at each place, ``places`` holds all probe << 32 | place in order.
    """
    tries = []
    for back in (0, PROBE_WORDS):
        anchor = middle - back
        index = np.flatnonzero((anchor >= begin) & (anchor + PROBE_WORDS <= end))
        probe = probes[anchor[index]] << 32
        low = np.searchsorted(places, probe | begin[index])
        high = np.searchsorted(places, probe | end[index] - PROBE_WORDS, "right")
        owner, at = _spread(low, high - low)
        shift = (places[at] & (1 << 32) - 1) - anchor[index][owner]
        tries.append((index[owner] << 32 | shift + (1 << 31))[shift != 0])
    tries = np.unique(np.concatenate(tries))
    owner, shift = tries >> 32, (tries & (1 << 32) - 1) - (1 << 31)
    left, right = middle[owner] + np.minimum(shift, 0), middle[owner] + np.maximum(shift, 0)
    fits = (left >= begin[owner]) & (right <= end[owner])
    owner, left, right = owner[fits], left[fits], right[fits]
    start = left - equality.behind(left, right, left - begin[owner])
    stop = right + equality.ahead(left, right, end[owner] - right)
    period = right - left
    runs = stop - start >= np.maximum(LEAST_WORDS, 2 * period)
    return _smallest_periods(np.column_stack([owner, start, stop, period])[runs])


def _chosen_pairs(pair: np.ndarray, counts: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Places of the pairs to replace now: more frequent than the pairs they overlap with.

    ``pair`` numbers the pair at each place, ``joined`` marks pairs within one
    stretch. Counts within a factor of two are ranked by a fixed random order, so
    a constant share of all pairs is replaced at a time.
    """
    rank = (np.log2(counts).astype(np.uint64) << np.uint64(58)) | (mix(np.arange(1, len(counts) + 1, dtype=np.uint64)) >> np.uint64(6))
    height = np.zeros(len(pair) + 2, np.uint64)
    height[1:-1] = np.where(joined, rank[pair] | np.uint64(1), np.uint64(0))
    here, before, after = height[1:-1], height[:-2], height[2:]
    # Equal neighbours are one symbol repeated: every other pair of such a row is taken.
    fresh = np.append(True, here[1:] != here[:-1])
    row = np.cumsum(fresh) - 1
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(here)) - 1
    top = (before[first] < here[first]) & (after[last] < here[last]) & (here[first] > 0)
    return np.flatnonzero(top[row] & ((np.arange(len(here)) - first[row]) % 2 == 0))


def periodic_runs(words: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    """Every maximal run inside the given stretches of a word sequence, as rows of start, end, period.

    A run has LEAST_WORDS words or more, and at least two of its smallest periods.
    """
    sizes = stretches[:, 1] - stretches[:, 0]
    stretch, at = _spread(stretches[:, 0], sizes)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    text = words[at]
    equality = _Equality(text)
    _, probes = np.unique(window_hashes(text, PROBE_WORDS), return_inverse=True)
    probe_places = np.sort(probes << 32 | np.arange(len(probes)))
    _, symbol = np.unique(text, return_inverse=True)
    start, next_symbol, found = np.arange(len(text)), len(text), []
    while len(start) > len(sizes):
        joined = stretch[1:] == stretch[:-1]
        _, pair, counts = np.unique(symbol[:-1] * next_symbol + symbol[1:], return_inverse=True, return_counts=True)
        chosen = _chosen_pairs(pair, counts, joined)
        new, first, member = np.unique(pair[chosen], return_index=True, return_inverse=True)

        bound = np.append(start, len(text))
        begin, middle, end = start[chosen[first]], start[chosen[first] + 1], bound[chosen[first] + 2]
        long = np.flatnonzero(end - begin >= LEAST_WORDS)
        runs = _crossing_runs(equality, probes, probe_places, begin[long], middle[long], end[long])
        if len(runs):
            # Copy each symbol's runs to all places where it was put.
            places = np.argsort(member, kind="stable")
            many = np.bincount(member, minlength=len(new))
            of = long[runs[:, 0]]
            run, place = _spread((np.cumsum(many) - many)[of], many[of])
            shift = start[chosen[places[place]]] - begin[of[run]]
            found.append(runs[run, 1:] + np.column_stack([shift, shift, np.zeros_like(shift)]))

        symbol[chosen] = next_symbol + member
        next_symbol += len(new)
        keep = np.ones(len(start), bool)
        keep[chosen + 1] = False
        start, symbol, stretch = start[keep], symbol[keep], stretch[keep]
    if not found:
        return np.zeros((0, 3), np.int64)
    # A symbol's edge may cut a run short; the whole run was found in a larger symbol.
    runs = np.concatenate(found)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = np.maximum.accumulate(runs[:, 2] << 32 | runs[:, 1])
    runs = runs[np.append(True, (runs[1:, 2] << 32 | runs[1:, 1]) > reach[:-1])]
    runs = _smallest_periods(np.column_stack([np.zeros(len(runs), np.int64), runs]))[:, 1:]
    return np.column_stack([at[runs[:, 0]], at[runs[:, 1] - 1] + 1, runs[:, 2]])


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document, and its text with each run cut down to one period.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are runs of characters other than ASCII white space. Returns ``doc_id, n_words``,
    ``runs``, an array of ``[start, length, period]`` by start, then period, and
    ``collapsed``, the kept words joined by one space. A run has at least 12 words
    and two of its smallest periods, and no neighbouring word extends it. A null or
    empty text has no words and an empty ``collapsed``. Rows come back one for one,
    repeated ones too; an empty table gives no rows. Arrays are built for about a
    million characters at a time, a longer text alone.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_chunks(texts):
                words = split_words(texts[part], lower=False)
                runs = periodic_runs(words.hashes, repeated_stretches(words.hashes, words.bounds))
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                cuts = np.searchsorted(runs[:, 0], words.bounds)
                rows = []
                for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    own = runs[cuts[i]:cuts[i + 1]] - [a, a, 0]
                    kept = words.data[words.starts[a]:words.ends[b - 1]].split() if b > a else []
                    if len(own):
                        change = np.bincount(own[:, 0] + own[:, 2], minlength=b - a + 1) - np.bincount(own[:, 1], minlength=b - a + 1)
                        kept = [w for w, gone in zip(kept, np.cumsum(change) > 0) if not gone]
                    own[:, 1] -= own[:, 0]
                    rows.append((b - a, own.tolist(), b" ".join(kept).decode("utf-8", "surrogatepass")))
                yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"]).assign(doc_id=batch["doc_id"].to_numpy()[part])

    return documents.select("doc_id", "text").mapInPandas(search, "doc_id bigint, n_words bigint, runs array<array<bigint>>, collapsed string")
