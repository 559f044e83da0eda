"""Runs of repeated words: stretches of a text that say the same thing over and over.

A run of period q is a stretch in which words q apart are equal, at least three
periods long, which no neighbouring word extends. Texts stuck in a loop,
templates filled in again and again and repeated menus show up as runs.

Runs are found by matching inside the text. It is cut into blocks of 8, 16, 32
and more words. A run of period q covers a block about as long as q, and that
block occurs again q words later, so each block asks for its next occurrences
in the window behind it. Suffixes sorted by their words put all occurrences of
a block in one range, and a wavelet matrix over the sorted suffixes finds the
first occurrence in a range after a given place. Several occurrences in one
window are evenly spaced, and the ends of that progression leave two periods to
try. Every candidate is then extended as far as it goes.

Many texts are searched at once, joined by separators that occur only once, so
no match crosses from one text to another. Time grows with n log n words.

Words are separated by ASCII white space. A null or empty text has no words and
no runs. Repeated rows are treated alike, each for itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.columns import free_name

# Periods that a stretch must hold to be a run.
PERIODS = 3
MIN_LENGTH = 24
# Texts are searched together up to so many words; a longer text is searched alone.
WORDS_AT_ONCE = 1 << 16


class SortedSuffixes:
    """The suffixes of a sequence in order, with ranks of their first 1, 2, 4, 8... items.

    ``ranks[k][i]`` is the place in ``order`` where the suffixes begin that
    share their first 2**k items with suffix i, and ``ends[k]`` says at that
    place where they end. The last item must occur only once.
    """

    def __init__(self, items: np.ndarray):
        size = len(items)
        self.order = np.argsort(items, kind="stable")
        self.ranks = [np.zeros(size, np.int32)]
        self.ends = [np.zeros(size, np.int32)]
        # Only suffixes that still share their beginning with others are sorted on.
        places = self._regroup(np.arange(size), items[self.order])
        while len(places):
            ranks = self.ranks[-1]
            suffixes = self.order[places]
            following = ranks[suffixes + (1 << (len(self.ranks) - 1))]
            keys = ranks[suffixes].astype(np.int64) * size + following
            sorting = np.argsort(keys, kind="stable")
            self.order[places] = suffixes[sorting]
            self.ranks.append(ranks.copy())
            self.ends.append(self.ends[-1].copy())
            places = self._regroup(places, keys[sorting])

    def _regroup(self, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Rank the suffixes at ``places`` by their sorted keys; return places of equal ones."""
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.diff(np.append(first, len(keys)))
        starts = places[first]
        self.ranks[-1][self.order[places]] = np.repeat(starts, counts)
        self.ends[-1][starts] = starts + counts
        return places[np.repeat(counts > 1, counts)]

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from places a and b on are equal."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            length += (self.ranks[k][a + length] == self.ranks[k][b + length]).astype(np.int64) << k
        return length

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items before places a < b are equal."""
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            at = a - length - (1 << k)
            ranks = self.ranks[k]
            equal = ranks[np.maximum(at, 0)] == ranks[np.maximum(at, 0) + b - a]
            length += (equal & (at >= 0)).astype(np.int64) << k
        return length


class WaveletMatrix:
    """Numbers in a given order, searched by ranges of places and of values."""

    def __init__(self, values: np.ndarray):
        self.bits = range(max(int(values.max()), 1).bit_length() - 1, -1, -1)
        self.zeros = []  # per bit, how many numbers before each place lack it
        for bit in self.bits:
            unset = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(unset)]).astype(np.int32))
            values = np.concatenate([values[unset], values[~unset]])

    def successor(self, start: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number of at least ``least`` between places start and end, else -1."""
        smaller = self._count_below(start, end, least)
        found = smaller < end - start
        result = np.full(len(start), -1, np.int64)
        result[found] = self._smallest(start[found], end[found], smaller[found])
        return result

    def _count_below(self, start, end, value):
        below = np.zeros(len(start), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            low, high = zeros[start], zeros[end]
            one = (value >> bit) & 1 == 1
            below += np.where(one, high - low, 0)
            start = np.where(one, zeros[-1] + start - low, low)
            end = np.where(one, zeros[-1] + end - high, high)
        return below

    def _smallest(self, start, end, number):
        value = np.zeros(len(start), np.int64)
        for bit, zeros in zip(self.bits, self.zeros):
            low, high = zeros[start], zeros[end]
            one = number >= high - low
            number = np.where(one, number - (high - low), number)
            value |= one.astype(np.int64) << bit
            start = np.where(one, zeros[-1] + start - low, low)
            end = np.where(one, zeros[-1] + end - high, high)
        return value


def _candidates(suffixes: SortedSuffixes, smallest_block: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods among which all runs are, given a first block's size as its power of 2."""
    occurrences = None
    places, periods = [], []
    for k in range(smallest_block, len(suffixes.ranks)):
        size = 1 << k
        block = np.arange(0, len(suffixes.order), size)
        start = suffixes.ranks[k][block]
        end = suffixes.ends[k][start]
        again = end - start > 1
        block, start, end = block[again], start[again].astype(np.int64), end[again].astype(np.int64)
        if not len(block):
            continue
        occurrences = occurrences or WaveletMatrix(suffixes.order)
        if k == smallest_block:  # shorter periods: the next occurrence is the only one to try
            first = occurrences.successor(start, end, block + 1)
            near = (first >= 0) & (first < block + size)
            places.append(block[near])
            periods.append((first - block)[near])
        first = occurrences.successor(start, end, block + size)
        near = (first >= 0) & (first < block + 2 * size)
        block, start, end, first = block[near], start[near], end[near], first[near]
        second = occurrences.successor(start, end, first + 1)
        several = (second >= 0) & (second < block + 2 * size)
        step = second - first
        # Few occurrences are all tried.
        loose = several & (2 * step > size)
        places += [block[~several | loose], block[loose]]
        periods += [(first - block)[~several | loose], (second - block)[loose]]
        # More of them belong to a stretch of period ``step``, as the block
        # does. A longer period moves one stretch onto the other.
        dense = several & ~loose
        block, first, step = block[dense], first[dense], step[dense]
        ends = [at + suffixes.common_after(at, at + step) for at in (block, first)]
        starts = [at - suffixes.common_before(at, at + step) for at in (block, first)]
        places += [block, block]
        periods += [ends[1] - ends[0], starts[1] - starts[0]]
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(places), np.concatenate(periods)


def find_runs(items: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows of (start, length, period), in order, for all runs of a sequence of numbers.

    Its last item must occur only once. Of the periods of a run, the smallest counts.
    """
    suffixes = SortedSuffixes(items)
    place, period = _candidates(suffixes, (min_length // PERIODS).bit_length() - 1)
    possible = (period > 0) & (place + period < len(items))
    place, period = place[possible], period[possible]
    start = place - suffixes.common_before(place, place + period)
    length = place + period + suffixes.common_after(place, place + period) - start
    runs = np.column_stack([start, length, period])
    runs = np.unique(runs[length >= np.maximum(min_length, PERIODS * period)], axis=0)
    same = np.all(runs[1:, :2] == runs[:-1, :2], axis=1)
    return runs[np.concatenate([[True], ~same])[: len(runs)]]


def text_runs(texts: Iterable[str | None], min_length: int = MIN_LENGTH) -> list[tuple[np.ndarray, str]]:
    """The runs of each text and the text without their repetitions."""
    return [found for group in _runs_by_group(texts, min_length) for found in group]


def _runs_by_group(
    texts: Iterable[str | None], min_length: int
) -> Iterator[list[tuple[np.ndarray, str]]]:
    group: list[list[bytes]] = []
    size = 0
    for text in texts:
        words = (text or "").encode().split()
        if group and size + len(words) > WORDS_AT_ONCE:
            yield _grouped_runs(group, min_length)
            group, size = [], 0
        group.append(words)
        size += len(words) + 1
    yield _grouped_runs(group, min_length)


def _grouped_runs(group: list[list[bytes]], min_length: int) -> list[tuple[np.ndarray, str]]:
    if not group:
        return []
    numbers: dict[bytes, int] = {}
    lengths = np.array([len(words) for words in group])
    after = np.cumsum(lengths + 1)
    items = np.empty(after[-1], np.int64)
    for words, end in zip(group, after):
        items[end - 1 - len(words) : end - 1] = [numbers.setdefault(w, len(numbers)) for w in words]
    items[after - 1] = len(numbers) + np.arange(len(group))
    runs = find_runs(items, min_length)
    owner = np.searchsorted(after, runs[:, 0], side="right")
    bounds = np.searchsorted(owner, np.arange(len(group) + 1))
    found = []
    for words, end, low, high in zip(group, after, bounds, bounds[1:]):
        own = runs[low:high] - [end - 1 - len(words), 0, 0]
        if len(own):
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period : start + length] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        found.append((own, b" ".join(words).decode()))
    return found


def add_runs(
    docs: DataFrame, text: str = "text", name: str = "repetition", min_length: int = MIN_LENGTH
) -> DataFrame:
    """``docs`` with a last column about the repetition in each text.

    The column is a struct, named ``name`` with underscores added if that is
    taken, of ``runs``, an array of (start, length, period) in words, in the
    order of their starts and periods, and ``collapsed``, the words left when
    every run keeps only its first period, joined by single spaces. A run is
    at least ``min_length`` words long.
    """
    if min_length < PERIODS:
        raise ValueError(f"min_length must be at least {PERIODS}")

    def searched(column: pa.Array) -> pa.Array:
        texts = (text.as_py() for text in column)
        return pa.concat_arrays([packed(found) for found in _runs_by_group(texts, min_length)])

    def packed(found: list[tuple[np.ndarray, str]]) -> pa.Array:
        rows = np.concatenate([np.zeros((0, 3), np.int64), *(runs for runs, _ in found)])
        ends = np.concatenate([[0], np.cumsum([len(runs) for runs, _ in found])])
        fields = pa.StructArray.from_arrays(
            [pa.array(values) for values in rows.T], ["start", "length", "period"]
        )
        return pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields),
                pa.array([collapsed for _, collapsed in found], pa.string()),
            ],
            ["runs", "collapsed"],
        )

    kind = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
    # Not deterministic in name only: Spark then never computes it twice.
    column = F.arrow_udf(searched, kind).asNondeterministic()(docs[text])
    return docs.withColumn(free_name(docs, name), column)


def strongest_run(runs: Column) -> Column:
    """The run with most periods, or null: of equal ones the first, then the shortest period."""
    # Lengths and periods stay below 2**31, so their products are exact.
    def better(best, run):
        mine, theirs = run["length"] * best["period"], best["length"] * run["period"]
        return F.when(best.isNull() | (mine > theirs), run).otherwise(best)

    return F.aggregate(
        runs, F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), better
    )


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many runs it has, its strongest one, and digests to compare by.

    ``exponent_milli`` is how many thousandths of a period the run is long.
    ``runs_sha256`` covers all runs, a line of start, length and period each;
    ``collapsed_sha256`` covers the text without repetitions.
    """
    found = add_runs(docs.select(F.col(key), F.col(text).alias("text")), "text", "found")
    runs = F.col("found.runs")
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        key, F.size(runs).cast("bigint").alias("n_runs"), strongest_run(runs).alias("best"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
        .alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    ).select(
        key, "n_runs", "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
