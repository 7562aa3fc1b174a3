"""Collinear chaining of the exact matches between two documents, and alignment along a chain."""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import count, islice, pairwise, product
from typing import NamedTuple

import numpy as np

from shelfmargin.llm.base.tasks import find_run_starts

# X-drop threshold: an alignment is pruned once it exceeds its edit budget by this many edits.
_SLACK_EDITS = 4
_EPSILON = 1e-9
# Above one edit per matching word, the end of a passage is indistinguishable from a random match.
_END_ALLOWANCE = 0.5 + _EPSILON


class Match(NamedTuple):
    """An exact match of ``length`` words, at ``start`` and at ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """Two aligned word ranges and the number of ``edits`` in their alignment."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    def __init__(self, size: int):
        self._nodes = [(-float("inf"), -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        """Update the maximum at the 1-based ``position`` with ``entry``."""
        while position < len(self._nodes):
            self._nodes[position] = max(self._nodes[position], entry)
            position += position & -position

    def best(self, prefix_len: int) -> tuple[float, int]:
        max_entry = self._nodes[0]
        while prefix_len:
            max_entry = max(max_entry, self._nodes[prefix_len])
            prefix_len &= prefix_len - 1
        return max_entry


class MultisetBitmaps:
    """Bitmap signatures for columns of word codes of up to 16 bits. Code 0 is padding.

    Each successive occurrence of a code hashes to one of 256 bits, so runs of two different words
    share few bits. Another 64 overflow bits record hash collisions.
    """

    def __init__(self, flanks: np.ndarray):
        occurrences = np.zeros(flanks.shape, np.uint8)
        is_word = flanks != 0
        for distance in range(1, len(flanks)):
            occurrences[distance:] += (flanks[distance:] == flanks[:-distance]).view(
                np.uint8
            )
        strides = (flanks * np.uint16(0x9E37) >> 8).astype(np.uint8) | 1
        self._bits = np.zeros((5, flanks.shape[1]), np.uint64)
        flat_bits = self._bits.ravel()
        columns = np.arange(flanks.shape[1])
        for hashes, word_mask in zip(
            flanks.astype(np.uint8) + occurrences * strides, is_word
        ):
            offsets = (hashes >> 6).astype(int) * len(hashes) + columns
            current = flat_bits[offsets]
            bit = word_mask.astype(np.uint64) << (hashes & 63)
            self._bits[4] |= current & bit
            flat_bits[offsets] = current | bit
        dtype = np.min_scalar_type(2 * len(flanks))
        popcounts = np.bitwise_count(self._bits).sum(axis=0, dtype=dtype)
        self._without_bit = is_word.sum(axis=0, dtype=dtype) - popcounts

    def most_in_common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on the multiset intersection size of each pair of columns."""
        overlap = np.minimum(
            self._without_bit.take(left), self._without_bit.take(right)
        )
        for bits in self._bits:
            if (left_bits := bits.take(left)).any():
                overlap += np.bitwise_count(left_bits & bits.take(right))
        return overlap


def merge_overlapping_seeds(
    pairs: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each pair's overlapping or adjacent seeds on the same diagonal into one match.

    Returns the index of each match's first seed and the match length, ordered by pair.
    """
    diagonals = source_starts - starts
    order = np.lexsort([starts, diagonals, pairs])
    # Offset each (pair, diagonal) group into a disjoint range so that one scan merges all groups.
    offsets = np.zeros(len(starts), np.int64)
    offsets[find_run_starts(pairs[order], diagonals[order])] = 2**32
    positions = np.cumsum(offsets) + starts[order]
    max_ends = np.maximum.accumulate(positions + lengths[order])
    first_seeds = np.flatnonzero(positions > np.append(0, max_ends[:-1]))
    return (
        order[first_seeds],
        np.maximum.reduceat(max_ends, first_seeds) - positions[first_seeds],
    )


def compute_chain_scores(
    matches: Sequence[Match], gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each match, and its predecessor or -1.

    ``matches`` must be sorted. A chain's score is its matched word count minus ``gap_cost`` per
    word skipped on either side. That cost separates into one term per match, so the best
    predecessor is a prefix maximum over the source positions of the matches that have already
    ended (Abouelhoda and Ohlebusch, 2005).
    """
    source_ends = sorted({match.source_end for match in matches})
    pending = sorted(range(len(matches)), key=lambda idx: -matches[idx].end)
    tree = PrefixMaxTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while matches[pending[-1]].end <= match.start:
            idx = pending.pop()
            previous = matches[idx]
            priority = scores[idx] + gap_cost * (previous.end + previous.source_end)
            tree.offer(bisect_right(source_ends, previous.source_end), (priority, idx))
        priority, idx = tree.best(bisect_right(source_ends, match.source_start))
        gain = priority - gap_cost * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(idx if gain > 0 else -1)
    return scores, predecessors


def find_best_chains(
    matches: Sequence[Match], gap_cost: float
) -> Iterator[list[Match]]:
    """Partition the matches into chains, yielding the highest-scoring chain first."""
    matches = sorted(matches)
    if len(matches) == 1:
        yield matches
        return
    for chain in _backtrack_chains(*compute_chain_scores(matches, gap_cost)):
        yield [matches[idx] for idx in chain]


def _backtrack_chains(
    scores: list[float], predecessors: list[int]
) -> Iterator[list[int]]:
    unassigned = set(range(len(scores)))
    for idx in sorted(range(len(scores)), key=scores.__getitem__, reverse=True):
        chain = []
        while idx in unassigned:
            unassigned.remove(idx)
            chain.append(idx)
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def _score_chains_without_gap_cost(matches: np.ndarray) -> tuple[list[int], list[int]]:
    """Vectorised :func:`compute_chain_scores` with no gap cost, for many overlapping matches.

    ``matches`` holds an excerpt's matches as sorted rows. Those that start before any unscored
    match ends are scored in one batch.
    """
    starts, source_starts, lengths = np.ascontiguousarray(matches.T, np.int32)
    ends = starts + lengths
    source_ends = source_starts + lengths
    base = len(matches) + 1
    # Each key packs a score and a 1-based match index as score * base + index.
    keys = lengths * np.int64(base) + np.arange(1, base)
    best = np.zeros(len(matches), np.int64)
    done = starts.searchsorted(ends.min())
    while done < len(matches):
        batch = slice(done, starts.searchsorted(ends[done:].min()))
        follows = (starts[batch, None] >= ends[:done]) & (
            source_starts[batch, None] >= source_ends[:done]
        )
        order = np.argsort(-keys[:done])
        best[batch] = keys[order[follows[:, order].argmax(axis=1)]] * follows.any(
            axis=1
        )
        keys[batch] += best[batch] // base * base
        done = batch.stop
    return (keys // base).tolist(), (best % base - 1).tolist()


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Match],
    min_identity: float,
) -> Iterator[Passage]:
    """Yield the passages along a chain, each with at most ``1 - min_identity`` edits per word.

    Gaps between matches are aligned by edit distance. A gap that exceeds the edit budget ends the
    passage and starts a new one. Both ends are extended to maximise the alignment score.
    """
    edit_rate = 1 - min_identity + _EPSILON
    reversed_texts = words[::-1], source[::-1]

    def start_passage(match: Match) -> Passage:
        origin = len(words) - match.start, len(source) - match.source_start
        length, source_length, edits = _find_best_extension(
            *reversed_texts, origin, edit_rate
        )
        starts = match.start - length, match.source_start - source_length
        return Passage(starts[0], match.end, starts[1], match.source_end, edits)

    def extend_end(
        passage: Passage, length: int, source_length: int, edits: int
    ) -> Passage:
        ends = {
            "end": passage.end + length,
            "source_end": passage.source_end + source_length,
        }
        return passage._replace(**ends, edits=passage.edits + edits)

    def finish_passage(passage: Passage) -> Passage:
        origin = passage.end, passage.source_end
        return extend_end(
            passage, *_find_best_extension(words, source, origin, edit_rate)
        )

    passage = None
    for match in chain:
        if (
            words[match.start : match.end]
            != source[match.source_start : match.source_end]
        ):
            continue
        if passage:
            added = match.end - passage.end
            edit_budget = edit_rate * (match.end - passage.start) - passage.edits
            gaps = (
                words[passage.end : match.start],
                source[passage.source_end : match.source_start],
            )
            max_gap_edits = edit_rate * len(gaps[0]) + 2 * _SLACK_EDITS
            edits = edit_distance(*gaps, min(edit_budget, max_gap_edits))
            if edits is not None:
                passage = extend_end(
                    passage, added, match.source_end - passage.source_end, edits
                )
                continue
            yield finish_passage(passage)
        passage = start_passage(match)
    if passage:
        yield finish_passage(passage)


def extend_passage(
    words: Sequence[int], source: Sequence[int], passage: Passage, min_identity: float
) -> Passage:
    """Return the longest extension of a passage, using its unused edit budget on noisier ends."""
    edit_rate = 1 - min_identity + _EPSILON
    start, end, source_start, source_end, edits = passage
    origin = len(words) - start, len(source) - source_start
    heads = _iter_extensions(words[::-1], source[::-1], origin, _END_ALLOWANCE)
    tails = _iter_extensions(words, source, (end, source_end), _END_ALLOWANCE)
    for head, tail in product(heads, tails):
        bounds = (
            start - head[0],
            end + tail[0],
            source_start - head[1],
            source_end + tail[1],
        )
        candidate = Passage(*bounds, edits + head[2] + tail[2])
        length = candidate.end - candidate.start
        if (
            length > passage.end - passage.start
            and candidate.edits <= edit_rate * length
        ):
            passage = candidate
    return passage


def long_passages(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> Iterator[Passage]:
    """Yield the passages along a chain that reach ``min_words``, extending them if needed."""
    for passage in align_chain(words, source, chain, min_identity):
        shortfall = min_words - (passage.end - passage.start)
        if shortfall > 0 and _can_extend_passage(words, source, passage, shortfall):
            passage = extend_passage(words, source, passage, min_identity)
        if passage.end - passage.start >= min_words:
            yield passage


def _can_extend_passage(
    words: Sequence[int], source: Sequence[int], passage: Passage, num_words: int
) -> bool:
    """Return False only if :func:`extend_passage` cannot add ``num_words`` words."""
    origin = len(words) - passage.start, len(source) - passage.source_start
    heads = _iter_candidate_ends(words[::-1], source[::-1], origin, _END_ALLOWANCE)
    tails = _iter_candidate_ends(
        words, source, (passage.end, passage.source_end), _END_ALLOWANCE
    )
    head = 0
    for head in heads:
        if head >= num_words:
            return True
    return any(head + tail >= num_words for tail in tails)


def find_exact_passages(
    words: np.ndarray,
    starts: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    min_words: int,
    min_identity: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend a batch of single matches in both directions without edits.

    Each column holds a match's two ``starts`` in ``words`` and the bounds of its two texts.
    Returns the matching word counts before and from the starts, and whether the extension is
    final. If it is, :func:`long_passages` would use no edits and yield exactly those words,
    provided they reach ``min_words``.
    """
    before = _count_matching_words(
        words, *(starts - 1), (starts - text_starts).min(axis=0), -1
    )
    after = _count_matching_words(words, *starts, (text_ends - starts).min(axis=0), 1)
    starts, ends, edit_rate = (
        starts - before,
        starts + after,
        1 - min_identity + _EPSILON,
    )
    edit_rates = np.where(
        before + after < min_words, max(edit_rate, _END_ALLOWANCE), edit_rate
    )
    extends_back = _can_extend_with_edits(
        words, starts - 1, starts - text_starts, -1, edit_rates
    )
    return (
        before,
        after,
        ~(
            extends_back
            | _can_extend_with_edits(words, ends, text_ends - ends, 1, edit_rates)
        ),
    )


def _count_matching_words(
    words: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions, in direction ``step``."""
    counts = np.zeros_like(limits)
    active = np.flatnonzero(limits > 0)
    width = 2
    active = active[words[left[active]] == words[right[active]]]
    while len(active):
        offsets = step * np.minimum(
            counts[active, None] + np.arange(width), limits[active, None] - 1
        )
        equal = (
            words[left[active, None] + offsets] == words[right[active, None] + offsets]
        )
        all_equal = equal.all(axis=1)
        counts[active] += np.where(all_equal, width, equal.argmin(axis=1))
        active = active[all_equal & (counts[active] < limits[active])]
        width = 2 * width
    return np.minimum(counts, limits)


def _can_extend_with_edits(
    words: np.ndarray,
    origins: np.ndarray,
    limits: np.ndarray,
    step: int,
    edit_rates: np.ndarray,
) -> np.ndarray:
    """Check whether :func:`_iter_extensions` could extend past each pair of mismatched words.

    Diagonal order does not matter until an extension is found, so all diagonals advance together.
    """
    pairs = np.arange(len(edit_rates))
    can_extend = np.zeros(len(edit_rates), bool)
    pruned = -(2**30)
    wavefront = np.zeros((1, len(pairs)), np.int32)
    edits = 0
    while len(pairs):
        edits = edits + 1
        previous = np.pad(wavefront, [(2, 2), (0, 0)], constant_values=pruned)
        wavefront = np.maximum(
            np.maximum(previous[1:-1], previous[2:]) + 1, previous[:-2]
        )
        cells = np.nonzero(wavefront >= 0)
        diagonals, pair_ids = cells[0] - edits, pairs[cells[1]]
        stops = np.minimum(limits[0][pair_ids], limits[1][pair_ids] - diagonals)
        offsets = np.minimum(wavefront[cells], stops)
        left, right = (origin[pair_ids] + step * offsets for origin in origins)
        offsets += _count_matching_words(
            words, left, right + step * diagonals, stops - offsets, step
        )
        scores = edit_rates[pair_ids] * (offsets + np.minimum(diagonals, 0)) - edits
        can_extend[pair_ids[scores > 0]] = True
        wavefront[cells] = np.where(scores < -_SLACK_EDITS, pruned, offsets)
        active = np.flatnonzero((wavefront >= 0).any(axis=0) & ~can_extend[pairs])
        pairs = pairs[active]
        wavefront = wavefront.take(active, axis=1)
    return can_extend


def chain_through(
    words: np.ndarray,
    source: np.ndarray,
    seed_words: int,
    min_words: int,
    min_identity: float,
) -> list[Match]:
    """Return the matches of a passage through the central seed of two excerpts, if there is one.

    Code 0 is padding.
    """
    equal = (words[:, None] == source) & (source != 0)
    size = len(words) - seed_words + 1
    if not _can_fit_passage(equal.any(axis=1), size // 2, min_words, min_identity):
        return []
    middle = size // 2
    seeds = np.zeros((size + 2, size + 2), bool)
    seeds[1:-1, 1:-1] = np.all(
        [equal[n : n + size, n : n + size] for n in range(seed_words)], 0
    )
    if not seeds[middle + 1, middle + 1]:
        return []
    matches = _find_diagonal_runs(seeds) + [0, 0, seed_words - 1]
    anchor = int(
        np.flatnonzero((matches[:, 0] == matches[:, 1]) & (matches[:, 0] <= middle))[-1]
    )
    offsets = int((words != 0).argmax()), int((source != 0).argmax())
    matches[:, :2] -= offsets
    texts = words[words != 0].tolist(), source[source != 0].tolist()
    anchor_chain = next(
        chain
        for chain in _backtrack_chains(*_score_chains_without_gap_cost(matches))
        if anchor in chain
    )
    for indices in (
        [anchor_chain, [anchor]] if len(anchor_chain) > 1 else [anchor_chain]
    ):
        chain = list(map(Match._make, matches[indices].tolist()))
        for passage in long_passages(*texts, chain, min_words, min_identity):
            contained = [
                match
                for match in chain
                if passage.start <= match.start < passage.end
                and passage.source_start <= match.source_start < passage.source_end
            ]
            if chain[indices.index(anchor)] in contained:
                return [
                    Match(pos + offsets[0], source_pos + offsets[1], length)
                    for pos, source_pos, length in contained
                ]
    return []


def _find_diagonal_runs(mask: np.ndarray) -> np.ndarray:
    """Return the sorted (row, column, length) of each diagonal run in a zero-padded square mask."""
    flat, step = mask.ravel(), len(mask) + 1
    changes = np.flatnonzero(flat[step:] != flat[:-step])
    starts, ends = changes[np.argsort(changes % step, kind="stable")].reshape(-1, 2).T
    runs = np.column_stack([*np.divmod(starts, len(mask)), (ends - starts) // step])
    return runs[np.argsort(starts)]


def _can_fit_passage(
    is_shared: np.ndarray, middle: int, min_words: int, min_identity: float
) -> bool:
    """Check whether a passage could span ``middle``. It ends on shared words; others are edits."""
    budget = np.append(0, np.cumsum(is_shared - min_identity + _EPSILON))
    starts = np.flatnonzero(is_shared[: middle + 1])[:, None]
    ends = np.flatnonzero(is_shared[middle:]) + middle + 1
    return bool(((ends - starts >= min_words) & (budget[ends] >= budget[starts])).any())


def compute_flank_edits(
    flanks: np.ndarray, left: np.ndarray, right: np.ndarray, min_identity: float
) -> np.ndarray:
    """Return the minimum edits for each prefix length, from 0, of each pair of flank columns.

    A flank holds the words next to a seed, with code 0 as padding. The result is -1 where no
    passage can end: at an unmatched word, after a suffix with less than 50% identity, or once the
    alignment exceeds its edit limit.
    """
    edits = np.full(
        (len(flanks) + 1, len(left)), -1, np.min_scalar_type(-len(flanks) - 2)
    )
    edits[0] = 0
    for prefix_len, pairs, min_edits, _, can_end in _iter_flank_alignment_steps(
        flanks, left, right, min_identity
    ):
        ends = np.flatnonzero(can_end)
        edits[prefix_len, pairs[ends]] = min_edits[ends]
    return edits


def find_surviving_pairs(
    flanks: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    num_words: int,
    min_identity: float,
) -> np.ndarray:
    """Return the pairs that :func:`compute_flank_edits` has not pruned after ``num_words``."""
    for prefix_len, pairs, _, is_active, _ in _iter_flank_alignment_steps(
        flanks, left, right, min_identity
    ):
        if prefix_len == num_words:
            return pairs[is_active]
    return np.empty(0, int)


def max_allowed_edits(num_words: int, min_identity: float) -> int:
    """Return the maximum edits an alignment may have in the ``num_words`` next to its seed."""
    return int(
        (1 - min_identity + _EPSILON) * num_words + 2 * _SLACK_EDITS / min_identity
    )


def _iter_flank_alignment_steps(
    flanks: np.ndarray, left: np.ndarray, right: np.ndarray, min_identity: float
) -> Iterator[tuple]:
    """Yield (prefix length, remaining pairs, edits, active mask, can-end mask) after each word."""
    width = len(flanks)
    dtype = np.min_scalar_type(-width - 2)
    pairs = np.arange(len(left))
    best_score = np.zeros(len(left), np.int32)
    # Costs are stored as edits minus source offset, so skipping source words is a running minimum.
    costs, offsets = np.zeros((width + 1, len(left)), dtype), np.arange(
        width + 1, dtype=dtype
    )
    source, loaded = np.zeros((width, len(left)), flanks.dtype), 0
    for prefix_len in range(1, width + 1):
        limit = max_allowed_edits(prefix_len, min_identity)
        low = max(prefix_len - limit, 1)
        high = min(prefix_len + limit, width)
        source[loaded:high] = flanks[loaded:high].take(right, axis=1)
        costs[loaded + 1 : high + 1], loaded = costs[loaded], high
        word = flanks[prefix_len - 1].take(left)
        row = costs[low - 1 : high + 1]
        equal = source[low - 1 : high] == word
        diagonal_costs = row[:-1] - equal.view(np.int8)
        row += 1
        np.minimum(row[1:], diagonal_costs, out=row[1:])
        for previous, current in pairwise(row):
            np.minimum(previous, current, out=current)
        min_edits = (row[1:] + offsets[low : high + 1, None]).min(
            axis=0, initial=prefix_len
        )
        has_match = equal.any(axis=0)
        score = prefix_len - 2 * min_edits.astype(np.int32)
        is_active = (min_edits <= limit) & (word != 0)
        yield prefix_len, pairs, min_edits, is_active, is_active & has_match & (
            score >= best_score - 1
        )
        np.maximum(best_score, score, out=best_score)
        if not is_active.any():
            break
        if 4 * np.count_nonzero(is_active) < len(is_active):
            active = np.flatnonzero(is_active)
            pairs = pairs[active]
            best_score = best_score[active]
            left = left[active]
            right = right[active]
            band = source[low - 1 : high].take(active, axis=1)
            costs, source = (
                np.empty_like(table[:, : len(active)]) for table in (costs, source)
            )
            costs[low - 1 : high + 1], source[low - 1 : high] = (
                row.take(active, axis=1),
                band,
            )


def filter_by_min_length(
    before: np.ndarray,
    after: np.ndarray,
    seed_words: int,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Return the pairs whose :func:`compute_flank_edits` around a seed allow ``min_words``."""
    edit_rate = 1 - min_identity + _EPSILON
    needed = min_words - seed_words
    prefix_lens = np.arange(len(before), dtype=np.min_scalar_type(2 * len(before)))[
        :, None
    ]
    max_extension = sum(
        ((edits >= 0) * prefix_lens).max(axis=0) for edits in (before, after)
    )
    pairs = np.flatnonzero(max_extension >= needed)

    def compute_budget(edits: np.ndarray) -> np.ndarray:
        scores = np.where(edits >= 0, edit_rate * prefix_lens - edits, -np.inf)
        return np.maximum.accumulate(scores[::-1])[::-1][: needed + 1]

    total_budget = (
        compute_budget(before[:, pairs]) + compute_budget(after[:, pairs])[::-1]
    )
    return pairs[total_budget.max(axis=0) + edit_rate * seed_words >= 0]


def prefilter_by_alignment(
    sides: Sequence[np.ndarray],
    pairs: np.ndarray,
    seed_words: int,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Check whether each pair could pass :func:`filter_by_min_length`, using truncated flanks.

    ``sides`` holds only the words nearest the seed. A pair passes if those words allow a passage,
    or if an alignment continues beyond them.
    """
    width = len(sides[0])
    passes = np.zeros(pairs.shape[1], bool)
    depth = sum(
        n + max_allowed_edits(n, min_identity) <= width for n in range(1, width)
    )
    edits = np.full((2, width + 1, len(passes)), -1, np.min_scalar_type(-width - 2))
    edits[:, 0] = 0
    for side, side_edits in zip(sides, edits):
        steps = _iter_flank_alignment_steps(side, *pairs, min_identity)
        for prefix_len, pair_ids, min_edits, is_active, _ in islice(steps, depth):
            side_edits[prefix_len, pair_ids] = np.where(is_active, min_edits, -1)
    passes[filter_by_min_length(*edits, seed_words, min_words, min_identity)] = True
    return passes | (edits[:, depth] >= 0).any(axis=0)


def build_length_prefilter(
    sides: Sequence[np.ndarray], seed_words: int, min_words: int, min_identity: float
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a cheap pair prefilter with no false negatives for :func:`filter_by_min_length`.

    Words that two flanks do not share, ignoring order, are edits. They are counted on both
    ``sides`` of the seed within two radii: half and all of the words needed to reach
    ``min_words``. The filter's two arrays of positions are broadcast against each other.
    """
    edit_rate = 1 - min_identity + _EPSILON
    far = min_words - seed_words
    near = (far + 1) // 2
    near_bitmaps, far_bitmaps = (
        [MultisetBitmaps(side[:radius]) for side in sides] for radius in (near, far)
    )
    min_skewed_overlap = far - int(edit_rate * min_words)
    min_balanced_overlap = 2 * near - int(edit_rate * (far + min_words))
    min_overlap_to_extend = far - max_allowed_edits(far, min_identity)

    def filter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        far_before, far_after = (
            bitmaps.most_in_common(left, right) for bitmaps in far_bitmaps
        )
        can_extend = np.maximum(far_before, far_after) >= min_overlap_to_extend
        candidates = np.flatnonzero(
            can_extend | (far_before + far_after >= min_skewed_overlap)
        )
        candidates = np.unravel_index(candidates, can_extend.shape)
        pairs = np.stack(
            [positions[candidates] for positions in np.broadcast_arrays(left, right)]
        )
        before, after = (bitmaps.most_in_common(*pairs) for bitmaps in near_bitmaps)
        skewed_overlap = np.maximum(
            before + far_after[candidates], far_before[candidates] + after
        )
        passes = (skewed_overlap >= min_skewed_overlap) | (
            before + after >= min_balanced_overlap
        )
        return pairs[:, passes | can_extend[candidates]]

    return filter_pairs


def build_repeat_run_prefilter(
    sides: np.ndarray,
    run_words: np.ndarray,
    run_lengths: np.ndarray,
    min_words: int,
    min_identity: float,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Like :func:`build_length_prefilter`, for all seeds of two runs of a repeated word at once.

    Either a passage matches on the repeated word alone, or the runs share another word on one of
    their ``sides``, and all other words before it are edits. Each word close enough to the run to
    qualify sets a bit in three masks, all of which must overlap.
    """
    edit_rate = 1 - min_identity + _EPSILON
    max_edits = edit_rate * (2 * sides.shape[1] + min_words)
    repeat_counts = run_lengths + (sides == run_words).sum(axis=(0, 1))
    edit_budget = (edit_rate / min_identity * repeat_counts).astype(np.int32)
    edits, max_extension = np.zeros((2, 2, len(run_lengths)), np.int32)
    masks = np.zeros((3, 2, len(run_lengths)), np.uint64)
    for prefix_len, codes in enumerate(sides.swapaxes(0, 1), 1):
        is_mismatch = codes != run_words
        max_extension[~is_mismatch & (edits <= edit_budget)] = prefix_len
        eligible = (is_mismatch & (codes != 0) & (edits <= max_edits)).astype(np.uint64)
        masks |= eligible << (np.stack([codes, codes >> 5, codes >> 10]) & 63)
        edits += is_mismatch
    has_min_repeats = repeat_counts >= min_words - int(edit_rate * min_words)
    has_min_length = has_min_repeats & (
        run_lengths + max_extension.sum(axis=0) >= min_words
    )

    def filter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = masks.take(left, axis=2) & masks.take(right, axis=2) != 0
        passes = overlap.all(axis=0).any(axis=0) | (
            has_min_length[left] & has_min_repeats[right]
        )
        return np.stack([left[passes], right[passes]])

    return filter_pairs


def can_extend_through_flank(
    flanks: np.ndarray, source_flanks: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Check whether a passage could span a seed's flank, for each seed offset within a match.

    Each pair of rows holds the words next to a match, nearest first; a seed's flank has the same
    width. Spanning it requires a common subsequence of all the words except one per edit. The
    edit limit is that of a passage of ``min_words`` or of an extension, whichever is greater.
    Code 0 is padding, and code collisions can only cause false positives.
    """
    num_rows, width = flanks.shape
    edit_rate = 1 - min_identity + _EPSILON
    max_edits = int(
        max(edit_rate * min_words, edit_rate * (width - 1) + _SLACK_EDITS + 1)
    )
    source = np.ascontiguousarray(source_flanks.T)
    lcs = np.zeros((width + 1, num_rows), np.min_scalar_type(width))
    can_extend = np.ones((width + 1, num_rows), bool)
    for prefix_len, word in enumerate(np.ascontiguousarray(flanks.T), 1):
        np.maximum(lcs[1:], lcs[:-1] + ((source == word) & (word != 0)), out=lcs[1:])
        for previous, current in pairwise(lcs):
            np.maximum(previous, current, out=current)
        can_extend[width - prefix_len] = lcs[prefix_len] >= max(
            prefix_len - max_edits, 0
        )
    return can_extend


def edit_distance(
    left: Sequence[int], right: Sequence[int], limit: float
) -> int | None:
    """Return the word-level Levenshtein distance, or None if it exceeds ``limit``."""
    if abs(len(left) - len(right)) > limit or len(set(left).difference(right)) > limit:
        return None
    for edits, wavefront in _iter_wavefronts(left, right, (0, 0)):
        if edits > limit:
            return None
        if wavefront.get(len(right) - len(left)) == len(left):
            return edits


def _find_best_extension(
    words: Sequence[int],
    source: Sequence[int],
    origin: tuple[int, int],
    edit_rate: float,
) -> tuple[int, int, int]:
    """Return the (length, source length, edits) of the best alignment starting at ``origin``."""
    if not any(_iter_candidate_ends(words, source, origin, edit_rate)):
        return 0, 0, 0
    *_, best = _iter_extensions(words, source, origin, edit_rate)
    return best


def _iter_candidate_ends(
    words: Sequence[int],
    source: Sequence[int],
    origin: tuple[int, int],
    edit_rate: float,
) -> Iterator[int]:
    """Yield every non-zero length in ``words`` that :func:`_iter_extensions` could produce.

    An alignment deviates from its diagonal by at most its edit limit, so a word with no match in
    that band of the source is an edit.
    """
    start, source_start = origin
    if start == len(words) or source_start == len(source):
        return
    min_edits = int(words[start] != source[source_start])
    edits = 0
    for offset in range(len(words) - start):
        edit_budget = edit_rate * (offset + 1)
        band = int(edit_budget) + _SLACK_EDITS + 1
        low = source_start + offset - band if offset > band else source_start
        if words[start + offset] not in source[low : source_start + offset + band + 1]:
            edits += 1
            if edits > band:
                return
        if edit_budget > (edits or min_edits):
            yield offset + 1


def _iter_extensions(
    words: Sequence[int],
    source: Sequence[int],
    origin: tuple[int, int],
    edit_rate: float,
) -> Iterator[tuple[int, int, int]]:
    """Yield alignments from ``origin`` with increasing scores, starting with the empty one."""
    yield 0, 0, 0
    best_score, (start, source_start) = 0.0, origin
    for edits, wavefront in _iter_wavefronts(words, source, origin):
        for diagonal, offset in list(wavefront.items()):
            length = offset - start
            source_length = offset + diagonal - source_start
            score = (
                edit_rate * (length if length < source_length else source_length)
                - edits
            )
            if score > best_score:
                best_score = score
                yield length, source_length, edits
            elif score < best_score - _SLACK_EDITS:
                del wavefront[diagonal]
        if not wavefront:
            return


def _iter_wavefronts(
    words: Sequence[int], source: Sequence[int], origin: tuple[int, int]
) -> Iterator[tuple[int, dict[int, int]]]:
    """Yield each edit count with the furthest offset in ``words`` per diagonal (Ukkonen, 1985).

    The caller may prune diagonals by deleting them from the yielded dict.
    """
    wavefront = {origin[1] - origin[0]: origin[0]}
    size = len(words)
    source_size = len(source)
    for edits in count():
        for diagonal, offset in wavefront.items():
            stop = size if size + diagonal < source_size else source_size - diagonal
            while offset < stop and words[offset] == source[offset + diagonal]:
                offset += 1
            wavefront[diagonal] = offset
        yield edits, wavefront
        next_wavefront = {}
        for diagonal, offset in wavefront.items():
            source_has_next = offset + diagonal < source_size
            if offset < size:
                if source_has_next and next_wavefront.get(diagonal, -1) <= offset:
                    next_wavefront[diagonal] = offset + 1
                if next_wavefront.get(diagonal - 1, -1) <= offset:
                    next_wavefront[diagonal - 1] = offset + 1
            if source_has_next and next_wavefront.get(diagonal + 1, -1) < offset:
                next_wavefront[diagonal + 1] = offset
        wavefront = next_wavefront
