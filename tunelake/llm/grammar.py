"""Re-Pair compression of token ids, based on Larsson and Moffat, "Off-line Dictionary-based Compression" (2000).

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. The original algorithm replaces one pair at
a time, most frequent first. Here each round replaces many pairs, resolving overlaps in favour of the more frequent one.
"""

import functools
import struct
from dataclasses import dataclass

import numpy as np

from tunelake.llm.arrays import lengths_to_offsets, positions_within_runs

# Storing a rule costs about three symbols, and each use of it saves one.
_MIN_PAIR_COUNT = 4
# Stop after a round that shortens the sequence by less than this fraction.
_MIN_GAIN = 0.02
_HEADER_FORMAT = "<4sIII"
_MAGIC = b"RPR1"


@dataclass(frozen=True)
class Grammar:
    """Token ids compressed into a shorter sequence of `symbols`.

    A symbol below `first_rule` is a terminal (a token id). Symbol `first_rule + i` is a nonterminal for the pair
    `rules[i]`, and expands to `rule_lengths[i]` ids in total.
    """

    first_rule: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, tokens: np.ndarray) -> "Grammar":
        """Build a grammar from a sequence of token ids."""
        symbols = tokens.astype(np.uint32)
        first_rule = int(symbols.max(initial=0)) + 1
        rules = [np.empty((0, 2), np.uint32)]
        lengths = np.ones(first_rule, np.uint32)
        while len(symbols) >= 2 * _MIN_PAIR_COUNT:
            positions, counts = _find_replacement_positions(symbols, len(lengths))
            first_positions = positions[lengths_to_offsets(counts)[:-1]]
            rules.append(
                np.column_stack(
                    [symbols[first_positions], symbols[first_positions + 1]]
                )
            )
            symbols[positions] = np.arange(
                len(lengths), len(lengths) + len(counts), dtype=np.uint32
            ).repeat(counts)
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[1:][positions] = False
            symbols = symbols.compress(keep_mask)
            lengths = np.concatenate(
                [lengths, lengths[rules[-1]].sum(axis=1, dtype=np.uint32)]
            )
            if len(positions) < _MIN_GAIN * len(symbols):
                break
        return cls(first_rule, np.concatenate(rules), lengths[first_rule:], symbols)

    @functools.cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.first_rule, np.int64), self.rule_lengths])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in [`start`, `stop`), using rule lengths to expand only the symbols in that range."""
        offsets = lengths_to_offsets(self._lengths[self.symbols])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.symbols[first:last]
        positions = offsets[first:last] - offsets[first]
        tokens = np.empty(offsets[last] - offsets[first], np.uint32)
        while len(symbols):
            tokens[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= self.first_rule)
            left, right = self.rules.take(
                symbols[nonterminal_idx] - self.first_rule, axis=0
            ).T
            positions = positions[nonterminal_idx]
            symbols = np.concatenate([left, right])
            positions = np.concatenate([positions, positions + self._lengths[left]])
        return tokens[start - offsets[first] : stop - offsets[first]]

    def to_bytes(self) -> bytes:
        """Serialize as `RPR1`, three uint32s (`first_rule`, rule and symbol counts), then packed rules, lengths, symbols."""
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self.first_rule, len(self.rules), len(self.symbols)
        )
        return b"".join(
            [
                header,
                *map(_pack_bits, (self.rules.ravel(), self.rule_lengths, self.symbols)),
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialize the output of `to_bytes`."""
        magic, first_rule, rule_count, symbol_count = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        if magic != _MAGIC:
            raise ValueError("these bytes are no token grammar")
        rules, rest = _unpack_bits(
            np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT)),
            2 * rule_count,
        )
        rule_lengths, rest = _unpack_bits(rest, rule_count)
        return cls(
            first_rule,
            rules.reshape(-1, 2),
            rule_lengths,
            _unpack_bits(rest, symbol_count)[0],
        )


def _find_frequent_pairs(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of all pairs frequent enough for a rule, grouped by pair, and the count of each pair."""
    pairs = symbols[:-1] * np.int64(alphabet_size)
    pairs += symbols[1:]
    position_bits = len(pairs).bit_length()
    if alphabet_size**2 << position_bits < 2**63:
        # Sorting keys with the position packed into the low bits is several times faster than argsort.
        order = pairs << position_bits
        order |= np.arange(len(pairs))
        order.sort()
        np.right_shift(order, position_bits, out=pairs)
    else:
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
    # In sorted order, a frequent pair appears as a run of entries that equal the entry `lookahead` positions later.
    lookahead = _MIN_PAIR_COUNT - 1
    run_bounds = np.flatnonzero(
        np.diff(pairs[:-lookahead] == pairs[lookahead:], prepend=False, append=False)
    )
    starts = run_bounds[::2]
    counts = run_bounds[1::2] - run_bounds[::2] + lookahead
    return (
        order[starts.repeat(counts) + positions_within_runs(counts)]
        & (2**position_bits - 1),
        counts,
    )


def _find_replacement_positions(
    symbols: np.ndarray, alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping positions of frequent pairs, grouped by pair, and the count of each pair."""
    positions, counts = _find_frequent_pairs(symbols, alphabet_size)
    frequency = np.zeros(len(symbols) + 1, np.int32)
    frequency[1:][positions] = counts.astype(np.int32).repeat(counts)
    prev_freq = frequency[:-2]
    curr_freq = frequency[1:-1]
    next_freq = frequency[2:]
    is_selected = (curr_freq > 0) & (curr_freq >= prev_freq) & (curr_freq >= next_freq)

    # Break ties between adjacent pairs, as in a repeated passage or a run of one id, by dropping every second pair.
    tied = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    run_starts = np.maximum.accumulate(np.where(np.diff(tied, prepend=-1) > 1, tied, 0))
    is_selected[tied[(tied - run_starts) % 2 == 0]] = False

    selected_idx = np.flatnonzero(is_selected[positions])
    selected_counts = np.diff(np.searchsorted(selected_idx, lengths_to_offsets(counts)))
    is_frequent = selected_counts >= _MIN_PAIR_COUNT
    return (
        positions[selected_idx[is_frequent.repeat(selected_counts)]],
        selected_counts[is_frequent],
    )


def _pack_bits(values: np.ndarray) -> bytes:
    """Pack values as a one-byte bit width, a byte plane per full 8 bits of width, and a bit plane per remaining bit."""
    width = int(values.max(initial=0)).bit_length()
    aligned_width = width - width % 8
    planes = [
        (values >> shift).astype(np.uint8) for shift in range(0, aligned_width, 8)
    ]
    planes += [
        np.packbits((values >> shift).astype(np.uint8) & 1)
        for shift in range(aligned_width, width)
    ]
    return b"".join([bytes([width]), *planes])


def _unpack_bits(data: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack `count` values and return them with the remaining data."""
    width = int(data[0])
    data = data[1:]
    values = np.zeros(count, np.uint32)
    aligned_width = width - width % 8
    bit_plane_bytes = -(-count // 8)
    for shift in range(0, aligned_width, 8):
        values |= data[:count].astype(np.uint32) << shift
        data = data[count:]
    for shift in range(aligned_width, width):
        values |= (
            np.unpackbits(data[:bit_plane_bytes], count=count).astype(np.uint32)
            << shift
        )
        data = data[bit_plane_bytes:]
    return values, data
