"""A static, interleaved range asymmetric numeral system (rANS) codec (Duda 2013; Giesen 2014).

A block's symbols are assigned round-robin to ``LANES`` coder states that share one stream of 32-bit words.
Every ``SEGMENT`` symbols a checkpoint records the states, the stream offset and a checksum, so each
segment can be decoded and verified independently. Encoding is vectorised across all lanes of multiple
blocks, and decoding across all lanes of multiple segments.

A block is stored as a frame of little-endian fields: ``HEADER``, one ``CHECKPOINT`` per segment, the
words, and a CRC-32 of the preceding bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from formbook.llm.arrays import lengths_to_offsets

LANES = 32
SEGMENT_STEPS = 512
SEGMENT = LANES * SEGMENT_STEPS
SCALE_BITS = 20

MAGIC = b"rAN1"
HEADER = struct.Struct("<4sQ")
CHECKPOINT = np.dtype([("states", "<u8", LANES), ("word", "<u4"), ("crc32", "<u4")])

# Renormalisation keeps each state between this bound and 2**32 times this bound.
_STATE_LOWER_BOUND = 2**31


class CorruptBlock(ValueError):
    """Raised when a frame is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Symbol frequencies normalised to a total of ``2**SCALE_BITS`` slots."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = lengths_to_offsets(frequencies.astype(np.int64))[:-1].astype(
            np.uint64
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Reserve one slot per observed symbol and allocate the rest in proportion to the counts."""
        is_observed = counts > 0
        remaining_slots = 2**SCALE_BITS - int(is_observed.sum())
        if remaining_slots < 0:
            raise ValueError(f"a table holds at most {2**SCALE_BITS} different symbols")
        bounds = np.rint(
            lengths_to_offsets(counts) / max(counts.sum(), 1) * remaining_slots
        ).astype(np.int64)
        return cls(is_observed + np.diff(bounds))

    @cached_property
    def symbol_of_slot(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbols, self.frequencies.astype(np.int64))


def encode(blocks: Sequence[np.ndarray], table: FrequencyTable) -> list[bytes]:
    """Encode each block of symbols as one frame. Blocks must be non-empty."""
    grid = np.concatenate(
        [np.pad(block, (0, -len(block) % LANES), "edge") for block in blocks]
    ).reshape(-1, LANES)
    if not (table.frequencies > 0)[grid].all():
        raise ValueError("a symbol is missing from the frequency table")
    steps = np.array([-(-len(block) // LANES) for block in blocks])
    row_offsets = lengths_to_offsets(steps)
    segment_offsets = lengths_to_offsets(-(-steps // SEGMENT_STEPS))
    words, is_emitted, states = _encode_grid(
        grid, steps, row_offsets, segment_offsets, table
    )

    frames = []
    for block_idx, block in enumerate(blocks):
        rows = slice(row_offsets[block_idx], row_offsets[block_idx + 1])
        checkpoints = np.zeros(
            segment_offsets[block_idx + 1] - segment_offsets[block_idx], CHECKPOINT
        )
        checkpoints["states"] = states[
            segment_offsets[block_idx] : segment_offsets[block_idx + 1]
        ]
        checkpoints["word"] = lengths_to_offsets(is_emitted[rows].sum(axis=1))[
            :-1:SEGMENT_STEPS
        ]
        checkpoints["crc32"] = [
            _checksum(block[start : start + SEGMENT])
            for start in range(0, len(block), SEGMENT)
        ]
        body = (
            HEADER.pack(MAGIC, len(block))
            + checkpoints.tobytes()
            + words[rows][is_emitted[rows]].tobytes()
        )
        frames.append(body + zlib.crc32(body).to_bytes(4, "little"))
    return frames


def decode(
    frames: Sequence[bytes], table: FrequencyTable, segments: slice = slice(None)
) -> np.ndarray:
    """Decode, verify and concatenate the frames' symbols, optionally reading only the given ``segments`` of each."""
    lengths, checkpoints, streams = zip(*map(_parse_frame, frames), strict=True)
    stream_starts = lengths_to_offsets(np.array([len(stream) for stream in streams]))
    cursors = np.concatenate(
        [
            ckpts["word"][segments] + start
            for ckpts, start in zip(checkpoints, stream_starts)
        ]
    )
    selected_ckpts = np.concatenate([ckpts[segments] for ckpts in checkpoints])
    counts = np.concatenate([segment_lengths[segments] for segment_lengths in lengths])

    grids = _decode_segments(
        selected_ckpts["states"],
        cursors,
        -(-counts // LANES),
        np.concatenate(streams),
        table,
    )
    symbols = [grid.ravel()[:count] for grid, count in zip(grids, counts, strict=True)]
    if [_checksum(segment) for segment in symbols] != selected_ckpts["crc32"].tolist():
        raise CorruptBlock("decoded symbols do not match their checksum")
    return np.concatenate(symbols)


def _encode_grid(
    grid: np.ndarray,
    steps: np.ndarray,
    row_offsets: np.ndarray,
    segment_offsets: np.ndarray,
    table: FrequencyTable,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode in reverse order. Return one word per symbol, a mask of emitted words, and the checkpoint states."""
    longest_first = np.argsort(-steps)
    active_counts = np.searchsorted(-steps[longest_first], -np.arange(steps.max()))
    states = np.full((len(steps), LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(grid.shape, "<u4")
    is_emitted = np.empty(grid.shape, bool)
    checkpoint_states = np.empty((segment_offsets[-1], LANES), np.uint64)
    for step in reversed(range(steps.max())):
        active_blocks = longest_first[: active_counts[step]]
        rows = row_offsets[active_blocks] + step
        state = states[: len(active_blocks)]
        symbols = grid[rows].astype(np.intp)
        frequency = table.frequencies[symbols]
        words[rows] = state
        is_emitted[rows] = needs_renorm = state >= frequency << (63 - SCALE_BITS)
        quotient, remainder = np.divmod(
            np.where(needs_renorm, state >> 32, state), frequency
        )
        state[:] = (quotient << SCALE_BITS) + remainder + table.starts[symbols]
        if step % SEGMENT_STEPS == 0:
            checkpoint_states[
                segment_offsets[active_blocks] + step // SEGMENT_STEPS
            ] = state
    return words, is_emitted, checkpoint_states


def _decode_segments(
    states: np.ndarray,
    cursors: np.ndarray,
    steps: np.ndarray,
    words: np.ndarray,
    table: FrequencyTable,
) -> np.ndarray:
    """Decode segments in lockstep into a (segment, step, lane) array. Shorter segments end in arbitrary padding."""
    symbols = np.empty((len(steps), steps.max(), LANES), "<u4")
    words = np.append(words, np.uint32(0))
    for step in range(steps.max()):
        slots = states & (2**SCALE_BITS - 1)
        symbols[:, step] = decoded = table.symbol_of_slot[slots.view(np.int64)].astype(
            np.intp
        )
        states = (
            table.frequencies[decoded] * (states >> SCALE_BITS)
            + slots
            - table.starts[decoded]
        )
        needs_renorm = states < _STATE_LOWER_BOUND
        words_consumed = np.cumsum(needs_renorm, axis=1)
        next_words = words.take(cursors[:, None] + words_consumed - 1, mode="clip")
        states = np.where(needs_renorm, states << 32 | next_words, states)
        cursors = cursors + words_consumed[:, -1]
    return symbols


def _parse_frame(frame: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Validate a frame and return its segment lengths, checkpoints and words."""
    body = memoryview(frame)[:-4]
    if not frame.startswith(MAGIC) or zlib.crc32(body) != int.from_bytes(
        frame[-4:], "little"
    ):
        raise CorruptBlock("a frame does not match its checksum")
    _, num_symbols = HEADER.unpack_from(body)
    lengths = np.minimum(num_symbols - np.arange(0, num_symbols, SEGMENT), SEGMENT)
    checkpoints = np.frombuffer(body, CHECKPOINT, len(lengths), HEADER.size)
    return (
        lengths,
        checkpoints,
        np.frombuffer(body, "<u4", offset=HEADER.size + checkpoints.nbytes),
    )


def _checksum(symbols: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(symbols, "<u4"))
