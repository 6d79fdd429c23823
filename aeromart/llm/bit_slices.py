"""Bit-sliced Hamming search: each word operation compares a fingerprint against a block of 64 others."""

from collections.abc import Iterator

import numpy as np

from aeromart.llm.batches import concat_aranges, chunk_ranges

LANES = 64
PLANES_BETWEEN_CHECKS = 8
BLOCKS_PER_BATCH = 1 << 13

_ALL_LANES_MASK = ~np.uint64(0)
_LOW_LANE_MASKS = np.array(
    [(1 << n_lanes) - 1 for n_lanes in range(LANES + 1)], np.uint64
)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack every 64 bits along the last axis into a word."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < ends[i]`` with a Hamming distance of at most ``radius``."""
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES))).T
    )
    first_block = np.arange(1, len(fingerprints) + 1) // LANES
    block_counts = (ends - 1) // LANES - first_block + 1
    for start, stop in chunk_ranges(block_counts, BLOCKS_PER_BATCH):
        probe = np.repeat(np.arange(start, stop), block_counts[start:stop])
        block = first_block[probe] + concat_aranges(block_counts[start:stop])
        masks = _lane_mask_before(ends[probe], block) & ~_lane_mask_before(
            probe + 1, block
        )
        match_indices, masks = _match_within_radius(
            planes, fingerprints[probe], block, masks, radius
        )
        row, lane = np.nonzero(unpack_bits(masks))
        yield probe[match_indices[row]], block[match_indices[row]] * LANES + lane


def _lane_mask_before(position: np.ndarray, block: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[np.clip(position - block * LANES, 0, LANES)]


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probes within ``radius`` of an active lane in their block, and masks of those lanes.

    ``masks`` selects the active lanes. Each word in ``counter_bits[k]`` holds bit ``k`` of 64 distance counters.
    The counters are initialized to overflow as soon as the distance exceeds the radius, which clears their lane.
    Blocks with no active lanes are pruned.
    """
    width = max(radius.bit_length(), 1)
    offset = (1 << width) - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES_MASK if offset >> k & 1 else 0, np.uint64)
        for k in range(width)
    ]
    indices = np.arange(len(probes))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ ((probes >> p) & 1) * _ALL_LANES_MASK
            for p in (plane, plane + 1)
        )
        # A carry-save adder sums two bit planes at once and propagates a single carry.
        half_sum = diff_a ^ diff_b
        counter_bits[0], carry = counter_bits[0] ^ half_sum, (diff_a & diff_b) | (
            counter_bits[0] & half_sum
        )
        for k in range(1, width):
            counter_bits[k], carry = counter_bits[k] ^ carry, counter_bits[k] & carry
        masks = masks & ~carry
        if (plane + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(masks)
            indices, probes, blocks, masks, *counter_bits = (
                a[active] for a in (indices, probes, blocks, masks, *counter_bits)
            )
            if not len(active):
                break
    return indices, masks
