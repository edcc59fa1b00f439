"""SuperMinHash signatures (Ertl, 2017).

Each set element permutes the signature's slots and generates the candidate ``rank + fraction`` for
the slot at each rank. Each slot keeps its minimum. One element rarely sets many minimums, so the
similarity estimate has lower variance than with independent hashes. Once every slot is filled,
higher ranks cannot lower it and iteration stops early, so a large set costs one step per element.
"""

import numpy as np

from kindred.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, generate_seeds

EMPTY_SLOT = np.iinfo(np.uint64).max
FRACTION_BITS = 44
MAX_SLOTS = 1 << 12


def compute_signatures(sets: Ragged, num_slots: int) -> np.ndarray:
    """Return ``num_slots`` values per set of hashes. Empty sets get ``EMPTY_SLOT`` in every slot."""
    if not 0 < num_slots <= MAX_SLOTS:
        raise ValueError(f"A signature has 1 to {MAX_SLOTS} slots.")
    signatures = np.full((len(sets.lengths), num_slots), EMPTY_SLOT)
    elements = sets.values
    set_indices = np.repeat(np.arange(len(signatures)), sets.lengths)
    # One Fisher-Yates shuffle per element. Entry i stores slot XOR i, so zeros are the identity.
    permutations = np.zeros(
        len(elements) * num_slots, np.min_scalar_type(num_slots - 1)
    )
    offsets = np.arange(len(elements)) * num_slots
    for rank, seed in enumerate(generate_seeds(num_slots)):
        hashes = mix64(elements + seed)
        swap_indices = rank + (hashes >> FRACTION_BITS).view(np.int64) % (
            num_slots - rank
        )
        target_slots = permutations[offsets + swap_indices] ^ swap_indices
        permutations[offsets + swap_indices] = permutations[offsets + rank] ^ (
            swap_indices ^ rank
        )
        candidates = hashes % (1 << FRACTION_BITS) + (rank << FRACTION_BITS)
        np.minimum.at(
            signatures.ravel(), set_indices * num_slots + target_slots, candidates
        )

        is_active = (signatures == EMPTY_SLOT).any(axis=1)[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        offsets = offsets[is_active]
        if not len(elements):
            break
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal bands and return an LSH bucket key per band."""
    keys = np.tile(generate_seeds(num_bands), (len(signatures), 1))
    for row in np.moveaxis(signatures.reshape(len(signatures), num_bands, -1), 2, 0):
        keys = mix64(keys * GOLDEN_GAMMA + row)
    return keys.view(np.int64)
