"""Generate deliberately corrupted copies of synthetic strings for fuzz tests."""

from __future__ import annotations

import random


def generate_mutations(seeds, fragments, count):
    """Return the seeds plus copies with a few random insertions, deletions or substitutions."""
    rng, mutations = random.Random(3), set(seeds)
    while len(mutations) < count:
        value = rng.choice(seeds)
        for _ in range(rng.choice([1, 1, 2, 3])):
            index = rng.randrange(len(value) + 1)
            value = (
                value[:index]
                + rng.choice(["", *fragments])
                + value[index + rng.randrange(2) :]
            )
        mutations.add(value)
    return sorted(mutations)
