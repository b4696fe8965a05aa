"""Locality-sensitive hashing for edit distance (Chakraborty, Goldenberg and Koucký, 2016).

The CGK embedding is a random walk over a sequence. Each step emits the current symbol, and a hash
of the step and that symbol decides whether to advance. Walks over two similar sequences realign
after each edit, so their embeddings have a small Hamming distance. An LSH key hashes a few sampled
positions of an embedding.
"""

from dataclasses import dataclass

import numpy as np

# Two walks rarely realign after many edits, so longer passages are hashed in segments.
MAX_WINDOW = 48

_KEYS_PER_WALK, _SAMPLES_PER_KEY = 8, 3

# A walk averages two steps per symbol. Later positions are mostly padding and aren't sampled.
_STEPS_PER_SYMBOL = 1.5

_TRIALS, _MAX_WALKS = 400, 512


@dataclass(frozen=True)
class Walks:
    """Independent CGK embeddings, each with several sets of sample positions."""

    coins: (
        np.ndarray
    )  # (step, walk): odd multiplier; the product's sign decides whether to advance
    places: (
        np.ndarray
    )  # (walk, key, sample): position as a fraction of the embedding length
    weights: (
        np.ndarray
    )  # (walk, key, sample): odd multiplier that hashes the sample into its key

    @classmethod
    def draw(cls, count: int, seed: int) -> "Walks":
        """Generate ``count`` random walks."""
        rng = np.random.default_rng(seed)
        shape = (count, _KEYS_PER_WALK, _SAMPLES_PER_KEY)
        num_steps = int(MAX_WINDOW * _STEPS_PER_SYMBOL)
        return cls(
            _random_odd_ints(rng, (num_steps, count)),
            rng.random(shape),
            _random_odd_ints(rng, shape),
        )

    @classmethod
    def for_recall(cls, edit_rate: float, recall: float, seed: int) -> "Walks":
        """Generate enough walks to reach the target recall at the given edit rate.

        Recall is the probability that a window shares a key with a copy that has the maximum
        allowed edits. It is estimated from random sequences and edits across window sizes.
        """
        rng = np.random.default_rng(seed)
        sizes = rng.integers(1, MAX_WINDOW + 1, _TRIALS)
        sizes = np.concatenate([sizes, np.full(_TRIALS, MAX_WINDOW)])
        originals = _random_odd_ints(rng, (len(sizes), 2 * MAX_WINDOW))
        edited = np.stack(
            [
                _apply_random_edits(row, size, max_allowed_edits(size, edit_rate), rng)
                for row, size in zip(originals, sizes, strict=True)
            ]
        )
        starts = np.arange(len(sizes)) * originals.shape[1]
        num_walks = 2
        while num_walks <= _MAX_WALKS:
            walks = cls.draw(num_walks, seed)
            original_keys = walks.keys(originals.ravel(), starts, starts + sizes, sizes)
            edited_keys = walks.keys(edited.ravel(), starts, starts + sizes, sizes)
            has_collision = (original_keys == edited_keys).any(axis=1)
            if has_collision.reshape(2, -1).mean(axis=1).min() >= recall:
                return walks
            num_walks += max(2, num_walks // 3)
        raise ValueError(
            f"a recall of {recall} is out of reach at an edit rate of {edit_rate}"
        )

    @property
    def windows_at_once(self) -> int:
        """The batch size, in windows, at which the embeddings take up 8 MB."""
        return max(1, 2**20 // self.coins.size)

    def keys(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Compute one row of LSH keys per window of ``symbols``, padding each to its size."""
        keys = np.empty((len(starts), self.places[..., 0].size), np.int64)
        for offset in range(0, len(starts), self.windows_at_once):
            batch = slice(offset, offset + self.windows_at_once)
            embeddings = self._embed(
                symbols, starts[batch], stops[batch], sizes[batch].max()
            )
            window, walk = np.indices(embeddings.shape[1:], sparse=True)
            positions = (
                self.places
                * (sizes[batch] * _STEPS_PER_SYMBOL).astype(int)[:, None, None, None]
            )
            samples = embeddings[
                positions.astype(int), window[..., None, None], walk[..., None, None]
            ]
            hashes = (
                ((samples + 1) * self.weights).sum(axis=3).reshape(len(samples), -1)
            )
            keys[batch] = hashes + sizes[batch, None]
        return keys

    def _embed(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray, max_size: int
    ) -> np.ndarray:
        """Compute embeddings of shape (step, window, walk), zero-padded past each window's end."""
        step_multipliers = self.coins[: int(max_size * _STEPS_PER_SYMBOL)]
        indices = starts[:, None] + np.arange(len(step_multipliers))
        padded = np.where(
            indices < stops[:, None], symbols.take(indices, mode="clip"), 0
        ).ravel()
        cursor = np.repeat(
            np.arange(len(starts))[:, None] * len(step_multipliers),
            step_multipliers.shape[1],
            axis=1,
        )
        embeddings = np.empty((len(step_multipliers), *cursor.shape), np.int64)
        for step, multipliers in enumerate(step_multipliers):
            embeddings[step] = padded[cursor]
            cursor += embeddings[step] * multipliers < 0
        return embeddings


def max_allowed_edits(size: int, edit_rate: float) -> int:
    """Return the maximum number of edits allowed for a sequence of the given size."""
    return int(size * edit_rate + 1e-9)


def _random_odd_ints(rng: np.random.Generator, shape: tuple[int, ...]) -> np.ndarray:
    return rng.integers(-(2**63), 2**63, shape) | 1


def _apply_random_edits(
    symbols: np.ndarray, size: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with random substitutions, insertions and deletions in ``symbols[:size]``."""
    edited = symbols.tolist()
    positions = np.sort(rng.choice(size, num_edits, replace=False))[::-1]
    edit_types = rng.integers(0, 3, num_edits)
    new_symbols = _random_odd_ints(rng, (num_edits,))
    for pos, edit_type, new_symbol in zip(
        positions, edit_types, new_symbols, strict=True
    ):
        edited[pos : pos + 1] = ([new_symbol], [new_symbol, edited[pos]], [])[edit_type]
    return np.resize(edited, len(symbols))
