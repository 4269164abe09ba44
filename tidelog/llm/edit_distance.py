"""Hashing and measuring edit distance, for use inside tasks.

The CGK embedding walks along a string, writing out the current character at every step and moving
on only if a coin, tossed for that step and character, says so (Chakraborty, Goldenberg and Koucký,
2016). After an edit the walks over two strings soon fall into step again, so few edits become a
small Hamming distance, which sampling a few places of the embedding can detect.
"""

import numpy as np

from tidelog.llm.text import mix64

# Each walk is hashed into so many tables, by so many sampled places of its embedding.
_TABLES_PER_WALK = 8
_POSITIONS_PER_TABLE = 8

# The number of walks is worked out by trying this many on this many edited copies.
_TRIAL_WALKS = 48
_TRIAL_COPIES = 200


def compute_lsh_keys(windows: np.ndarray, walks: int) -> np.ndarray:
    """The LSH keys of equally long windows of code points, by window, walk and table.

    Equal windows have equal keys. The code point 0 pads a window, and a walk stays on it for good.
    """
    count, width = windows.shape
    steps = 2 * width
    random = np.random.default_rng(width)
    sampled_at: list[list[int]] = [[] for _ in range(steps)]
    for table in range(_TABLES_PER_WALK):
        for step in random.integers(steps, size=_POSITIONS_PER_TABLE):
            sampled_at[step].append(table)
    factors = random.integers(1 << 64, size=steps, dtype=np.uint64)
    coins = random.integers(1 << 32, size=(walks, steps), dtype=np.uint32).T | 1

    symbols = (
        mix64(np.pad(windows, ((0, 0), (0, 1))).astype(np.uint64))
        .astype(np.uint32)
        .ravel()
    )
    places = np.repeat(np.arange(count)[:, None] * (width + 1), walks, axis=1)
    keys = np.zeros((_TABLES_PER_WALK, count, walks), np.uint64)
    for step in range(steps):
        written = symbols.take(places)
        for table in sampled_at[step]:
            keys[table] += written * factors[step]
        written *= coins[step]
        places += written >> 31
    table_salts = mix64(np.arange(walks * _TABLES_PER_WALK, dtype=np.uint64))
    return keys.transpose(1, 2, 0) + table_salts.reshape(walks, _TABLES_PER_WALK)


def estimate_num_walks(
    strings: list[np.ndarray], width: int, edit_rate: float, recall: float
) -> int:
    """The fewest walks at which `recall` of the strings' edited copies share a key with them.

    The embedding's worst case is far too gloomy to go by, so the chance per walk is measured, on
    copies with as many edits as are allowed, at random places.
    """
    random = np.random.default_rng(width)
    originals = [strings[i] for i in random.integers(len(strings), size=_TRIAL_COPIES)]
    copies = [
        _apply_random_edits(string, int(edit_rate * len(string)), random)
        for string in originals
    ]
    windows = np.array([np.resize(string, width) for string in originals + copies])
    keys = compute_lsh_keys(windows, _TRIAL_WALKS)
    hits = (keys[:_TRIAL_COPIES] == keys[_TRIAL_COPIES:]).any(axis=2).sum(axis=1)
    misses = 1 - np.maximum(hits, 0.5) / _TRIAL_WALKS
    walks = 1
    while np.mean(misses**walks) > 1 - recall:
        walks += 1
    return walks


def _apply_random_edits(
    string: np.ndarray, edits: int, random: np.random.Generator
) -> np.ndarray:
    """A copy with so many replaced, inserted or deleted characters."""
    copy = string.tolist()
    for place, source, kind in random.integers(
        [len(copy), len(copy), 3], size=(edits, 3)
    ):
        copy[place : place + (kind != 1)] = [string[source]] * int(kind != 2)
    return np.array(copy, string.dtype)


def find_closest_span(
    pattern: str, text: str, most_edits: int
) -> tuple[int, int, int] | None:
    """The distance, start and end of the part of a text that is fewest edits from the pattern.

    Of equally close parts it is the one that ends first, and then the shortest. None if it takes
    more than `most_edits`.
    """
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    distance, end = _find_closest_end(pattern, text)
    if distance > most_edits:
        return None
    _, length = _find_closest_end(
        pattern[::-1], text[:end][::-1][: len(pattern) + distance]
    )
    return distance, end - length, end


def _find_closest_end(pattern: str, text: str) -> tuple[int, int]:
    """The least distance to any part of the text, and where it is first reached.

    A column of the edit table is held as two bit sets, of the cells that are one more and one less
    than the cell above (Myers, "A fast bit-vector algorithm for approximate string matching").
    """
    places: dict[str, int] = {}
    for place, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << place
    all_rows = (1 << len(pattern)) - 1
    last_row = 1 << (len(pattern) - 1)
    rises, falls, distance = all_rows, 0, len(pattern)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        equal = places.get(char, 0)
        unchanged = (((equal & rises) + rises) ^ rises) | equal | falls
        grows = falls | ~(unchanged | rises)
        shrinks = rises & unchanged
        distance += bool(grows & last_row) - bool(shrinks & last_row)
        if distance < best[0]:
            best = (distance, end)
        falls = (grows << 1) & unchanged & all_rows
        rises = ((shrinks << 1) | ~((grows << 1) | unchanged)) & all_rows
    return best
