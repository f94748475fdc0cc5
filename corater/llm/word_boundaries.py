r"""Vectorized word boundary detection for a byte-level pre-tokenizer, equivalent to the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Words are runs of one character class. The last whitespace character before a word is split from its run and, if it is
a space, prefixed to that word. An apostrophe that starts a word is grouped with a following English contraction suffix.
"""

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _WHITE = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}


class WordSplitter:
    """Finds word boundaries, looking up and caching character classes from ``tokenizers`` to match its Unicode version."""

    def __init__(self):
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        self._library = ByteLevel(add_prefix_space=False)

    def word_starts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the byte offsets where words start in UTF-8 ``data``. No rule crosses an offset in ``boundaries``."""
        offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        classes = self._classify(code_points)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[[0, -1]] = is_boundary[offsets.searchsorted(boundaries)] = True

        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        is_last_whitespace = (
            (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_boundary[1:-1]
        )
        is_start[:-2] |= is_last_whitespace
        is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTION_SUFFIXES:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + i]]
                matches = matches[code_points[matches + i] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return offsets[is_start[:-1]]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes[code_points]
        is_unknown = classes == _UNKNOWN
        for code in np.unique(code_points[is_unknown]).tolist():
            splits = {
                char_class: self._library.pre_tokenize_str(example + chr(code))
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            }
            self._classes[code] = next(
                (char_class for char_class in splits if len(splits[char_class]) == 1),
                _WHITE,
            )
        classes[is_unknown] = self._classes[code_points[is_unknown]]
        return classes
