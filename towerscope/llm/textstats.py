"""Surface statistics of whole texts, shared by the quality operators."""

from __future__ import annotations

import numpy as np

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_upper_words", "n_adjacent_repeats", "n_distinct_words", "n_lines", "n_marks")


def repeated_window_words(words: np.ndarray, width: int) -> int:
    """How many words lie in a ``width``-word window that occurs twice or more."""
    count = len(words) - width + 1
    if count < 2:
        return 0
    windows = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(width):
            windows = (windows ^ words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
            windows ^= windows >> np.uint64(29)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(count, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return int((np.cumsum(change)[:-1] > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """STATISTICS of one text, with words split at ASCII white space; null has no words."""
    words = text.encode().split() if text else []
    if not words:
        return (0,) * len(STATISTICS)
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(codes, 5),
        sum(map(bytes.isupper, words)),
        int((codes[1:] == codes[:-1]).sum()),
        len(set(words)),
        len(lines),
        sum(map(text.count, ".!?")),
    )
