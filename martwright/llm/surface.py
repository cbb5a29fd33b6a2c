"""Surface text features that need no tokenizer: basic counts and Unicode script detection."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from martwright.llm.hashing import code_points, mix64, utf8_bytes, window_hashes
from martwright.llm.texts import WHITE_SPACE

SURFACE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
# Unicode names of widely used scripts. Letters in all other scripts are grouped as "Other".
_SCRIPTS = (
    """Latin Cyrillic Greek Armenian Georgian Arabic Hebrew Ethiopic Devanagari Bengali
    Gurmukhi Gujarati Tamil Telugu Kannada Malayalam Sinhala Thai Lao Khmer Myanmar Tibetan Han
    Hiragana Katakana Hangul""".split()
)
_SCRIPT_NAMES = (None, *_SCRIPTS, "Other")
# All letters are in the first four Unicode planes.
_LETTER_CODE_POINT_LIMIT = 0x40000


def compute_surface_counts(
    texts: pa.Array, text_idx: np.ndarray, words: pa.DictionaryArray
) -> dict[str, np.ndarray]:
    """Compute per-text counts, given the words and the index of the text each belongs to.

    - ``n_words``: words.
    - ``word_chars``: code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in any trigram that occurs more than once.
    """
    word_ids = words.indices.to_numpy()

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, word_values, len(texts)).astype(np.int64)

    data, offsets = utf8_bytes(words.dictionary)
    symbol_cumsum = np.append(0, np.cumsum(np.isin(data, list(_SYMBOLS), kind="table")))
    return {
        "n_words": np.bincount(text_idx, minlength=len(texts)),
        "word_chars": sum_per_text(
            pc.utf8_length(words.dictionary).to_numpy()[word_ids]
        ),
        "n_symbols": sum_per_text(np.diff(symbol_cumsum[offsets])[word_ids]),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts.to_pylist()]
        ),
        "n_repeat_words": sum_per_text(_repeated_word_mask(text_idx, word_ids)),
    }


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script ID, with 0 for non-letters."""
    all_chars = "".join(map(chr, range(_LETTER_CODE_POINT_LIMIT)))
    script_table = np.zeros(_LETTER_CODE_POINT_LIMIT + 1, np.uint8)
    patterns = {"Other": r"\p{L}+"} | {
        name: rf"(?:(?=\p{{L}})\p{{{name}}})+" for name in _SCRIPTS
    }
    for name, pattern in patterns.items():
        for match in regex.finditer(pattern, all_chars):
            script_table[match.start() : match.end()] = _SCRIPT_NAMES.index(name)
    return script_table


def detect_dominant_scripts(texts: pa.Array, script_table: np.ndarray) -> pa.Array:
    """Return the most frequent script among each text's letters, or null if it has no letters."""
    text_idx, char_codes = code_points(texts)
    bins = text_idx * len(_SCRIPT_NAMES) + script_table.take(char_codes, mode="clip")
    letter_counts = np.bincount(
        bins, minlength=len(texts) * len(_SCRIPT_NAMES)
    ).reshape(len(texts), -1)
    letter_counts[:, 0] = 0
    return pa.array(_SCRIPT_NAMES).take(letter_counts.argmax(axis=1))


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _repeated_word_mask(text_idx: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    text_word_hashes = mix64((text_idx << 32 | word_ids).view(np.uint64))
    starts, ngram_hashes = window_hashes(text_idx, text_word_hashes, _REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    duplicate_idx = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[order[np.append(duplicate_idx, duplicate_idx + 1)]]
    is_repeated = np.zeros(len(text_idx), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return is_repeated
