"""Pre-tokenization: splitting text into the pieces within which BPE merges bytes.

Regex engines support different Unicode versions and disagree on thousands of letters. To match
tiktoken's splits exactly, the character classes are derived from tiktoken itself.
"""

import re
from functools import cache

import numpy as np
import tiktoken

# The split pattern of the GPT-2 family of vocabularies. Each match is a pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters of lookahead needed to find a pre-token's end. Text before its start has no effect.
LOOKAHEAD = 2

_PLANE = 0x10000
# All letters, numbers and spaces are in the first four Unicode planes. Surrogates are not valid text.
_CODE_POINT_RANGES = slice(0, 0xD800), slice(0xE000, 4 * _PLANE)


@cache
def pre_token() -> re.Pattern:
    """Compile ``SPLIT_PATTERN`` with explicit character ranges. Cached per process."""
    letters, numbers, spaces = map(_char_class_mask, (r"\p{L}", r"\p{N}", r"\s"))
    run_pattern = "|".join(
        map(_build_run_pattern, (letters, numbers, ~(letters | numbers | spaces)))
    )
    space = _format_char_ranges(spaces)
    return re.compile(
        f"'(?:s|t|re|ve|m|ll|d)| ?(?:{run_pattern})|[{space}]+(?![^{space}])|[{space}]+"
    )


def _char_class_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask of the code points in a character class.

    Relies on tiktoken dropping characters that the pattern does not match during encoding.
    """
    ranks = {bytes([byte]): byte for byte in range(256)}
    filter_encoding = tiktoken.Encoding(
        "sieve", pat_str=f"{character_class}+", mergeable_ranks=ranks, special_tokens={}
    )
    candidates = np.r_[_CODE_POINT_RANGES].astype("<u4").tobytes().decode("utf-32-le")
    matched = bytes(filter_encoding.encode_ordinary(candidates)).decode()
    is_member = np.zeros(17 * _PLANE, bool)
    is_member[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = True
    return is_member


def _build_run_pattern(is_member: np.ndarray) -> str:
    """Build a regex that matches one or more characters in the mask.

    The engine uses a lookup table for the Basic Multilingual Plane (BMP) but scans supplementary
    ranges linearly, so those ranges are only checked for characters outside the BMP.
    """
    bmp = f"[{_format_char_ranges(is_member[:_PLANE])}]"
    non_bmp = rf"[\U00010000-\U0010ffff](?<=[{_format_char_ranges(is_member[_PLANE:], _PLANE)}])"
    run_end = rf"(?![{_format_char_ranges(is_member[:_PLANE])}\U00010000-\U0010ffff])"
    return f"{bmp}+{run_end}|(?:{bmp}|{non_bmp})+"


def _format_char_ranges(is_member: np.ndarray, offset: int = 0) -> str:
    bounds = offset + np.flatnonzero(np.diff(is_member, prepend=False, append=False))
    return "".join(
        rf"\U{start:08x}-\U{stop - 1:08x}" for start, stop in bounds.reshape(-1, 2)
    )
