"""Script (writing system) detection based on Unicode code point ranges."""

import numpy as np

# Inclusive code point ranges of the Unicode blocks that contain each script's letters.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x137F)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}
# Script ids start at 1 in the order above. 0 marks non-letters; the last id marks other letters.
N_SCRIPTS = len(SCRIPT_RANGES) + 2

_ASCII = bytes(range(0x80))
_ASCII_LETTERS = bytes(byte < 0x80 and chr(byte).isalpha() for byte in range(256))


def by_script(data: bytes) -> np.ndarray:
    """Map each UTF-8 byte to the script id of its character.

    As a tokenization rule, this defines a word as a run of letters from a single script.
    """
    script_ids = np.frombuffer(data.translate(_ASCII_LETTERS), np.uint8).copy()
    code_points = np.frombuffer(
        data.translate(None, _ASCII).decode().encode("utf-32-le"), "<u4"
    )
    byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    script_ids[np.frombuffer(data, np.uint8) >= 0x80] = np.repeat(
        _lookup_scripts(code_points), byte_lengths
    )
    return script_ids


def _lookup_scripts(code_points: np.ndarray) -> np.ndarray:
    lookup_table = np.full(code_points.max(initial=0) + 1, N_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            lookup_table[first : last + 1] = script_id
    return lookup_table[code_points] * np.char.isalpha(code_points.view("<U1"))
