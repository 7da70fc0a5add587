"""BPE pre-tokenization using Unicode 16 character classes.

``tiktoken`` uses Unicode 16, while ``regex`` uses a later version. Characters added since then must
not match as letters or digits, or the pre-token boundaries around them would differ.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

# The code points of the letters and numbers that were assigned after Unicode 16.
_NEWER_UNICODE_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_UNICODE_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

_NONCHARACTER = "\U0010ffff"


def _character_class(hex_ranges: str) -> str:
    char_ranges = (
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in hex_ranges.split()
    )
    return f"[{''.join(char_ranges)}]"


_NEWER_UNICODE_PATTERN = _character_class(
    f"{_NEWER_UNICODE_LETTERS} {_NEWER_UNICODE_NUMBERS}"
)


def split_texts(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` for each text. ``texts`` must not contain nulls."""
    pretoken_regex = regex.compile(pattern)
    has_newer_chars = pc.match_substring_regex(texts, _NEWER_UNICODE_PATTERN)
    for text, needs_mask in zip(texts.to_pylist(), has_newer_chars.to_pylist()):
        if needs_mask:
            matches = pretoken_regex.finditer(
                regex.sub(_NEWER_UNICODE_PATTERN, _NONCHARACTER, text)
            )
            yield [text[match.start() : match.end()] for match in matches]
        else:
            yield pretoken_regex.findall(text)
