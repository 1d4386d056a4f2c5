"""Text to words, on the bytes of UTF-8 text.

Working on bytes keeps the two word rules exact and fast: ``bytes.lower``
changes A-Z only, ``bytes.split`` splits at the six ASCII blanks only, and every
byte of a character beyond ASCII is 0x80 or higher.
"""

from __future__ import annotations

import pyarrow as pa

LETTERS_AND_DIGITS = bytes(
    ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else i if i >= 128 else ord(" ") for i in range(256)
)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()


def blank_separated(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII blanks."""
    return text.lower().split() if text else []


def alphanumeric(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(LETTERS_AND_DIGITS).split() if text else []
