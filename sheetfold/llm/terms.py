"""Search terms of a text: runs of letters, digits and anything beyond ASCII, with A-Z in lower case."""

from __future__ import annotations

# Maps each ASCII byte that is no letter or digit to a blank, and A-Z to a-z. Bytes beyond ASCII stay.
TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a text in UTF-8, in order and with repeats; null has none."""
    return text.translate(TERM_BYTES).split() if text else []
