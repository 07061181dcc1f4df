"""Map UTF-8 bytes to character classes, whose counts are features for the quality models."""

import string

import numpy as np

SYMBOLS = "#*$%&|<>"

(
    OTHER,
    LOWER,
    UPPER,
    DIGIT,
    SPACE,
    NEWLINE,
    STOP,
    COMMA,
    SHOUT,
    SYMBOL,
    NON_ASCII,
    CONTINUATION,
) = range(12)
NUM_CLASSES = 12

BYTE_TO_CLASS = np.full(256, OTHER, np.uint8)
BYTE_TO_CLASS[0x80:0xC0], BYTE_TO_CLASS[0xC0:] = CONTINUATION, NON_ASCII
for _kind, _members in {
    LOWER: string.ascii_lowercase,
    UPPER: string.ascii_uppercase,
    DIGIT: string.digits,
    SPACE: " \t\v\f\r",
    NEWLINE: "\n",
    STOP: ".",
    COMMA: ",;:",
    SHOUT: "!?",
    SYMBOL: SYMBOLS,
}.items():
    BYTE_TO_CLASS[list(_members.encode())] = _kind


def classify_bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text.translate(BYTE_TO_CLASS.tobytes()), np.uint8)
