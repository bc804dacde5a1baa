"""Zstandard-compressed WARC (ISO 28500) format definitions shared by the reader and writer.

A file may begin with a skippable frame containing a compression dictionary. Each record that
follows is a single Zstandard frame, so records can be decompressed independently.
"""

import base64
import hashlib

SUFFIX = ".warc.zst"
LINE_END = b"\r\n"
BLANK_LINE = 2 * LINE_END

# Four-byte magic numbers for data frames and the skippable dictionary frame.
FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")


def base32_digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return the base32 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.new(algorithm, content).digest()).decode()
