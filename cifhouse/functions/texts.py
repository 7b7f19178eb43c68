"""Decompress and normalize file contents, and hash them for change detection."""

import hashlib
import zlib

_GZIP_WBITS = zlib.MAX_WBITS | 16
_CHUNK_BYTES = 1 << 18


def content_hash(text: str) -> str:
    """Return a SQL expression for the hex MD5 of the full text, with CRLF and CR normalized to LF."""
    normalized = rf"replace(replace({text}, '\r\n', '\n'), '\r', '\n')"
    return rf"md5(if(contains({text}, '\r'), {normalized}, {text}))"


def hash_in_task(text: bytes) -> str:
    """Compute `content_hash` in Python, so text decompressed in a task never has to be passed back to Spark."""
    return hashlib.md5(normalize_line_endings(text), usedforsecurity=False).hexdigest()


def normalize_line_endings(text: bytes) -> bytes:
    return text.replace(b"\r\n", b"\n").replace(b"\r", b"\n") if b"\r" in text else text


def gunzip_text(compressed: bytes) -> bytes | None:
    """Decompress one or more gzip members. Return None if the data is truncated, corrupt or not valid UTF-8."""
    chunks = []
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        for start in range(0, len(compressed), _CHUNK_BYTES):
            pending = compressed[start : start + _CHUNK_BYTES]
            while pending:
                decompressor = (
                    zlib.decompressobj(_GZIP_WBITS)
                    if decompressor.eof
                    else decompressor
                )
                chunks.append(decompressor.decompress(pending))
                pending = decompressor.unused_data
        text = b"".join(chunks)
        if not text.isascii():
            text.decode()
    except (zlib.error, UnicodeDecodeError):
        return None
    return text if decompressor.eof else None
