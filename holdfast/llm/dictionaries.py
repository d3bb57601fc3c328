"""Train zstandard dictionaries and measure compressed sizes with them."""

from collections.abc import Sequence

import numpy as np
import zstandard

# The trainer selects segments of this length by the frequency of their 8-byte substrings.
_SEGMENT_BYTES = 128
_SUBSTRING_BYTES = 8

# Not every zstandard backend can compress multiple inputs in one call.
_HAS_BULK_CALL = "multi_compress_to_buffer" in zstandard.backend_features


def train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary on `samples`, falling back to their raw content if there are too few to train on."""
    try:
        dictionary = zstandard.train_dictionary(
            max_bytes, samples, k=_SEGMENT_BYTES, d=_SUBSTRING_BYTES, split_point=1.0
        )
    except zstandard.ZstdError:
        # The leading zero byte prevents raw content from being parsed as the header of a trained dictionary.
        return (b"\x00" + b"".join(samples))[:max_bytes]
    return dictionary.as_bytes()


def split_windows(content: bytes, size: int) -> list[bytes]:
    """Split `content` into consecutive windows of `size` bytes. The last one may be shorter."""
    return [content[start : start + size] for start in range(0, len(content), size)]


def compressed_sizes(
    compressor: zstandard.ZstdCompressor, parts: Sequence[bytes], bulk: bool = False
) -> np.ndarray:
    """Return the size of each part when compressed independently.

    `bulk` gives the same sizes. It avoids a call per part but reloads the dictionary, so it suits thousands of parts.
    """
    if bulk and _HAS_BULK_CALL and any(parts):
        frames = compressor.multi_compress_to_buffer(list(parts), threads=0)
    else:
        frames = map(compressor.compress, parts)
    return np.fromiter(map(len, frames), np.int64, len(parts))
