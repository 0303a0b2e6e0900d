"""Pixels of PNG pictures with eight bits a channel."""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = bytes.fromhex("89504E470D0A1A0A")
#: Channels of each colour type: grey, RGB, grey with alpha, RGB with alpha.
_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


def decode_png(content: bytes | None) -> np.ndarray | None:
    """The picture as rows of RGB pixels, or none if it can't be read.

    Eight bits a channel and no interlacing are supported, without palettes; transparency is ignored.
    """
    if not content or not content.startswith(SIGNATURE):
        return None
    try:
        header, data, at = None, [], len(SIGNATURE)
        while at < len(content):
            size, kind = struct.unpack_from(">I4s", content, at)
            body = content[at + 8 : at + 8 + size]
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif kind == b"IDAT":
                data.append(body)
            at += size + 12
        width, height, bits, colour, _, _, interlaced = header
        if bits != 8 or interlaced:
            return None
        channels = _CHANNELS[colour]
        lines = np.frombuffer(zlib.decompress(b"".join(data)), np.uint8).reshape(height, 1 + width * channels)
        pixels = _unfiltered(lines[:, 0], lines[:, 1:].reshape(height, width, channels))
    except (struct.error, zlib.error, ValueError, KeyError, TypeError):
        return None
    return pixels[:, :, :3] if channels > 2 else np.repeat(pixels[:, :, :1], 3, axis=2)


def _unfiltered(filters: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Undo the prediction of each line from the pixels to the left (1), above (2), their mean (3) or the nearest of three (4)."""
    pixels = np.zeros((len(lines) + 1, lines.shape[1] + 1, lines.shape[2]), dtype=np.int64)
    for y, kind in enumerate(filters.tolist(), 1):
        if kind == 0:
            pixels[y, 1:] = lines[y - 1]
        elif kind == 1:
            pixels[y, 1:] = np.cumsum(lines[y - 1], axis=0, dtype=np.int64) % 256
        elif kind == 2:
            pixels[y, 1:] = (pixels[y - 1, 1:] + lines[y - 1]) % 256
        elif kind in (3, 4):
            for x in range(1, pixels.shape[1]):
                left, up, corner = pixels[y, x - 1], pixels[y - 1, x], pixels[y - 1, x - 1]
                near = (left + up) // 2
                if kind == 4:
                    gaps = np.abs(np.stack([up - corner, left - corner, left + up - 2 * corner]))
                    near = np.choose(gaps.argmin(axis=0), [left, up, corner])
                pixels[y, x] = (near + lines[y - 1, x - 1]) % 256
        else:
            raise ValueError(f"line filter {kind}")
    return pixels[1:, 1:].astype(np.uint8)
