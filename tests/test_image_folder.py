"""The folder scan: readable images of all kinds, broken files and odd names."""

from __future__ import annotations

import struct
import zlib

import numpy as np

from cellscope.plans.images import read_image_folder


def png(pixels: np.ndarray) -> bytes:
    """An RGB, RGBA or grey picture as a PNG file."""
    height, width, channels = pixels.shape
    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    lines = b"".join(b"\0" + line.tobytes() for line in pixels)
    header = struct.pack(">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b"")


def test_folder_scan_keeps_readable_images_and_lists_the_others(spark, tmp_path):
    draw = np.random.default_rng(1)
    made = {
        "1/cell.png": draw.integers(0, 256, (27, 27, 3), np.uint8),
        "2/deep/er/cell.png": draw.integers(0, 256, (30, 40, 3), np.uint8),
        "2/with a blank + 50%.PNG": draw.integers(0, 256, (24, 24, 1), np.uint8),
        "alpha": draw.integers(0, 256, (54, 54, 4), np.uint8),
    }
    whole = png(made["1/cell.png"])
    # Made up: files that stop midway, hold text, or have a damaged middle.
    broken = {"1/cut.png": whole[: len(whole) // 2], "1/notes.png": b"not an image", "3/damaged.png": whole[:60] + b"\0" * 40 + whole[100:]}
    for name, body in [*((n, png(p)) for n, p in made.items()), *broken.items()]:
        path = tmp_path / "tree" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body)

    images, unreadable = read_image_folder(spark, str(tmp_path / "tree"))
    name = lambda origin: origin.split("/tree/")[1]
    found = {name(r.origin): r for r in images.collect()}
    assert set(found) == set(made)
    for key, pixels in made.items():
        height, width, channels = pixels.shape
        rgb = np.repeat(pixels, 3, axis=2) if channels == 1 else pixels[:, :, :3]
        at = lambda n: (2 * np.arange(27) + 1) * n // 54
        r = found[key]
        assert (r.image_name, r.height, r.width, r.n_channels) == (key.split("/")[-1], height, width, channels)
        if channels < 4:  # Java's reader may round colours where alpha is low
            assert r.pixels == rgb[at(height)][:, at(width)].ravel().tolist()
    assert {name(r.origin): r["size"] for r in unreadable.collect()} == {n: len(b) for n, b in broken.items()}
