"""Pixel functions over image tables.

Images are flat channels-last lists: index ``(row * width + col) * channels + channel``, RGB.
Transforms that Spark expresses directly (resize by index arithmetic, rescale, channel
selection, integer shifts, brightness, checksums) are built-in higher-order array functions
that run in the JVM. Decoding stored bytes and bilinear warping are Arrow UDFs that work with NumPy
on a few images at a time: an Arrow batch may hold 10,000 rows, whose pixels would take gigabytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIDE = 27
CHANNELS = 3
FLAT = SIDE * SIDE * CHANNELS  # 2,187 values per image
CHUNK = 128  # images worked on and handed over at once


# ---------------------------------------------------------------------------------------------
# Built-in array expressions
# ---------------------------------------------------------------------------------------------

def resize_nearest(pixels: Column, height: Column, width: Column, side: int = SIDE) -> Column:
    """Nearest-neighbour resize of an RGB list to ``side`` x ``side``.

    Output row ``i`` reads source row ``floor((i + 0.5) * height / side)``, computed exactly in
    integers as ``((2i + 1) * height) div (2 * side)``; columns likewise.
    """
    def pick(i):
        r = F.floor(i / (side * CHANNELS))
        c = F.floor(i / CHANNELS) % side
        ch = i % CHANNELS
        sr = F.floor(((2 * r + 1) * height) / (2 * side))
        sc = F.floor(((2 * c + 1) * width) / (2 * side))
        return F.element_at(pixels, ((sr * width + sc) * CHANNELS + ch + 1).cast("int"))

    return F.transform(F.sequence(F.lit(0), F.lit(side * side * CHANNELS - 1)), pick)


def rescale(pixels: Column, scale: float = 255.0) -> Column:
    """Pixel values divided by ``scale`` (0..255 to 0..1) as doubles."""
    return F.transform(pixels, lambda p: p.cast("double") / F.lit(scale))


def select_channel(pixels: Column, channel: int = 0, channels: int = CHANNELS) -> Column:
    """Values of one channel, in pixel order."""
    return F.filter(pixels, lambda p, i: i % channels == channel)


def shift(pixels: Column, dx: int, dy: int, side: int = SIDE, channels: int = CHANNELS) -> Column:
    """Translate by whole pixels (``dx`` right, ``dy`` down), repeating edge pixels into the gap."""
    def pick(i):
        r = F.floor(i / (side * channels))
        c = F.floor(i / channels) % side
        ch = i % channels
        sr = F.least(F.greatest(r - dy, F.lit(0)), F.lit(side - 1))
        sc = F.least(F.greatest(c - dx, F.lit(0)), F.lit(side - 1))
        return F.element_at(pixels, ((sr * side + sc) * channels + ch + 1).cast("int"))

    return F.transform(F.sequence(F.lit(0), F.size(pixels) - 1), pick)


def brightness(pixels: Column, factor) -> Column:
    """Every value multiplied by ``factor`` and clipped to 255, as doubles."""
    f = factor if isinstance(factor, Column) else F.lit(float(factor))
    return F.transform(pixels, lambda p: F.least(p.cast("double") * f, F.lit(255.0)))


def pixel_sum(pixels: Column) -> Column:
    return F.aggregate(pixels, F.lit(0).cast("bigint"), lambda acc, p: acc + p.cast("bigint"))


def weighted_pixel_sum(pixels: Column) -> Column:
    """Sum of ``pixels[i] * (i + 1)``, which changes when values move position."""
    weighted = F.transform(pixels, lambda p, i: p.cast("bigint") * (i + 1).cast("bigint"))
    return F.aggregate(weighted, F.lit(0).cast("bigint"), lambda acc, p: acc + p)


def channel_mean(pixels: Column, channel: int, channels: int = CHANNELS) -> Column:
    vals = select_channel(pixels, channel, channels)
    return pixel_sum(vals).cast("double") / F.size(vals)


# ---------------------------------------------------------------------------------------------
# Arrow UDFs (NumPy over a few rows at once)
# ---------------------------------------------------------------------------------------------

def chunked_udf(value_type: T.DataType) -> Callable:
    """An Arrow UDF that gives arrays of ``value_type``, from a function of columns that sees ``CHUNK``
    rows at a time, so its memory does not grow with the batches that Spark sends."""
    def wrap(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def chunks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for start in range(0, len(columns[0]), CHUNK):
                    yield function(*(column.slice(start, CHUNK) for column in columns))

        chunks.__name__, chunks.__doc__ = function.__name__, function.__doc__
        return F.arrow_udf(chunks, T.ArrayType(value_type))

    return wrap


def _list_array(flat: np.ndarray, lengths: np.ndarray, value_type: pa.DataType) -> pa.Array:
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=value_type))


def _rgb_block(raw: np.ndarray, n: int, h: int, w: int, c: int) -> np.ndarray:
    """``(n, h, w, 3)`` RGB from ``n`` stored images of shape ``(h, w, c)`` in B, G, R(, A) order."""
    img = raw.reshape(n, h, w, c)
    if c == 1:
        return np.repeat(img, 3, axis=3)
    return img[..., 2::-1]


def _nearest_index(n_in: int, side: int) -> np.ndarray:
    i = np.arange(side)
    return ((2 * i + 1) * n_in) // (2 * side)


def _decode(data: pa.Array, height: pa.Array, width: pa.Array, channels: pa.Array, side: int | None) -> pa.Array:
    blobs = data.to_pylist()
    hs = np.asarray(height.to_numpy(zero_copy_only=False))
    ws = np.asarray(width.to_numpy(zero_copy_only=False))
    cs = np.asarray(channels.to_numpy(zero_copy_only=False))
    n = len(blobs)
    out: list = [None] * n
    shapes: dict = {}
    for idx in range(n):
        b, h, w, c = blobs[idx], hs[idx], ws[idx], cs[idx]
        if b is None or h <= 0 or w <= 0 or c not in (1, 3, 4) or len(b) != h * w * c:
            continue
        shapes.setdefault((int(h), int(w), int(c)), []).append(idx)
    for (h, w, c), rows in shapes.items():
        raw = np.frombuffer(b"".join(blobs[i] for i in rows), dtype=np.uint8)
        rgb = _rgb_block(raw, len(rows), h, w, c)
        if side is not None:
            rgb = rgb[:, _nearest_index(h, side)][:, :, _nearest_index(w, side)]
        flat = rgb.reshape(len(rows), -1).astype(np.int32)
        for k, i in enumerate(rows):
            out[i] = flat[k]
    lengths = np.array([0 if a is None else a.size for a in out], dtype=np.int64)
    valid = np.array([a is not None for a in out])
    values = np.concatenate([a for a in out if a is not None]) if valid.any() else np.zeros(0, np.int32)
    arr = _list_array(values, lengths, pa.int32())
    if not valid.all():
        arr = pa.ListArray.from_arrays(arr.offsets, arr.values, mask=pa.array(~valid))
    return arr


@chunked_udf(T.IntegerType())
def decode_rgb(data: pa.Array, height: pa.Array, width: pa.Array, channels: pa.Array) -> pa.Array:
    """Stored B, G, R(, A) or grey bytes to an RGB list at the image's own size.

    Alpha is dropped and a grey channel is repeated three times. Files whose byte count does
    not match their shape give null.
    """
    return _decode(data, height, width, channels, None)


@chunked_udf(T.IntegerType())
def decode_rgb_27(data: pa.Array, height: pa.Array, width: pa.Array, channels: pa.Array) -> pa.Array:
    """:func:`decode_rgb` fused with the nearest-neighbour resize to 27 x 27, in one pass."""
    return _decode(data, height, width, channels, SIDE)


def warp_batch(
    images: np.ndarray, angle_deg: np.ndarray, shift_x: np.ndarray, shift_y: np.ndarray
) -> np.ndarray:
    """Rotate about the centre and translate ``(n, side, side, ch)`` images, bilinear sampling
    with edge pixels repeated outside the image. A zero angle and zero shifts give the input."""
    n, h, w, _ = images.shape
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    rr, cc = np.meshgrid(np.arange(h, dtype=np.float64), np.arange(w, dtype=np.float64), indexing="ij")
    theta = np.deg2rad(angle_deg)[:, None, None]
    cos, sin = np.cos(theta), np.sin(theta)
    y = rr[None] - cy - shift_y[:, None, None]
    x = cc[None] - cx - shift_x[:, None, None]
    # Inverse rotation maps each output position to its source position.
    sy = cos * y - sin * x + cy
    sx = sin * y + cos * x + cx
    sy = np.clip(sy, 0, h - 1)
    sx = np.clip(sx, 0, w - 1)
    y0 = sy.astype(np.int64)
    x0 = sx.astype(np.int64)
    fy, fx = sy - y0, sx - x0
    # Places of the four neighbours of each sampled point, the same in every channel.
    here = np.arange(n)[:, None, None] * (h * w) + y0 * w + x0
    right = (x0 < w - 1).astype(np.int64)
    below = here + (y0 < h - 1) * w
    out = np.empty(images.shape)
    for channel in range(images.shape[3]):
        points = images[..., channel].astype(np.float64).ravel()
        top = points.take(here) * (1 - fx) + points.take(here + right) * fx
        bottom = points.take(below) * (1 - fx) + points.take(below + right) * fx
        out[..., channel] = top * (1 - fy) + bottom * fy
    return out


def _flat_ints(pixels: pa.Array, size: int) -> np.ndarray:
    flat = pixels.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(-1, size)


def augmented(pixels: pa.Array, angle: pa.Array, shift_x: pa.Array, shift_y: pa.Array, factor: pa.Array) -> np.ndarray:
    """``(n, 27, 27, 3)`` augmented copies of RGB lists: warped by angle and shifts, multiplied by
    ``factor`` clipped at 255, then divided by 255."""
    imgs = _flat_ints(pixels, FLAT).reshape(-1, SIDE, SIDE, CHANNELS)
    angle, shift_x, shift_y, factor = (
        np.asarray(c.to_numpy(zero_copy_only=False), dtype=np.float64) for c in (angle, shift_x, shift_y, factor)
    )
    return np.minimum(warp_batch(imgs, angle, shift_x, shift_y) * factor[:, None, None, None], 255.0) / 255.0


@chunked_udf(T.DoubleType())
def augment_features(pixels: pa.Array, angle: pa.Array, shift_x: pa.Array, shift_y: pa.Array,
                     factor: pa.Array) -> pa.Array:
    """The features of one augmented copy: all values of :func:`augmented`."""
    out = augmented(pixels, angle, shift_x, shift_y, factor)
    return _list_array(out.reshape(-1), np.full(len(out), FLAT), pa.float64())


@chunked_udf(T.DoubleType())
def rotate_pixels(pixels: pa.Array, angle: pa.Array) -> pa.Array:
    """Rotate 27 x 27 RGB lists about their centre by ``angle`` degrees, bilinear sampling."""
    imgs = _flat_ints(pixels, FLAT).reshape(-1, SIDE, SIDE, CHANNELS)
    a = np.asarray(angle.to_numpy(zero_copy_only=False), dtype=np.float64)
    z = np.zeros_like(a)
    out = warp_batch(imgs, a, z, z)
    return _list_array(out.reshape(-1), np.full(out.shape[0], FLAT), pa.float64())


def texture_batch(images: np.ndarray) -> np.ndarray:
    """Values of ``(n, 27, 27, 3)`` images that barely change when a cell is turned: per channel, mean
    and deviation of the rings around the centre, every 36th value in ascending order, and the mean
    step between neighbours along both axes."""
    n = len(images)
    rows, cols = np.mgrid[:SIDE, :SIDE] - SIDE // 2
    radius = np.minimum(np.hypot(rows, cols).astype(int), SIDE // 2 + 1)
    rings = [images[:, radius == r] for r in range(SIDE // 2 + 2)]
    parts = [ring.mean(axis=1) for ring in rings] + [ring.std(axis=1) for ring in rings]
    parts.append(np.sort(images.reshape(n, SIDE * SIDE, CHANNELS), axis=1)[:, ::36].reshape(n, -1))
    parts += [np.abs(np.diff(images, axis=axis)).mean(axis=(1, 2)) for axis in (1, 2)]
    return np.concatenate(parts, axis=1)


@chunked_udf(T.DoubleType())
def texture(pixels: pa.Array) -> pa.Array:
    """:func:`texture_batch` of 27 x 27 RGB lists, in the units of the pixels; null for null."""
    values = texture_batch(_flat_ints(pixels, FLAT).reshape(-1, SIDE, SIDE, CHANNELS))
    valid = np.asarray(pixels.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    out = _list_array(values.reshape(-1), np.where(valid, values.shape[1], 0), pa.float64())
    return out if valid.all() else pa.ListArray.from_arrays(out.offsets, out.values, mask=pa.array(~valid))


@chunked_udf(T.DoubleType())
def augmented_texture(pixels: pa.Array, angle: pa.Array, shift_x: pa.Array, shift_y: pa.Array,
                      factor: pa.Array) -> pa.Array:
    """:func:`texture_batch` of :func:`augmented` copies, whose pixels never leave the worker."""
    values = texture_batch(augmented(pixels, angle, shift_x, shift_y, factor))
    return _list_array(values.reshape(-1), np.full(len(values), values.shape[1]), pa.float64())
