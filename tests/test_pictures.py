import os
import struct
import zlib

import numpy as np
import pytest

from tests.oracle import assert_same
from vitalframe.functions.png import decode_png
from vitalframe.plans import pictures as P
from vitalframe.plans.images_sql import IMAGE_CONTENT_AUDIT_SQL
from vitalframe.session import read_table

LISTS, CONTENTS = "list_name string, line_no bigint, line string", "path string, content binary"


def _png(pixels, filters=None):
    """A PNG file with the given row filters (0 if none are given)."""
    height, width, channels = pixels.shape
    around = np.zeros((height + 1, width + 1, channels), dtype=int)
    around[1:, 1:] = pixels
    left, up, corner = around[1:, :-1], around[:-1, 1:], around[:-1, :-1]
    gaps = np.abs(np.stack([up - corner, left - corner, left + up - 2 * corner]))
    nearest = np.choose(gaps.argmin(axis=0), [left, up, corner])
    guesses = [0 * left, left, up, (left + up) // 2, nearest]
    lines = b"".join(bytes([f]) + ((pixels[y] - guesses[f][y]) % 256).astype(np.uint8).tobytes() for y, f in enumerate(filters or [0] * height))
    header = struct.pack(">IIBBBBB", width, height, 8, {1: 0, 3: 2, 4: 6}[channels], 0, 0, 0)
    chunks = [(b"IHDR", header), (b"IDAT", zlib.compress(lines)), (b"IEND", b"")]
    return bytes.fromhex("89504E470D0A1A0A") + b"".join(struct.pack(">I", len(d)) + k + d + struct.pack(">I", zlib.crc32(k + d)) for k, d in chunks)


@pytest.mark.parametrize("channels", [1, 3, 4])
def test_every_row_filter_is_undone(channels):
    pixels = np.random.default_rng(5).integers(0, 256, (6, 7, channels))
    decoded = decode_png(_png(pixels, [0, 1, 2, 3, 4, 4]))
    assert np.array_equal(decoded, pixels[:, :, :3] if channels > 1 else np.repeat(pixels, 3, axis=2))


def test_damaged_pictures_have_no_pixels():
    whole = _png(np.full((4, 4, 3), 9))
    for content in (None, b"", b"<html>", whole[:50], whole[:-20], whole.replace(b"IDAT", b"JUNK"), whole[:24] + b"\x10" + whole[25:]):
        assert decode_png(content) is None


def test_audit_matches_sql(spark, small_dir):
    assert_same(P.image_content_audit_at(spark, small_dir), IMAGE_CONTENT_AUDIT_SQL, small_dir, ["image_lists", "image_contents"])


def test_audit_of_odd_files(spark):
    one, other = _png(np.full((2, 3, 3), 7)), _png(np.full((5, 4, 3), 7))
    lines = [("train", " pie/1 "), ("train", "pie/1"), ("test", "pie/2"), ("test", "soup/3"), ("train", "soup/4"), ("test", "soup/5"), ("test", "soup/6"), ("test", " "), ("train", "stew/7"), ("test", "stew/7")]
    stored = {"pie/1": one, "pie/2": one, "soup/3": one, "soup/4": b"", "soup/5": None, "pie/9": other, "stew/7": other, "soup/8": one[:-1]}
    lists = spark.createDataFrame([(name, i, line) for i, (name, line) in enumerate(lines)], LISTS)
    contents = spark.createDataFrame([(f"food-images/images/{p}.jpg", c) for p, c in stored.items()], CONTENTS)
    found = {r.image_path[19:-4]: tuple(r)[1:] for r in P.image_content_audit(lists, contents).collect()}
    nothing = (None,) * 5
    assert found == {
        "pie/1": ("pie", "ok", 3, 2, 3, True, 2), "pie/2": ("pie", "ok", 3, 2, 3, True, 2), "soup/3": ("soup", "ok", 3, 2, 3, True, 2), "soup/4": ("soup", "empty", *nothing),
        "soup/5": ("soup", "missing", *nothing), "soup/6": ("soup", "missing", *nothing), "stew/7": ("stew", "ok", 4, 5, 1, True, 1),
    }


def test_labeller_is_right_for_most_test_pictures(spark, small_dir, tmp_path):
    lists, contents = read_table(spark, small_dir, "image_lists"), read_table(spark, small_dir, "image_contents")
    labelled = P.food_image_classifier(lists, contents, str(tmp_path / "labeller")).collect()
    assert len(labelled) > 100 and len({r.image_path for r in labelled}) == len(labelled)
    assert sum(r.true_label == r.predicted_label for r in labelled) > 0.8 * len(labelled)
    assert all(0 <= r.confidence <= 1 and r.predicted_label for r in labelled)
    assert {"model", "predictions"} <= set(os.listdir(tmp_path / "labeller"))
    with pytest.raises(ValueError, match="train list"):
        P.food_image_classifier(lists.filter("list_name = 'test'"), contents, str(tmp_path / "none"))
