"""Image jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import numpy as np
import pytest

from cellscope.plans import images as J
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (J.ingest_patch_images, J.CLEAN_IMAGES_SQL),
    (J.rejected_image_files, J.REJECTED_IMAGE_FILES_SQL),
    (J.orphan_image_files, J.ORPHAN_IMAGE_FILES_SQL),
    (J.image_dimensions, J.IMAGE_DIMENSIONS_SQL),
    (J.duplicate_image_content, J.DUPLICATE_IMAGE_CONTENT_SQL),
    (J.to_pixels, J.TO_PIXELS_SQL),
    (J.resize_images, J.RESIZE_IMAGES_SQL),
    (J.rescale_pixels, J.RESCALE_PIXELS_SQL),
    (J.select_channel, J.SELECT_CHANNEL_SQL),
    (J.shift_images, J.SHIFT_IMAGES_SQL),
    (J.adjust_brightness, J.ADJUST_BRIGHTNESS_SQL),
    (J.pixel_checksums, J.PIXEL_CHECKSUMS_SQL),
    (J.validate_image_refs, J.VALIDATE_IMAGE_REFS_SQL),
    (J.build_labelled_image_table, J.LABELLED_IMAGE_TABLE_SQL),
    (J.split_sizes, J.SPLIT_SIZES_SQL),
    (J.patient_leakage, J.PATIENT_LEAKAGE_SQL),
    (J.sample_gallery, J.SAMPLE_GALLERY_SQL),
    (J.to_features, J.TO_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), sql)


def test_a_quarter_turn_moves_whole_pixels(spark):
    root = data_dir("sf0.001")
    image = lambda row: np.array(row.pixels).reshape(27, 27, 3)
    before = {r.image_name: image(r) for r in J.clean_images(spark, root).collect()}
    for angle, turns in ((0.0, 0), (90.0, -1), (-90.0, 1)):
        turned = J.rotate_images_by_angle(spark, root, angle).collect()
        assert len(turned) == len(before)
        for r in turned:
            np.testing.assert_allclose(image(r), np.rot90(before[r.image_name], turns), atol=1e-6)
