"""Session helpers: the shared folder and shipping the package to Python workers."""

from __future__ import annotations

import glob
import zipfile

from cellscope.session import shared_dir, ship_library


def test_package_zip_is_registered_once_under_the_shared_folder(spark):
    ship_library(spark)
    ship_library(spark)
    base = shared_dir(spark).removeprefix("file:")
    zips = glob.glob(f"{base}/cellscope/_library/*/cellscope.zip")
    assert len(zips) == 1
    names = set(zipfile.ZipFile(zips[0]).namelist())
    assert {"cellscope/__init__.py", "cellscope/training/perceptron.py", "cellscope/functions/pixels.py"} <= names
