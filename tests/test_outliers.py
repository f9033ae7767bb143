"""Tests that outlier clipping cleans up its intermediate output in the shared scratch directory."""

from wickline.plans.feed import price_outlier_clipping
from wickline.sources.files import HadoopPath, new_scratch_path


def test_clipping_keeps_result_and_deletes_intermediate_output(spark, sample_dir):
    scratch_root = HadoopPath(
        spark, new_scratch_path(spark, "unused").rpartition("/")[0]
    )
    existing = scratch_root.children()
    clipped = price_outlier_clipping(spark, sample_dir)
    assert [name.partition("-")[0] for name in scratch_root.children() - existing] == [
        "clipped"
    ]
    assert not clipped.isEmpty()
