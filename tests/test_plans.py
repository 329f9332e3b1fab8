"""Physical plans: no pairing of rows, no single-task funnels, filters reach the scans."""

import contextlib
import io

import pytest

from gridlight.plans import aggregates, common, etl, reports

from .conftest import sf_dir

FUNNELS = ("CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition", "BatchEvalPython")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    lambda s, d: etl.documents_from_tables(common.open_tables(s, d)),
    aggregates.light_gini_by_tile,
    aggregates.approx_light_gini_by_tile,
    aggregates.approx_ratio_quantiles,
    reports.unmatched_fragments,
    reports.duplicate_fragments,
    reports.tile_coverage,
], ids=["documents", "gini", "approx_gini", "quantiles", "unmatched", "duplicates", "coverage"])
def test_no_funnels(spark, job):
    text = plan_text(job(spark, sf_dir("sf0.001")))
    assert not [w for w in FUNNELS if w in text]


def test_document_scans_receive_filters(spark):
    text = plan_text(etl.documents_from_tables(common.open_tables(spark, sf_dir("sf0.001"))))
    assert "StringStartsWith(src_file,/data/overlay/)" in text
    assert "StringStartsWith(src_file,/data/zonal/light/)" in text
    assert "StringStartsWith(src_file,/data/zonal/pop/)" in text
    assert "EqualTo(line_no,1)" in text and "GreaterThan(line_no,1)" in text
    # attributes the job does not use are never read
    assert "FID_light" not in text and "Shape_Area" not in text
