"""The jobs against independent DuckDB SQL over the same decoded tables."""

import pytest

from gridlight.plans import aggregates, etl, inputs, reports

from .conftest import arrow_rows, assert_same_rows, duck_for, sf_dir

CASES = [
    ("light_population_etl", etl.light_population_etl, etl.LIGHT_POPULATION_DOCUMENTS_SQL),
    ("light_population_etl_apportioned", etl.light_population_etl_apportioned, etl.APPORTIONED_DOCUMENTS_SQL),
    ("csv_tiles_scan", inputs.csv_tiles_scan, inputs.CSV_TILES_SCAN_SQL),
    ("union_tiles", inputs.union_tiles, inputs.UNION_TILES_SQL),
    ("fragment_scan", inputs.fragment_scan, inputs.FRAGMENT_SCAN_SQL),
    ("polygon_centroid", inputs.polygon_centroid, inputs.POLYGON_CENTROID_SQL),
    ("polygon_filter", inputs.polygon_filter, inputs.POLYGON_FILTER_SQL),
    ("coerce_id", inputs.coerce_id, inputs.COERCE_ID_SQL),
    ("coerce_measure", inputs.coerce_measure, inputs.COERCE_MEASURE_SQL),
    ("tile_id_from_path", inputs.tile_id_from_path, inputs.TILE_ID_FROM_PATH_SQL),
    ("unmatched_fragments", reports.unmatched_fragments, reports.UNMATCHED_FRAGMENTS_SQL),
    ("duplicate_cell_keys", reports.duplicate_cell_keys, reports.DUPLICATE_CELL_KEYS_SQL),
    ("fragment_area_closure", reports.fragment_area_closure, reports.FRAGMENT_AREA_CLOSURE_SQL),
    ("tile_coverage", reports.tile_coverage, reports.TILE_COVERAGE_SQL),
    ("csv_header_variants", reports.csv_header_variants, reports.CSV_HEADER_VARIANTS_SQL),
    ("stray_input_files", reports.stray_input_files, reports.STRAY_INPUT_FILES_SQL),
    ("nonfinite_ratio_counts", aggregates.nonfinite_ratio_counts, aggregates.NONFINITE_RATIO_COUNTS_SQL),
    ("light_gini_by_tile", aggregates.light_gini_by_tile, aggregates.LIGHT_GINI_BY_TILE_SQL),
    ("population_tile_totals", aggregates.population_tile_totals, aggregates.POPULATION_TILE_TOTALS_SQL),
    ("duplicate_fragments", reports.duplicate_fragments, reports.DUPLICATE_FRAGMENTS_SQL),
    ("dbf_layout_variants", reports.dbf_layout_variants, reports.DBF_LAYOUT_VARIANTS_SQL),
    ("coercion_report", reports.coercion_report, reports.COERCION_REPORT_SQL),
    ("unused_cells", reports.unused_cells, reports.UNUSED_CELLS_SQL),
    ("late_tile_deliveries", reports.late_tile_deliveries, reports.LATE_TILE_DELIVERIES_SQL),
    ("light_tile_year_totals", aggregates.light_tile_year_totals, aggregates.LIGHT_TILE_YEAR_TOTALS_SQL),
    ("satellite_pair_differences", aggregates.satellite_pair_differences, aggregates.SATELLITE_PAIR_DIFFERENCES_SQL),
    ("light_per_capita_by_tile", aggregates.light_per_capita_by_tile, aggregates.LIGHT_PER_CAPITA_BY_TILE_SQL),
    ("tile_manifest", inputs.tile_manifest, inputs.TILE_MANIFEST_SQL),
    ("drop_by_pattern", inputs.drop_light_measures, inputs.DROP_BY_PATTERN_SQL),
    ("fragment_projection", inputs.fragment_projection, inputs.FRAGMENT_PROJECTION_SQL),
    ("area_weighted_ratio", inputs.area_weighted_ratio_rows, inputs.AREA_WEIGHTED_RATIO_SQL),
    ("geojson_point", inputs.geojson_point_records, inputs.GEOJSON_POINT_SQL),
    ("join_population", inputs.join_population, inputs.JOIN_POPULATION_SQL),
    ("join_nightlight", inputs.join_nightlight, inputs.JOIN_NIGHTLIGHT_SQL),
    ("star_join_views", inputs.star_join_views, inputs.STAR_JOIN_VIEWS_SQL),
    ("csv_tile_scan", inputs.csv_tile_scan, inputs.CSV_TILE_SCAN_SQL),
    ("merge_attributes", inputs.merge_attributes, inputs.MERGE_ATTRIBUTES_SQL),
    ("shape_quality_report", reports.shape_quality_report, reports.SHAPE_QUALITY_REPORT_SQL),
    ("ring_validation", reports.ring_validation, reports.RING_VALIDATION_SQL),
    ("centroid_outside_polygon", reports.centroid_outside_polygon, reports.CENTROID_OUTSIDE_POLYGON_SQL),
    ("light_measures_long", aggregates.light_measures_long, aggregates.LIGHT_MEASURES_LONG_SQL),
    ("tile_documents", etl.tile_documents, etl.TILE_DOCUMENTS_SQL),
    ("light_population_etl_compat", etl.light_population_etl_compat, etl.COMPAT_DOCUMENTS_SQL),
    ("shapefile_points", inputs.shapefile_points, inputs.SHAPEFILE_POINTS_SQL),
    ("shapefile_features", inputs.shapefile_features, inputs.SHAPEFILE_FEATURES_SQL),
    ("stamp_tile_id", inputs.stamp_tile_id, inputs.STAMP_TILE_ID_SQL),
    ("add_ratios", inputs.add_ratios_rows, inputs.ADD_RATIOS_SQL),
    ("drop_join_keys", inputs.drop_join_keys_rows, inputs.DROP_JOIN_KEYS_SQL),
    ("csv_tile_validation", reports.csv_tile_validation, reports.CSV_TILE_VALIDATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    d = sf_dir(scale)
    got = arrow_rows(job(spark, d).toArrow())
    want = arrow_rows(duck_for(d).sql(sql).to_arrow_table())
    assert len(got) == len(want)
    assert_same_rows(got, want, digits=9 if "gini" not in name else 7)
