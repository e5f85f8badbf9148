"""Written outputs read back exactly as they were computed."""

import os

from cobertura.plans import raster_queries


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stored_maps_read_back_unchanged(spark, small_root):
    stored = raster_queries.store_raster(spark, small_root)
    computed = raster_queries.overlay_layers(spark, small_root)
    assert _rows(stored) == _rows(computed)


def test_yearly_clearing_adds_up_the_cells_of_the_map(spark, small_root):
    import collections

    cells = collections.Counter()
    for r in raster_queries.overlay_layers(spark, small_root).collect():
        if r.value <= 90:
            key = ("yearly", 2000 + r.value) if r.value < 50 else ("residual", 1960 + r.value)
            cells[(r.target, *key)] += r.col_end - r.col_start
    found = raster_queries.yearly_deforestation_area(spark, small_root).collect()
    assert {(r.target, r.kind, r.year): r.cells for r in found} == cells


def test_cutoff_layer_only_replaces_the_border_beneath_it(spark, small_root):
    border = 100  # the border's class lies beneath all layers

    def cells(runs):
        return {(r.target, r.row, c): r.value for r in runs.collect() for c in range(r.col_start, r.col_end)}

    plain = cells(raster_queries.overlay_layers(spark, small_root).filter("target = 'pampa'"))
    marco = cells(raster_queries.marco_overlay(spark, small_root).filter("target = 'pampa'"))
    changed = {cell for cell, value in plain.items() if marco.get(cell) != value}
    assert changed and {plain[cell] for cell in changed} == {border}
    assert plain.keys() <= marco.keys()


def test_boundary_tables_hold_each_named_shape_once(spark, small_root):
    from cobertura.plans import boundary_queries

    counts = {(r.biome, r.kind): r.rows for r in boundary_queries.export_boundary_tables(spark, small_root).collect()}
    shapes = boundary_queries.dedupe_boundaries(spark, small_root).filter("kind <> 'municipality'")
    expected = {(r.biome, r.kind): r["count"] for r in shapes.groupBy("biome", "kind").count().collect()}
    towns = boundary_queries.municipality_model(spark, small_root).groupBy("biome").count().collect()
    assert counts == expected | {(r.biome, "municipality"): r["count"] for r in towns}
