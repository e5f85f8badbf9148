from cobertura.operators import legends as L


YELLOW = "ffc300 ffc30f ffc31e ffc82d ffc83c ffc84b ffcd5a ffcd69 ffcd78 ffd287 ffd296 ffd2a5 ffd7b4 ffd700"
RED = "ff9600 ff960f ff871e f0872d f0783c f0784b e1695a e16900 e15a0f ff5a1e ff4b2d ff4b3c f03c00"


def test_ramps_start_with_the_published_colours():
    assert L.yellow_ramp(14) == [f"#{c}" for c in YELLOW.split()]
    assert L.red_ramp(13) == [f"#{c}" for c in RED.split()]


def test_every_class_of_a_crowded_layer_has_its_colour(spark):
    rows = [("cerrado", layer, 10, f"d{i}", i) for layer in ("yearly_x", "residual_x", "cloud_x") for i in range(1, 1001)]
    classes = spark.createDataFrame(rows, "target string, layer string, class_number short, class_name string, rank int")
    found = {(r["layer"], r["label"]): r["color"] for r in L.class_legend(classes).collect()}
    for layer, colors in (("yearly_x", L.yellow_ramp(1000)), ("residual_x", L.red_ramp(1000)), ("cloud_x", ["#37fef4"] * 1000)):
        assert [found[(layer, f"10 d{i}")] for i in range(1, 1001)] == colors


def test_merged_legend_settles_ties_within_a_layer(spark):
    entries = [("caatinga", "yearly_deforestation", 13, label, color, 255) for label, color in
               (("13 d2013", "#000002"), ("13 D2013", "#000001"))]
    roles = spark.createDataFrame([("caatinga", "yearly_deforestation", 5)], "target string, layer string, priority int")
    for order in (entries, entries[::-1]):
        legend = spark.createDataFrame(order, "target string, layer string, value short, label string, color string, alpha short")
        assert L.merge_legends(legend, roles).first()["label"] == "13 D2013"
        assert L.national_legends(legend, roles, 2024).first()["label"] == "13 D2013"


def test_palette_choice_and_labels(spark):
    rows = [("amazonia", "yearly_deforestation_nf_biome", 19, "d2019", 1),
            ("amazonia", "hydrography_nf_biome", 91, "Hidrografia", 1),
            ("amazonia", "amazon_biome_border", 100, "Vegetação nativa", 1),
            ("cerrado", "biome_border", 100, "Vegetação nativa", 1),
            ("cerrado", "residual", 50, "r2010", 2)]
    df = spark.createDataFrame(rows, "target string, layer string, class_number short, class_name string, rank int")
    got = {(r["target"], r["layer"]): (r["label"], r["color"]) for r in L.class_legend(df).collect()}
    assert got[("amazonia", "yearly_deforestation_nf_biome")] == ("19 d2019", "#ffc300")
    assert got[("amazonia", "hydrography_nf_biome")] == ("91 Hidrografia", "#0513b1")
    assert got[("amazonia", "amazon_biome_border")] == ("100 Vegetação nativa florestal", "#308703")
    assert got[("cerrado", "biome_border")] == ("100 Vegetação nativa", "#308703")
    assert got[("cerrado", "residual")] == ("50 r2010", "#ff960f")


def test_style_entries(spark):
    df = spark.createDataFrame([(19, "19 d2019", "#ffc300", 255)], "value short, label string, color string, alpha short")
    row = L.style_entries(df).first()
    assert row["qml"] == '<paletteEntry color="#ffc300" label="19 d2019" value="19" alpha="255"/>'
    assert row["sld"] == '<sld:ColorMapEntry color="#ffc300" label="19 d2019" quantity="19"/>'


def test_merge_and_national_legends(spark):
    schema = "target string, layer string, value short, label string, color string, alpha short"
    legend = spark.createDataFrame([
        ("cerrado", "biome_border", 100, "100 Vegetação nativa", "#308703", 255),
        ("cerrado", "hydrography", 91, "91 Hidrografia", "#0513b1", 255),
        ("cerrado", "marco_eu_deforestation", 200, "200 Marco EU", "#b14e21", 255),
        ("cerrado", "yearly_deforestation", 19, "19 d2019", "#ffc300", 255),
        ("cerrado", "residual", 19, "19 r2019", "#ff9600", 255),
        ("pampa", "hydrography", 91, "91 Hidrografia", "#000001", 255),
        ("amazonia_legal", "hydrography", 91, "91 Hidrografia", "#000002", 255),
    ], schema)
    roles = spark.createDataFrame([
        ("cerrado", "biome_border", 0), ("cerrado", "marco_eu_deforestation", 1), ("cerrado", "hydrography", 3),
        ("cerrado", "yearly_deforestation", 5), ("cerrado", "residual", 6), ("pampa", "hydrography", 3),
        ("amazonia_legal", "hydrography", 3),
    ], "target string, layer string, priority int")
    merged = {(r["target"], r["product"], r["value"]): r["label"] for r in L.merge_legends(legend, roles).collect()}
    assert merged[("cerrado", "biome", 19)] == "19 r2019"
    assert ("cerrado", "biome", 200) not in merged and ("cerrado", "marco", 200) in merged
    assert sorted(v for (t, p, v) in merged if t == "cerrado" and p == "marco") == [91, 100, 200]
    national = {(r["name"], r["value"]): (r["label"], r["color"]) for r in L.national_legends(legend, roles, 2024).collect()}
    assert national[("br", 91)] == ("91 Hidrografia", "#000001")
    assert national[("br_2024", 100)] == ("100 Vegetação nativa", "#308703")
    assert ("br", 200) not in national and ("marco_biome_2024", 200) in national
