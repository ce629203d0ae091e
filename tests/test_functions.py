import pytest
from pyspark.sql import functions as F

from quarterline.functions.labels import clean_label, strip_notes
from quarterline.functions.periods import header_quarter, index_quarter, quarter_end_date, quarter_index, seen_quarter

HEADERS = [
    ("1999 1st quarter", "199901"),
    ("1999\n2nd quarter", "199902"),
    ("1999 \n3rd quarter", "199903"),
    ("1999_\n1st_quarter", "199901"),
    ("1999  4th quarter", "199904"),
    ("2000 3nd quarter", "200003"),
    ("2024 2nd quarter [provisional]", "202402"),
    ("2024 4TH quarter", "202404"),
    ("2024 1st", "202401"),
    ("2002 4th quarter", "200204"),
    ("2024 5th quarter", None),
    ("2024 21st quarter", None),
    ("2023", None),
    ("Column1", None),
    ("", None),
]


def test_header_grammar(spark):
    df = spark.createDataFrame(HEADERS, "h string, want string")
    got = df.select("want", header_quarter("h").alias("got")).collect()
    assert [(r["want"], r["got"]) for r in got] == [(w, w) for _, w in HEADERS]


@pytest.mark.parametrize("text,want", [("2019 3rd quarter", "201903"), ("201903", "201903"),
                                       ("2019 3rd quarter [provisional]", "201903"), ("2019Q3", None),
                                       ("1984 1st quarter", "198401"), ("201905", None), (None, None)])
def test_seen_quarter(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(seen_quarter("t")).first()[0] == want


def test_quarter_arithmetic(spark):
    df = spark.createDataFrame([("200004",), ("200101",), ("199901",)], "q string")
    rows = df.select("q", quarter_index("q").alias("i"), quarter_end_date("q").alias("end")).collect()
    idx = {r["q"]: r["i"] for r in rows}
    assert idx["200101"] - idx["200004"] == 1
    assert str({r["q"]: r["end"] for r in rows}["200004"]) == "2000-12-31"
    back = spark.createDataFrame([(idx["200004"],)], "i int").select(index_quarter("i")).first()[0]
    assert back == "200004"


# Labels as they appear in published sheets: notes in front, behind, twice, and odd spacing.
LABELS = [("Imports [note 3]", "Imports"), ("[note 5] Production", "Production"),
          (" Crude oil ", "Crude oil"), ("NGLs [note 2] [note 4]", "NGLs"), ("Exports ", "Exports"),
          ("Feedstocks [note3]", "Feedstocks"), ("Oil [note 1, 2]", "Oil [note 1, 2]"),
          ("Stock_change", "Stock_change"), ("[note 1]", None)]


def test_label_cleaning(spark):
    df = spark.createDataFrame(LABELS, "t string, want string")
    got = df.select("want", clean_label("t").alias("got"), strip_notes("t").alias("raw")).collect()
    for r in got:
        assert r["got"] == r["want"]
    assert got[-1]["raw"] == ""


def test_cell_values_become_finite_numbers_or_null(spark):
    from quarterline.operators.releases import tidy
    from quarterline.sources.tables import DATASET_REGISTRY, FLOW_LAYOUTS
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    cells = [("p/r.xlsx", "d", t, 5, 1, "Column1"), ("p/r.xlsx", "d", t, 5, 2, "2001 1st quarter"),
             ("p/r.xlsx", "d", t, 5, 3, "2001 2nd quarter"), ("p/r.xlsx", "d", t, 5, 4, "2001 3rd quarter"),
             ("p/r.xlsx", "d", t, 5, 5, "2001 4th quarter"), ("p/r.xlsx", "d", t, 5, 6, "2002 1st quarter"),
             ("p/r.xlsx", "d", t, 5, 7, "2002 2nd quarter"),
             ("p/r.xlsx", "d", t, 6, 1, "Flow"), ("p/r.xlsx", "d", t, 6, 2, "[x]"), ("p/r.xlsx", "d", t, 6, 3, "NaN"),
             ("p/r.xlsx", "d", t, 6, 4, "-12"), ("p/r.xlsx", "d", t, 6, 5, "987.6"), ("p/r.xlsx", "d", t, 6, 6, "-")]
    df = spark.createDataFrame(cells, "path string, dataset string, modified_at timestamp, row_num int, "
                                      "col_num int, cell_text string")
    reg = spark.createDataFrame([], DATASET_REGISTRY)
    lay = spark.createDataFrame([], FLOW_LAYOUTS)
    got = {r["Quarter"]: r["Quantity"] for r in tidy(df, reg, lay).collect()}
    assert got == {"200101": None, "200102": None, "200103": -12.0, "200104": 987.6, "200201": None,
                   "200202": None}
