"""Shared fixtures: a local session, the table folders, and the ten-row golden catalog."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tagtally.plans.inputs import KeywordJob
from tagtally.sources.stopwords import default_stopwords


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tagtally-tests-")
    session = (SparkSession.builder.master("local[4]").appName("tagtally-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


# Product rows made up for the tests: each row exercises one text or id rule.
GOLDEN_ROWS = [
    (1, 1, "Tops", "Floral Tunic", "The floral lace tunic, in blue."),
    (1, 2, None, "Ghost Tunic", "floral"),
    (1, 3, "Tops", "Off-The-Shoulder  Top", None),
    (2, 1, "Dresses", "FLORAL tunic", "Off the shoulder & cold shoulder"),
    (2, 2, "", "Lace Tunic", "lace"),
    (3, 1, "Tops", "Cold-Shoulder Sleeve", "It's 100% cotton\nlace; don't iron"),
    (4, 1, "Skirts", None, "Crêpe A-line maxi"),
    (5, 1, "Dresses", "Women's Retro Maxi", "Blue paisley cotton, casual ruffle sleeve"),
    (5, 2, "Tops", "Blue Lace Tunic", "Blue red floral sleeve"),
    (6, 1, "Tops", "Floral Tunic", "never read"),
]

GOLDEN_LEXICON = [
    ("TUNIC", "Product", "Type"),
    ("BLUE", "Attributes", "Colour"), ("red", "Attributes", "Colour"),
    ("FLORAL", "Attributes", "Pattern"), ("PAISLEY", "Attributes", "Pattern"),
    ("LACE", "Attributes", "Material"), ("COTTON", "Attributes", "Material"),
    ("CREPE", "Attributes", "Material"),
    ("LACE", "Attributes", "Structure"), ("RUFFLE", "Attributes", "Structure"),
    ("CASUAL", "Attributes", "Look"), ("WOMENS", "Attributes", "Person"),
    ("RETRO", "Attributes", "Style"), ("MAXI", "Attributes", "Shape"),
    ("ALINE", "Attributes", "Shape"),
    ("OFFTHESHOULDER", "Attributes", "Part"), ("OFF THE SHOULDER", "Attributes", "Part"),
    ("COLDSHOULDER", "Attributes", "Part"), ("COLD SHOULDER", "Attributes", "Part"),
    ("SLEEVE", "Attributes", "Part"),
]


def write_golden_tables(spark: SparkSession, folder: str) -> str:
    """Write the golden catalog as the five input tables of a table folder."""
    start = dt.datetime(2024, 2, 1)
    files = spark.createDataFrame(
        [(f"sheet{i}.xlsx", start + dt.timedelta(days=i), 1000) for i in range(1, 7)],
        "sheet_name string, modified_date timestamp, size_bytes bigint")
    listings = spark.createDataFrame(
        [(f"sheet{s}.xlsx", r, cat, "Brand", "Shop", style, None, "USD", 10.0, 0.0,
          "2024-01-05", desc) for s, r, cat, style, desc in GOLDEN_ROWS],
        "sheet_name string, row_index int, category string, brand string, retailer string, "
        "style_name string, color string, currency string, original_price double, "
        "markdown_pct double, extract_date_raw string, product_description string")
    lexicon = spark.createDataFrame(
        [(w, m, s, None) for w, m, s in GOLDEN_LEXICON],
        "rev_word string, main_tag string, sub_tag string, entry_note string")
    variants = spark.createDataFrame([("off_shoulder", "OFFTHESHOULDER")],
                                     "group_name string, spelling string")
    tables = {"sheet_files": files, "listings": listings, "lexicon_entries": lexicon,
              "stopword_list": default_stopwords(spark), "spelling_variants": variants}
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="session")
def golden_dir(spark):
    return write_golden_tables(spark, tempfile.mkdtemp(prefix="tagtally-golden-"))


@pytest.fixture()
def golden(spark, golden_dir):
    return KeywordJob.from_folder(spark, golden_dir, limit=5)
