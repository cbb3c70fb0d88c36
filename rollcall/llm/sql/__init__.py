"""Spark-independent DuckDB reference SQL for selected corpus queries. Each query reads a view named `documents`."""

from pathlib import Path

_FOLDER = Path(__file__).parent

IDENTICAL_TEXT_GROUPS = (_FOLDER / "identical_text_groups.sql").read_text()
JACCARD_CLASSES = (_FOLDER / "jaccard_classes.sql").read_text()
TEXTS_WITHOUT_BOILERPLATE = (_FOLDER / "texts_without_boilerplate.sql").read_text()
