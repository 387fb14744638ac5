import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

UTC = dt.timezone.utc

# Hand-written CSV exports (made up for the test): quoted comma, doubled quotes,
# quoted newline, the text NA, an unquoted empty field, a quoted empty field and
# padding that must be kept.
FILE_A = (
    'texto,etiqueta\n'
    '"hola, mundo",positivo\n'
    '"she said ""hi""",neutral\n'
    '"two\nlines",negativo\n'
    'NA,Positivo\n'
    ',negativo\n'
    '"",neutral\n'
    '"  padded\t",\n'
)
FILE_B = 'texto,etiqueta\nuno,positivo\ndos,negativo\n'


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    root = tmp_path_factory.mktemp("exports")
    (root / "b_0001.csv").write_text(FILE_B, encoding="utf-8")
    (root / "a_0000.csv").write_text(FILE_A, encoding="utf-8")
    return str(root)


def test_large_spread(spark):
    from opinari.operators.timestamps import assign_ingest_times
    df = assign_ingest_times(spark.range(500).withColumnRenamed("id", "id"))
    span = df.agg((F.unix_seconds(F.max("ingested_at")) - F.unix_seconds(F.min("ingested_at"))).alias("s")).first()
    assert span["s"] >= 80 * 86400
