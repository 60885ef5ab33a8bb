"""Test that Spark's generated code for CSV decoding stays below the JIT compilation limit."""

import re

from pyspark.sql import DataFrameWriter

from macropanel.plans.landing import land_facts
from macropanel.sources.tables import read_table
from tests.support.builders import write_files
from tests.support.compare import collect_rows

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def test_fact_decoding_codegen_stays_below_jit_limit(
    spark, tmp_path, configure, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        if "value" in writer._df.columns:
            writer._df.explain("codegen")
        original_write(writer, *args, **kwargs)

    configure("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    # Synthetic download.
    files = {"short_term/a.csv": 'Value,LOCATION,Subject\n1.5,,"a ""b""\nc,d"\n'}
    land_facts(spark, write_files(tmp_path / "downloads", files), str(tmp_path))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
    facts = read_table(spark, str(tmp_path), "indicator_facts")
    actual = facts.select("subject_name", "location", "measure", "value")
    assert collect_rows(actual) == [('a "b"\nc,d', None, None, 1.5)]
