"""CSV records whose fields hold line breaks, read in blocks that cut through them."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F

from incidentlens.plans.calendar import peak_months
from incidentlens.sources import csv_records
from incidentlens.sources.csv_records import read_records
from incidentlens.sources.extracts import CSV_RECORD_OPTIONS
from incidentlens.sources.sinks import write_report


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(("block", "stretch"), [(40, 10_000), (300, 3), (1_000_000, 10_000), (1_000_000, 7)])
def test_records_are_those_of_the_csv_module(spark, tmp_path, monkeypatch, line_end, block, stretch):
    monkeypatch.setattr(csv_records, "LINES_PER_STRETCH", stretch)
    # Made-up fields of everything that CSV must quote.
    draw, expected = random.Random(4), []
    for number in range(2):
        with open(tmp_path / f"{number}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerow(["x", "y", "z"])
            for i in range(80):
                row = ["".join(draw.choice(["a", '"', "\n", "\r\n", "\r", ",", " ", "é"]) for _ in range(draw.choice([0, 2, 60])))
                       for _ in range(2)]
                writer.writerow([*row, i])
                expected.append((row[0] or None, row[1] or None, str(i)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        fields = F.from_csv("value", F.lit("x string, y string, z string"), CSV_RECORD_OPTIONS)
        found = read_records(spark, str(tmp_path)).select(fields.alias("f")).select("f.*").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_only_stretches_with_line_breaks_in_fields_are_moved(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "LINES_PER_STRETCH", 4)
    # Made-up files: a header over two lines, blank lines, a file of a header alone, and an empty one.
    texts = {"plain": 'a,b\n1,"x"\n\n2,"say ""y"""\n3,\n4,z\n5,z', "broken": '"a\nb",c\n1,x\n2,y\n3,z\n4,z\n5,"u\n\nv"\n6,\n',
             "header": "a,b\n", "empty": ""}
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text)

    def moved_and_found(*names):
        records = read_records(spark, [str(tmp_path / f"{name}.csv") for name in names])
        found = sorted(r["value"] for r in records.collect())
        plan = records._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        return "collect_list" in plan, found

    plain, broken = ['1,"x"', '2,"say ""y"""', "3,", "4,z", "5,z"], ["1,x", "2,y", "3,z", "4,z", '5,"u\n\nv"', "6,"]
    assert moved_and_found("plain", "header", "empty") == (False, plain)
    assert moved_and_found(*texts) == (True, sorted(plain + broken))


def test_a_written_report_reads_back_in_order(spark, sf_dir, tmp_path):
    report = peak_months(spark, sf_dir)
    write_report(report, str(tmp_path / "report"))
    back = spark.read.option("header", True).schema(report.schema).csv(str(tmp_path / "report"))
    parts = back.select("*", F.col("_metadata.file_name").alias("part"), F.monotonically_increasing_id().alias("at"))
    assert [r[:-2] for r in parts.orderBy("part", "at").collect()] == [tuple(r) for r in report.collect()]
