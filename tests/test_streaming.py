"""Streaming jobs survive stops and restarts: files arrive between runs."""

from __future__ import annotations

import os
import shutil

from incidentlens import streaming
from incidentlens.operators.sites import SiteIndex, collect_sites
from incidentlens.plans import calendar, distances, storage
from incidentlens.sources.extracts import load_incidents
from incidentlens.sources.lookups import read_stations
from incidentlens.streaming.extracts import (
    current_counts,
    monthly_keys,
    nearest_by_division,
    read_extract_stream,
    running_counts,
    running_nearest,
)


def arrive(sf_dir: str, folder: str, name: str) -> None:
    shutil.copy(os.path.join(sf_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))


def test_ingest_resumes_without_loss_or_double_writes(spark, sf_dir, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    arrive(sf_dir, source, "crimes_2010_2019")
    streaming.ingest_stream(read_extract_stream(spark, source), out, ckpt)
    first = spark.read.parquet(out).count()
    # a rerun with nothing new writes nothing
    streaming.ingest_stream(read_extract_stream(spark, source), out, ckpt)
    assert spark.read.parquet(out).count() == first
    arrive(sf_dir, source, "crimes_2020_on")
    streaming.ingest_stream(read_extract_stream(spark, source), out, ckpt)
    got = sorted(map(tuple, spark.read.parquet(out).collect()), key=str)
    expected = sorted(map(tuple, load_incidents(spark, sf_dir).collect()), key=str)
    assert got == expected


def test_running_counts_keep_state_across_restarts(spark, sf_dir, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    for name in ("crimes_2020_on", "crimes_2010_2019"):
        arrive(sf_dir, source, name)
        running_counts(monthly_keys(read_extract_stream(spark, source)), ["year", "month"], out, ckpt)
    got = sorted(map(tuple, current_counts(spark, out, ["year", "month"]).collect()))
    expected = sorted(map(tuple, calendar.monthly_counts(spark, sf_dir).collect()))
    assert got == expected


def test_running_nearest_counts_each_report_once(spark, sf_dir, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch_dir, "choices"), os.path.join(scratch_dir, "ckpt")
    index = SiteIndex(collect_sites(read_stations(spark, sf_dir)))
    for name in ("crimes_2010_2019", "crimes_2020_on"):
        arrive(sf_dir, source, name)
        running_nearest(read_extract_stream(spark, source), index, out, ckpt)
    got = sorted(map(tuple, nearest_by_division(spark, out, index).collect()))
    expected = sorted(map(tuple, distances.weapon_nearest_by_division(spark, sf_dir).collect()))
    assert got == expected


def test_exact_duplicates_dropped_once(spark, sf_dir, scratch_dir):
    got = streaming.stream_drop_exact_duplicates(spark, sf_dir, output=scratch_dir)
    raw = spark.read.parquet(os.path.join(sf_dir, "crimes_2010_2019.parquet")).unionByName(
        spark.read.parquet(os.path.join(sf_dir, "crimes_2020_on.parquet")))
    assert got.count() == raw.distinct().count()
    assert got.distinct().count() == got.count()


def test_streams_read_extracts_kept_as_folders(spark, sf_dir, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    for name in ("crimes_2010_2019", "crimes_2020_on"):
        spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet")).repartition(3).write.parquet(
            os.path.join(source, f"{name}.parquet"))
    out = os.path.join(scratch_dir, "out")
    streaming.ingest_stream(read_extract_stream(spark, source), out, os.path.join(scratch_dir, "ckpt"))
    assert spark.read.parquet(out).count() == load_incidents(spark, sf_dir).count()


def test_repeated_reports_resume_and_replace(spark, sf_dir):
    rows = streaming.stream_drop_exact_duplicates(spark, sf_dir).count()
    assert streaming.stream_drop_exact_duplicates(spark, sf_dir).count() == rows
    first = [tuple(r) for r in storage.write_incidents_by_year(spark, sf_dir).collect()]
    assert [tuple(r) for r in storage.write_incidents_by_year(spark, sf_dir).collect()] == first
