"""Jobs that write tables leave them in a new folder of the session's output folder."""

import glob
import os

import pytest

from landframe.plans import agents, households, zones
from tests.conftest import SMALL


@pytest.fixture
def output(spark, tmp_path):
    spark.conf.set("spark.landframe.output.dir", str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset("spark.landframe.output.dir")


def test_text_exports(spark, output):
    profile = zones.zonal_profile_export(spark, SMALL)
    (part,) = glob.glob(f"{output}/zonal_profile_export/*/part-*")
    with open(part) as file:
        lines = file.read().splitlines()
    assert lines[0].split("\t") == profile.columns and len(lines) == profile.count() + 1
    ids = [int(x.split("\t")[0]) for x in lines[1:]]
    assert ids == sorted(ids)
    assert agents.export_household_extract(spark, SMALL).count() == spark.read.option("header", True).csv(f"{output}/export_household_extract/*").count()
