"""Nightly releases: readers switch to all new marts at once, and only if every key holds.

A night builds its marts into a release folder of its own. If a key is broken, readers keep the last good release and
the broken keys are listed; otherwise one switch puts all marts in place. A reader that has begun stays on its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.checks import check_constraints
from ledgerline.plans import build
from ledgerline.plans.models import ShopModels
from ledgerline.schemas import struct
from ledgerline.sources.sinks import read_table, write_snapshot
from ledgerline.sources.tables import RawTables
from ledgerline.sources.versions import current, new_version, publish

REPORT = "release_report"
REPORT_SCHEMA = struct("model string, release_date date, row_count bigint, total_revenue decimal(18,2)")
HELD_BACK = "held_back_keys"


def release_marts(raw: RawTables, night: dt.date, root: str) -> bool:
    """Build all marts as of ``night`` and release them under ``root``; whether their keys allowed it.

    The NULL and repeated keys of a night that was held back are stored in ``root``/held_back_keys.
    """
    release = new_version(root)
    models = ShopModels(raw, night)
    for step in (build.build_platform_marts, build.build_marketing_marts, build.build_finance_marts):
        step(models, release)
    broken = {name: build.MART_KEYS[name] for name, mart in models.written.items() if mart.key_failures}
    if broken:
        keys = check_constraints({name: models.model(name) for name in broken}, broken)
        write_snapshot(keys, f"{root}/{HELD_BACK}", night, "night")
        return False
    rows = [(name, night, mart.rows, mart.total_revenue) for name, mart in models.written.items()]
    raw.spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1).write.parquet(f"{release}/{REPORT}")
    publish(raw.spark, root, release)
    return True


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart of the current release."""
    return read_table(spark, build.mart_path(current(spark, root), name))


def released_marts(spark: SparkSession, root: str) -> DataFrame:
    """What readers find now: model, release_date, row_count and total_revenue of each mart."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{current(spark, root)}/{REPORT}").select(*[F.col(f.name) for f in REPORT_SCHEMA])
