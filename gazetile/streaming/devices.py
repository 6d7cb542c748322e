"""Per-device streaming state in Spark's state store. A micro-batch accesses state only for the devices it contains."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from gazetile.functions.times import utc_day
from gazetile.schemas import DOUBLE, INT, LONG, nullable_struct

_REPORT_FIELDS = {"micros": LONG, "point_id": LONG, "lon": DOUBLE, "lat": DOUBLE}
_STATE_FIELDS = {**_REPORT_FIELDS, "days": ArrayType(INT)}


def _keep_latest_per_device_day(
    chunks: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for reports in chunks:
        yield reports.sort_values(["micros", "point_id"]).drop_duplicates(
            ["device_id", "day"], keep="last"
        )


def _update_device_state(
    device: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous_state = state.getOption
    latest_report, active_days = (
        (tuple(previous_state[:-1]), set(previous_state[-1]))
        if previous_state
        else ((), set())
    )
    for reports in chunks:
        latest_report = max(
            latest_report, *zip(*(reports[name].tolist() for name in _REPORT_FIELDS))
        )
        active_days.update(reports["day"].tolist())
    state.update((*latest_report, sorted(active_days)))
    if previous_state:
        yield pd.DataFrame(
            [(*device, *previous_state)], columns=["device_id", *_STATE_FIELDS]
        )


def with_last_seen(points: DataFrame) -> DataFrame:
    """Add a state row for each previously seen device in a micro-batch of trackable points.

    The state row is the device's latest point from earlier batches. Only state rows have `days`: the device's active
    UTC days in those batches. To avoid skew, state input is deduplicated by device and day before the shuffle.
    """
    time_columns = F.unix_micros("ts").alias("micros"), F.unix_date(
        utc_day("ts")
    ).alias("day")
    reports = points.select("device_id", "point_id", "lon", "lat", *time_columns)
    by_device = reports.mapInPandas(
        _keep_latest_per_device_day, reports.schema
    ).groupBy("device_id")
    previous_states = by_device.applyInPandasWithState(
        _update_device_state,
        nullable_struct(device_id=LONG, **_STATE_FIELDS),
        nullable_struct(**_STATE_FIELDS),
        "append",
        GroupStateTimeout.NoTimeout,
    )
    decoded_columns = {
        "ts": F.timestamp_micros("micros"),
        "days": F.transform("days", F.date_from_unix_date),
    }
    new_points = points.select("device_id", "point_id", "lon", "lat", "ts")
    return new_points.unionByName(
        previous_states.withColumns(decoded_columns).drop("micros"),
        allowMissingColumns=True,
    )
