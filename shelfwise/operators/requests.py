"""Report requests: check each received request and extract its tenant and week.

A request body is a JSON object with ``projectId`` (tenant text) and ``startDate``
(the week, ``yyyy-MM-dd``). Spark's own JSON functions accept single quotes or text after
the object, or refuse repeated keys, so one strict reader decides everything: a small
Arrow function over the request log.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import strict_date

OK = "ok"
INPUT_INCORRECT = "input_incorrect"
MISSING_START_DATE = "missing_start_date"
BAD_START_DATE = "bad_start_date"

_FIELDS = {"has_project": pa.bool_(), "project": pa.string(), "has_start": pa.bool_(), "start": pa.string()}


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _read_body(body: str | None) -> dict | None:
    """Which of the two keys the body has, and their values if they are text; null if the
    body isn't a JSON object. Of a repeated key the last value counts."""
    try:
        found = json.loads((body or "").strip(), parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    text = lambda v: v.encode("utf-8", "replace").decode() if isinstance(v, str) else None
    project, start = found.get("projectId"), found.get("startDate")
    return {"has_project": "projectId" in found, "project": text(project), "has_start": "startDate" in found, "start": text(start)}


def _read_bodies(bodies: pa.Array) -> pa.Array:
    return pa.array([_read_body(b) for b in bodies.to_pylist()], type=pa.struct(_FIELDS.items()))


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request with ``project_id``, ``start_date`` and ``status``.

    'input_incorrect': null body, not JSON, not an object, or no ``projectId`` key (an
    empty value still counts); 'missing_start_date': no ``startDate`` key;
    'bad_start_date': ``startDate`` is not yyyy-MM-dd text naming a real date; else
    'ok' (a week that is not a Sunday is still 'ok'). White space around the body is
    ignored, and so are other keys.
    """
    read = F.arrow_udf(_read_bodies, "struct<has_project: boolean, project: string, has_start: boolean, start: string>")
    rows = requests.select("request_id", "received_at", read("body").alias("read"))
    start_date = strict_date(F.col("read.start"))
    status = (
        F.when(~F.coalesce(F.col("read.has_project"), F.lit(False)), F.lit(INPUT_INCORRECT))
        .when(~F.col("read.has_start"), F.lit(MISSING_START_DATE))
        .when(start_date.isNull(), F.lit(BAD_START_DATE))
        .otherwise(F.lit(OK))
    )
    checked = rows.select("*", status.alias("status"))
    return checked.select(
        "request_id",
        "received_at",
        F.when(F.col("status") != INPUT_INCORRECT, F.col("read.project")).alias("project_id"),
        F.when(F.col("status") == OK, start_date).alias("start_date"),
        "status",
    )
