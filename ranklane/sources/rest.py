"""REST extraction on the executors, and validation of the fetched records with Spark expressions.

Requests are rows of a DataFrame; ``mapInPandas`` calls the transport for each
row on the executors (retrying errors and empty bodies, following pages until
an empty page), so many requests run in parallel and no response passes
through the driver. The transport is injected: any callable
``(url, params) -> (status, body_text)``.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str, Mapping[str, str]], tuple[int, str]]

_RESPONSE_SCHEMA = "request_id string, page int, status int, body string, error string"


def fetch(requests: DataFrame, transport: Transport, default_params: Mapping[str, str] | None = None,
          retries: int = 3, backoff_seconds: float = 0.0, page_param: str | None = None) -> DataFrame:
    """Call the endpoint for every ``(request_id, url, params_json)`` row.

    Per-call params override the defaults. A call is retried up to ``retries``
    times on an exception, a status other than 200, or an empty body. With
    ``page_param`` set, pages 1, 2, ... are fetched until a page holds no records.
    """
    defaults = dict(default_params or {})

    def call(url: str, params: dict) -> tuple[int, str, str | None]:
        last_error = None
        for attempt in range(retries + 1):
            try:
                status, body = transport(url, params)
                if status == 200 and body and body.strip():
                    json.loads(body)
                    return status, body, None
                last_error = f"status {status}" if status != 200 else "empty body"
            except Exception as exc:
                last_error = type(exc).__name__
            if backoff_seconds and attempt < retries:
                time.sleep(backoff_seconds * (2**attempt))
        return -1, "", last_error

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                params = {**defaults, **json.loads(rec.params_json or "{}")}
                page = 1
                while True:
                    if page_param:
                        params[page_param] = str(page)
                    status, body, error = call(rec.url, params)
                    out.append((rec.request_id, page, status, body if error is None else None, error))
                    if error is not None or not page_param or _is_empty_page(body):
                        break
                    page += 1
            yield pd.DataFrame(out, columns=["request_id", "page", "status", "body", "error"])

    return requests.select("request_id", "url", "params_json").mapInPandas(run, _RESPONSE_SCHEMA)


def _is_empty_page(body: str) -> bool:
    return json.loads(body) == []


def records(responses: DataFrame) -> DataFrame:
    """One row per JSON record of every successful response, keys lower-cased, values kept as text."""
    ok = responses.filter(F.col("error").isNull())
    arr = F.from_json("body", "array<map<string,string>>")
    exploded = ok.select("request_id", "page", F.explode(arr).alias("_rec"))
    return exploded.select("request_id", "page", F.transform_keys("_rec", lambda k, v: F.lower(k)).alias("record"))


def validate(recs: DataFrame, required: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Split records into valid rows (typed columns) and rejects with their errors.

    ``required`` lists (field, Spark type); a field fails when it is missing,
    null, or does not cast to its type.
    """
    checks = []
    typed = []
    for name, dtype in required:
        raw = F.col("record").getItem(name)
        val = raw.try_cast(dtype)
        checks.append(F.when(raw.isNull(), F.lit(f"missing {name}")).when(val.isNull(), F.lit(f"bad {name}")))
        typed.append(val.alias(name))
    with_errors = recs.withColumn("errors", F.filter(F.array(*checks), lambda e: e.isNotNull()))
    valid = with_errors.filter(F.size("errors") == 0).select("request_id", "page", *typed)
    rejected = with_errors.filter(F.size("errors") > 0).select("request_id", "page", F.to_json("record").alias("record"), "errors")
    return valid, rejected
