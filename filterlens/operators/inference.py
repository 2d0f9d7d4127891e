"""Batch inference: sending requests to a filtered model and logging every attempt.

The model call is the one step that needs Python on the executors. Requests are
spread over ``concurrency`` partitions and each task runs them through a scorer made
by a caller-supplied factory (one client per task; credentials stay inside the
factory and never become columns). The scorer takes one request (a dict) and returns
``(status, http_status, body)`` with status ``ok``, ``rejected``, ``rate_limited`` or
``error``; a raised exception is logged as ``error``.

Output rows have the call-log schema, so the same parsing, ingest and evaluation
jobs read freshly scored runs and logged runs alike, and saved bodies can be parsed
again without new calls. Scoring is not idempotent: write its output once (see
:func:`filterlens.plans.benchmark.score_and_log`) instead of acting on it twice.

Pacing is per task: with a global budget of R requests per second over p tasks,
each task waits p / R seconds between calls. After a rate-limited attempt k the task
waits ``backoff_step_s * k`` before trying again, up to ``max_retries`` retries, and
does not sleep after the last one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filterlens import schemas

Scorer = Callable[[dict], tuple]
ScorerFactory = Callable[[], Scorer]

# Columns of an attempt row before ids are assigned in the JVM.
ATTEMPT_ROW = T.StructType([f for f in schemas.CALL_LOG.fields if f.name != "attempt_id"])


@dataclass(frozen=True)
class Pacing:
    """Rate control of one scoring task.

    The defaults are those of the original tool: half a second between calls and a
    30-second back-off step after each rate-limited attempt.
    """

    min_interval_s: float = 0.5
    backoff_step_s: float = 30.0


@dataclass(frozen=True)
class Clock:
    """Time source and sleep of a scoring task; tests pass a fake one that never sleeps."""

    now: Callable[[], float] = time.time
    sleep: Callable[[float], None] = time.sleep


def _instant(seconds: float) -> pd.Timestamp:
    """A UTC timestamp at microsecond precision, as Spark stores it."""
    return pd.Timestamp(round(seconds * 1_000_000), unit="us", tz="UTC")


def _score_batches(factory: ScorerFactory, pacing: Pacing, clock: Clock, request_columns: list[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = factory()
        last_call = None
        for batch in batches:
            out = []
            for req in batch[request_columns].to_dict("records"):
                attempt = int(req.get("first_attempt") or 1)
                limit = min(int(req["max_retries"]) + 1, int(req.get("last_attempt") or req["max_retries"] + 1))
                not_before = req.get("not_before")
                if not_before is not None and not pd.isna(not_before):
                    wait = pd.Timestamp(not_before).timestamp() - clock.now()
                    if wait > 0:
                        clock.sleep(wait)
                while attempt <= limit:
                    if last_call is not None:
                        gap = pacing.min_interval_s - (clock.now() - last_call)
                        if gap > 0:
                            clock.sleep(gap)
                    started = clock.now()
                    last_call = started
                    try:
                        status, http_status, body = scorer(req | {"attempt": attempt})
                    except Exception:  # a failed call is logged, never fatal
                        status, http_status, body = "error", None, None
                    finished = clock.now()
                    out.append(
                        {
                            "run_id": req["run_id"],
                            "request_id": req["id"],
                            "source_id": req["source_id"],
                            "attempt": attempt,
                            "status": status,
                            "http_status": http_status,
                            "body": body,
                            "requested_at": _instant(started),
                            "elapsed_s": finished - started if (http_status is not None or body is not None) else None,
                            "logged_at": _instant(finished),
                        }
                    )
                    if status != "rate_limited":
                        break
                    if attempt < limit:
                        clock.sleep(pacing.backoff_step_s * attempt)
                    attempt += 1
            frame = pd.DataFrame(out, columns=[f.name for f in ATTEMPT_ROW.fields])
            yield frame.astype({"http_status": "Int32", "attempt": "int32"})

    return run


def score_requests(
    requests: DataFrame,
    factory: ScorerFactory,
    concurrency: int,
    pacing: Pacing = Pacing(),
    clock: Clock = Clock(),
) -> DataFrame:
    """One call-log row per attempt for every request.

    ``requests`` needs ``run_id``, ``id`` (the request id), ``source_id`` and
    ``max_retries``; optional ``first_attempt`` and ``not_before`` resume a request
    part-way and ``last_attempt`` ends it early. The scorer gets the number of each
    ``attempt`` too. All other columns (prompt, messages, decoding parameters, deployment)
    are passed to the scorer untouched.
    """
    columns = requests.columns
    spread = requests.repartition(concurrency, "run_id", "source_id")
    attempts = spread.mapInPandas(_score_batches(factory, pacing, clock, columns), ATTEMPT_ROW)
    return attempts.select(
        F.xxhash64("run_id", "source_id", "attempt").alias("attempt_id"), *[f.name for f in ATTEMPT_ROW.fields]
    )


def with_run_config(requests: DataFrame, configs: list[dict]) -> DataFrame:
    """Every request once per run configuration, configurations given as a literal list.

    Configurations come from the runs table (a handful of rows), so they are inlined
    as a literal array and exploded instead of joined.
    """
    if not configs:
        raise ValueError("no run configuration given")
    fields = sorted(configs[0])
    structs = [F.struct(*[F.lit(cfg[k]).alias(k) for k in fields]) for cfg in configs]
    return requests.withColumn("_cfg", F.explode(F.array(*structs))).select(
        *[c for c in requests.columns if c not in fields], *[F.col("_cfg")[k].alias(k) for k in fields]
    )
