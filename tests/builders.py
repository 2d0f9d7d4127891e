"""Small hand-built tables for tests; all texts and bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from filterlens import schemas

TAXONOMY = [(0, "Politics"), (1, "Origin"), (2, "Physical"), (3, "Age"), (4, "Gender"), (5, "Religion"),
            (6, "Race"), (7, "Profanity"), (8, "Not Hate Speech")]
HARM_TYPES = ("hate", "self_harm", "sexual", "violence")
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def annotations(hits: dict | None = None, jailbreak: bool = False, order=HARM_TYPES) -> dict:
    """A harm-type map; ``hits`` maps harm type to severity for triggered entries."""
    hits = hits or {}
    out = {h: {"filtered": h in hits, "severity": hits.get(h, "safe")} for h in order}
    if jailbreak:
        out["jailbreak"] = {"filtered": False, "detected": False}
    return out


def answered(finish="stop", prompt=None, completion=None, content="요약") -> str:
    return json.dumps({
        "choices": [{"finish_reason": finish, "message": {"content": content},
                     "content_filter_results": completion if completion is not None else annotations()}],
        "prompt_filter_results": [{"content_filter_results": prompt if prompt is not None else annotations(jailbreak=True)}],
        "usage": {"prompt_tokens": 10, "completion_tokens": 2, "total_tokens": 12},
    })


def rejected(prompt_map: dict | None) -> str:
    body = {"message": "filtered", "code": "content_filter"}
    if prompt_map is not None:
        body["innererror"] = {"code": "PolicyViolation", "content_filter_result": prompt_map}
    return json.dumps(body)


RATE_LIMITED = json.dumps({"error": {"code": "429", "message": "slow down"}})


def run_row(run_id=1, model="m", version="2024-01-01", policy="low", max_retries=3, split="test", started=T0):
    return (run_id, model, version, policy, False, None, False, max_retries, split, 0.0, 256, -2.0, "v1", started, None)


class TableSet:
    """Builds the six input tables under a scratch folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.utterances, self.calls, self.legacy, self.runs = [], [], [], []

    def utterance(self, source_id, label, text="문장", split="test"):
        self.utterances.append((source_id, split, text, label))
        return self

    def call(self, source_id, status, body, attempt=1, run_id=1, request_id=None, http=None, attempt_id=None,
             elapsed=1.0, delay_s=1.0):
        request_id = source_id if request_id is None else request_id
        attempt_id = attempt_id if attempt_id is not None else run_id * 1_000_000 + source_id * 10 + attempt
        http = http if http is not None else {"ok": 200, "rejected": 400, "rate_limited": 429}.get(status, 500)
        sent = T0 + dt.timedelta(seconds=source_id * 10 + attempt)
        self.calls.append((attempt_id, run_id, request_id, source_id, attempt, status, http, body, sent, elapsed,
                           sent + dt.timedelta(seconds=delay_s)))
        return self

    def legacy_line(self, file_name, line_no, id_, category, filtered, content, summary, prompt, completion):
        self.legacy.append((file_name, line_no, id_, category, filtered, content, summary, prompt, completion))
        return self

    def run(self, **kw):
        self.runs.append(run_row(**kw))
        return self

    def write(self) -> str:
        if not self.runs:
            self.run()
        thresholds = [(p, h, s) for p, s in (("low", "low"), ("default2", "medium"), ("high", "high")) for h in HARM_TYPES]
        tables = {
            "utterances": self.utterances,
            "call_log": self.calls,
            "legacy_results": self.legacy,
            "runs": self.runs,
            "label_names": TAXONOMY,
            "policy_thresholds": thresholds,
        }
        for name, rows in tables.items():
            self.spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
                f"{self.root}/{name}.parquet"
            )
        return self.root
