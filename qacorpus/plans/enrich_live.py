"""Live enrichment: send pending documents to a chat model from executors.

Each task builds one client from the caller's factory and works through its
documents one at a time; the number of partitions bounds the calls in flight.
Per document: read its body, build the two chat messages, call with retries for
retryable errors (random exponential waits), clean and parse the reply, and write
an ok result beside the source at once, so a stop loses little. Errors stay with
their document: a bad source or failed call becomes an outcome row and writes
nothing, so the next run retries it. A document whose output already exists is
skipped without a call. Within a run, a task claims each document first and notes its
outcome, so a repeated or speculative copy of the task doesn't call for it again.

Calls are paid, so the outcomes are computed by exactly one action and saved;
the returned DataFrame reads the saved outcomes.
"""

from __future__ import annotations

import json
import os
import posixpath
import random
import sys
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, partial
from hashlib import sha256
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qacorpus.functions.json_values import classify_reply
from qacorpus.functions.keys import DEFAULT_SUFFIX
from qacorpus.plans.enrich import DEFAULT_MODEL, DEFAULT_PROMPT, DEFAULT_TEMPERATURE
from qacorpus.plans.store import pending_sources
from qacorpus.session import scratch_path
from qacorpus.sinks.files import checked_key, open_store
from qacorpus.sources.paths import full_path
from qacorpus.sources.store_files import list_documents


# Functions of this module run in executor-side Python workers; ship them by value so
# that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Six attempts with waits of up to a minute, and the calls themselves.
CLAIM_SECONDS = 900.0


class RetryableError(Exception):
    """A call failure worth retrying: rate limiting or a transient API error."""

    def __init__(self, kind: str = "api_error", message: str = ""):
        super().__init__(message or kind)
        self.kind = kind


class ChatClient(Protocol):
    def complete(self, messages: list[dict], model: str, temperature: float) -> str | None:
        """The first choice's text for ``messages``; raise ``RetryableError`` for retryable failures."""


@dataclass
class RetryPolicy:
    """Up to ``attempts`` calls per document, waiting a random exponential time between them."""

    attempts: int = 6
    min_wait: float = 1.0
    max_wait: float = 60.0
    sleep: Callable[[float], None] = field(default=time.sleep)

    def wait(self, attempt: int) -> float:
        """Seconds before attempt ``attempt + 1``: uniform up to min(max_wait, 2 ** attempt), at least min_wait."""
        return max(self.min_wait, random.uniform(0, min(self.max_wait, 2.0 ** attempt)))


OUTCOME_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("output_key", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("result", T.StringType()),
])


def messages_for(prompt: str, document: str) -> list[dict]:
    """The two chat messages: the caller's instruction, then the whole document."""
    return [{"role": "system", "content": prompt}, {"role": "user", "content": document}]


def call_with_retry(client: ChatClient, messages: list[dict], model: str, temperature: float,
                    retry: RetryPolicy) -> tuple[str | None, int, str | None]:
    """(reply, attempts, error). Only ``RetryableError`` is retried; other errors fail at once."""
    for attempt in range(1, retry.attempts + 1):
        try:
            return client.complete(messages, model, temperature), attempt, None
        except RetryableError as e:
            if attempt == retry.attempts:
                return None, attempt, e.kind
            retry.sleep(retry.wait(attempt))
        except Exception:  # any other failure of the client is final for this document
            return None, attempt, "client_error"
    return None, retry.attempts, "client_error"


@dataclass
class _Store:
    """A folder of documents, by key."""

    root: str

    def __post_init__(self) -> None:
        self.filesystem, self.base = open_store(self.root)

    def path(self, key: str) -> str:
        return posixpath.join(self.base, checked_key(key))

    def written_at(self, key: str) -> float | None:
        """When the document was written, or None if there is none."""
        info = self.filesystem.get_file_info(self.path(key))
        return None if info.type.name == "NotFound" else info.mtime.timestamp()

    def read(self, key: str) -> str:
        with self.filesystem.open_input_stream(self.path(key)) as f:
            return f.read().decode("utf-8")

    def write(self, key: str, text: str, replace: bool = True) -> bool:
        """Write under a hidden name first, so that no reader sees half a document.

        Without ``replace``, only one of several writers succeeds, on local disks and on
        file systems that refuse to rename a file onto another.
        """
        target = self.path(key)
        parent, name = posixpath.split(target)
        self.filesystem.create_dir(parent, recursive=True)
        hidden = posixpath.join(parent, f".{name}.{uuid.uuid4().hex}.tmp")
        with self.filesystem.open_output_stream(hidden) as f:
            f.write(text.encode("utf-8"))
        if replace:
            self.filesystem.move(hidden, target)
            return True
        try:
            # On a local disk a file can be moved onto another, but not linked.
            os.link(hidden, target) if self.filesystem.type_name == "local" else self.filesystem.move(hidden, target)
        except OSError:
            return False
        finally:
            if self.written_at(posixpath.join(posixpath.dirname(key), posixpath.basename(hidden))) is not None:
                self.filesystem.delete_file(hidden)
        return True


@dataclass
class _Claims:
    """Lets one task at a time work on a document, and tells the others how it went.

    Spark can run a second copy of a slow task, and repeats a lost one. Each document is
    claimed before its call, and its outcome is noted, so neither pays for a call again. A
    claim that is older than ``seconds`` and has no outcome belonged to a lost task.
    """

    root: str
    seconds: float

    def __post_init__(self) -> None:
        self.notes = _Store(self.root)

    def outcome(self, key: str, work: Callable[[], tuple]) -> tuple:
        name = sha256(key.encode()).hexdigest()
        while True:
            if self.notes.written_at(f"{name}/outcome") is not None:
                return tuple(json.loads(self.notes.read(f"{name}/outcome")))
            if self._claim(name):
                outcome = work()
                self.notes.write(f"{name}/outcome", json.dumps(outcome))
                return outcome
            time.sleep(0.5)

    def _claim(self, name: str) -> bool:
        n = 0
        while (since := self.notes.written_at(f"{name}/claim-{n}")) is not None:
            if time.time() - since < self.seconds:
                return False
            n += 1
        return self.notes.write(f"{name}/claim-{n}", "", replace=False)


def _enrich_partition(client_factory, prompt, model, temperature, retry, output_root, body_root, claims_root, claim_seconds):
    def enrich(key: str, output: str, body: str | None, outputs: _Store, sources: _Store | None, client) -> tuple:
        """(status, attempts, error, result) of one document."""
        try:
            done = outputs.written_at(output) is not None
        except ValueError:
            return "failed", 0, "bad_key", None
        if done:
            # Written by an earlier run: report it without calling again.
            try:
                return "ok", 0, None, json.dumps(json.loads(outputs.read(output)), separators=(",", ":"))
            except (ValueError, RecursionError):
                return "failed", 0, "bad_output", None
        try:
            document = json.dumps(json.loads(sources.read(key) if sources else body or ""))
        except (ValueError, FileNotFoundError, RecursionError):
            return "failed", 0, "bad_source", None
        reply, attempts, error = call_with_retry(client(), messages_for(prompt, document), model, temperature, retry)
        if error is not None:
            return "failed", attempts, error, None
        kind, result = classify_reply(reply)
        if kind == "falsy":
            return "skipped", attempts, None, None
        if kind != "ok":
            return "failed", attempts, kind, None
        try:
            outputs.write(output, json.dumps(json.loads(result), indent=2))
        except OSError:
            return "failed", attempts, "not_written", None
        return "ok", attempts, None, result

    def run(frames):
        # Built on the first document that needs a call, so idle tasks open no client.
        client = lru_cache(maxsize=1)(client_factory)
        outputs, sources = _Store(output_root), _Store(body_root) if body_root else None
        claims = _Claims(claims_root, claim_seconds)
        for pdf in frames:
            bodies = pdf["body"] if "body" in pdf else [None] * len(pdf)
            out = [(key, output, *claims.outcome(key, partial(enrich, key, output, body, outputs, sources, client)))
                   for key, output, body in zip(pdf["key"], pdf["output_key"], bodies, strict=True)]
            yield pd.DataFrame(out, columns=[f.name for f in OUTCOME_SCHEMA.fields])
    return run


def enrich_with_client(sources: DataFrame, output_root: str, client_factory: Callable[[], ChatClient],
                       prompt: str = DEFAULT_PROMPT, model: str = DEFAULT_MODEL,
                       temperature: float = DEFAULT_TEMPERATURE, concurrency: int = 8,
                       retry: RetryPolicy | None = None, body_root: str | None = None,
                       outcomes_path: str | None = None, claim_seconds: float = CLAIM_SECONDS) -> DataFrame:
    """Enrich ``sources`` (key, output_key and body, or bodies read from ``body_root``) with a live model.

    ``concurrency`` partitions bound the calls in flight. Ok results are written to
    ``{output_root}/{output_key}`` (indent 2). Returns one outcome row per source,
    saved by a single action so that no document is sent twice for one run.
    ``claim_seconds`` must exceed the time that one document takes with all retries: after
    it, a document whose task was lost is sent again.
    """
    spark = sources.sparkSession
    retry = retry or RetryPolicy()
    cols = ["key", "output_key"] + (["body"] if "body" in sources.columns and body_root is None else [])
    work = sources.select(*cols).repartition(concurrency)
    outcomes = work.mapInPandas(
        _enrich_partition(client_factory, prompt, model, temperature, retry, full_path(spark, output_root),
                          body_root and full_path(spark, body_root), full_path(spark, scratch_path(spark, "enrich-claims")),
                          claim_seconds), OUTCOME_SCHEMA)
    outcomes_path = outcomes_path or scratch_path(spark, "enrich-outcomes")
    outcomes.write.parquet(outcomes_path)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(outcomes_path)


def enrich_store(spark: SparkSession, store: DataFrame, output_root: str, client_factory: Callable[[], ChatClient],
                 prompt: str = DEFAULT_PROMPT, model: str = DEFAULT_MODEL,
                 temperature: float = DEFAULT_TEMPERATURE, concurrency: int = 8, retry: RetryPolicy | None = None,
                 suffix: str = DEFAULT_SUFFIX, body_root: str | None = None) -> DataFrame:
    """Resumable enrichment of a document store listing (``key`` and optionally ``body``).

    Only sources without an output are sent; with nothing pending no task runs a call.
    """
    pending = pending_sources(store, suffix)
    return enrich_with_client(pending, output_root, client_factory, prompt, model, temperature, concurrency,
                              retry, body_root)


def enrich_folder(spark: SparkSession, store_root: str, client_factory: Callable[[], ChatClient],
                  suffix: str = DEFAULT_SUFFIX, prompt: str = DEFAULT_PROMPT, model: str = DEFAULT_MODEL,
                  temperature: float = DEFAULT_TEMPERATURE, concurrency: int = 8,
                  retry: RetryPolicy | None = None) -> DataFrame:
    """Enrich every document below ``store_root`` that has no output yet, writing outputs beside their sources.

    Only keys are listed first; each task reads a document when its turn comes. A
    document that cannot be read, or fails, becomes an outcome row and stops no other.
    """
    return enrich_store(spark, list_documents(spark, store_root).select("key"), store_root, client_factory, prompt,
                        model, temperature, concurrency, retry, suffix, body_root=store_root)


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Documents per status in an enrichment run."""
    return outcomes.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
