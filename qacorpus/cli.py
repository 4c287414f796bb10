"""Command line for the main jobs, for ``spark-submit`` or ``python -m qacorpus.cli``.

    clean       build documents for tags and write one JSON file per document
    clean-files the same from JSON envelope files instead of landed tables
    incremental rewrite only the documents touched after a time
    land        write crawled items as JSON envelope files of bounded size
    quarantine  copy error envelopes and bad items to quarantine tables
    enrich      apply a recorded enrichment run to a store folder
    enrich-store  enrich the documents of a store folder that have no output yet
    refresh     clean tags into a store folder and enrich what has no output, in one run
    report      run one report over the landed tables and save it as Parquet

``enrich-store`` and ``refresh`` ask the model behind ``--client module:factory``, where
``factory()`` builds an object with ``complete(messages, model, temperature)``. Without a
client they replay the logged runs in the landed tables.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are those of the submit command.
"""

from __future__ import annotations

import argparse
import importlib
import json

from pyspark.sql import SparkSession

from qacorpus.functions.keys import DEFAULT_SUFFIX
from qacorpus.plans import calls, clean, clean_files, corpus_table, crawl, enrich, profiles, refresh, store, versions
from qacorpus.plans.enrich_live import outcome_summary
from qacorpus.sources import tables

# Reports the ``report`` command can save, by name.
REPORTS = {
    "tag_coverage_report": profiles.tag_coverage_report,
    "answers_per_question_histogram": profiles.answers_per_question_histogram,
    "top_answered_questions": profiles.top_answered_questions,
    "document_size_profile": profiles.document_size_profile,
    "html_feature_profile": profiles.html_feature_profile,
    "validate_envelopes": crawl.validate_envelopes,
    "crawl_completeness": crawl.crawl_completeness,
    "crawl_quota_by_day": crawl.crawl_quota_by_day,
    "out_of_order_pages": crawl.out_of_order_pages,
    "refetched_items": crawl.refetched_items,
    "orphan_answers": crawl.orphan_answers,
    "unanswered_questions": crawl.unanswered_questions,
    "latest_question_versions": versions.latest_question_versions,
    "merge_question_history": versions.merge_question_history,
    "check_output_layout": store.check_output_layout,
    "check_required_keys": store.check_required_keys,
    "classify_document_shapes": store.classify_document_shapes,
    "pending_documents": store.pending_documents,
    "store_progress_by_prefix": store.store_progress_by_prefix,
    "duplicate_documents_across_users": corpus_table.duplicate_documents_across_users,
    "run_outcome_summary": calls.run_outcome_summary,
    "call_outcomes_by_hour": calls.call_outcomes_by_hour,
    "token_usage_by_run": calls.token_usage_by_run,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="qacorpus")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("clean")
    c.add_argument("--input", required=True, help="folder of the landed tables")
    c.add_argument("--output", required=True, help="store root the documents are written below")
    c.add_argument("--tags", nargs="+", default=["all"])
    c.add_argument("--user", default=clean.DEFAULT_USER)
    c.add_argument("--shape", choices=sorted(clean.SHAPES), default="keyed")
    f = sub.add_parser("clean-files")
    f.add_argument("--input", required=True, help="folder of the JSON envelope files")
    f.add_argument("--output", required=True, help="store root the documents are written below")
    f.add_argument("--tags", nargs="+", default=["all"])
    f.add_argument("--user", default=clean.DEFAULT_USER)
    f.add_argument("--topics", help="folder with the topic_tags table that says what `all` means; default: every tag with files")
    i = sub.add_parser("incremental")
    i.add_argument("--input", required=True)
    i.add_argument("--output", required=True)
    i.add_argument("--since", required=True, help="UTC time, e.g. 2026-09-01T00:00:00")
    i.add_argument("--tags", nargs="+", default=["all"])
    i.add_argument("--user", default=clean.DEFAULT_USER)
    land = sub.add_parser("land")
    land.add_argument("--input", required=True)
    land.add_argument("--output", required=True)
    land.add_argument("--max-items", type=int, default=100)
    q = sub.add_parser("quarantine")
    q.add_argument("--input", required=True)
    q.add_argument("--output", required=True)
    e = sub.add_parser("enrich")
    e.add_argument("--input", required=True, help="folder with store_objects and model_replies")
    e.add_argument("--store", required=True, help="store root the outputs are written below")
    e.add_argument("--run", type=int, default=None)
    for name in ("enrich-store", "refresh"):
        e = sub.add_parser(name)
        e.add_argument("--input", required=name == "refresh", help="folder of the landed tables")
        e.add_argument("--store", required=True, help="store root the documents and outputs are written below")
        e.add_argument("--suffix", default=DEFAULT_SUFFIX)
        e.add_argument("--client", help="module:factory of the chat model's client")
        e.add_argument("--prompt", default=enrich.DEFAULT_PROMPT)
        e.add_argument("--model", default=enrich.DEFAULT_MODEL)
        e.add_argument("--temperature", type=float, default=enrich.DEFAULT_TEMPERATURE)
        e.add_argument("--run", type=int, help="replay this logged run only")
        if name == "refresh":
            e.add_argument("--tags", nargs="+", default=["all"])
            e.add_argument("--user", default=refresh.STORE_USER)
    r = sub.add_parser("report")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True, help="Parquet folder for the result")
    return p


def _replies(spark: SparkSession, args: argparse.Namespace) -> refresh.Replies:
    if args.client:
        module, factory = args.client.split(":")
        return refresh.LiveReplies(getattr(importlib.import_module(module), factory), args.prompt, args.model, args.temperature)
    return refresh.RecordedReplies(tables.model_replies(spark, args.input), args.run)


def main(argv: list[str] | None = None) -> dict:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"qacorpus-{args.command}").getOrCreate()
    if args.command == "clean":
        result = clean.run_clean_job(spark, args.input, args.output, args.tags, args.user, args.shape)
    elif args.command == "clean-files":
        topics = tables.topic_tags(spark, args.topics) if args.topics else None
        result = clean_files.run_clean_files_job(spark, topics, args.input, args.output, args.tags, args.user)
    elif args.command == "incremental":
        result = clean.run_incremental_clean(spark, args.input, args.output, args.since, args.tags, args.user)
    elif args.command == "land":
        crawl.write_raw_envelopes(spark, args.input, args.output, args.max_items)
        result = {"written": args.output}
    elif args.command == "quarantine":
        crawl.quarantine_error_envelopes(spark, args.input, args.output)
        crawl.quarantine_invalid_items(spark, args.input, args.output)
        result = {"written": args.output}
    elif args.command == "enrich":
        result = enrich.run_enrichment_replay(spark, args.input, args.store, args.run)
    elif args.command == "enrich-store":
        outcomes = refresh.run_enrichment(spark, args.store, _replies(spark, args), args.suffix)
        result = {r.status: r.n for r in outcome_summary(outcomes).collect()}
    elif args.command == "refresh":
        corpus = refresh.refresh_store(spark, args.input, args.store, _replies(spark, args), args.tags, args.user, args.suffix)
        result = {r.origin: r["count"] for r in corpus.groupBy("origin").count().collect()}
    else:
        REPORTS[args.name](spark, args.input).write.parquet(args.output)
        result = {"written": args.output}
    print(json.dumps(result))
    return result


if __name__ == "__main__":
    main()
