"""The command line runs the jobs in the current session."""

import os
import tempfile

from qacorpus import cli
from qacorpus.plans import clean, profiles


def test_clean_and_report_commands(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    result = cli.main(["clean", "--input", sf0001, "--output", f"{out}/store", "--user", "cli"])
    assert result["files"] == clean.clean_tag_documents(spark, sf0001, user="cli").count()
    assert os.path.isdir(f"{out}/store/cleaned/cli")
    cli.main(["report", "tag_coverage_report", "--input", sf0001, "--output", f"{out}/coverage"])
    saved = spark.read.parquet(f"{out}/coverage")
    assert sorted(saved.collect()) == sorted(profiles.tag_coverage_report(spark, sf0001).collect())


def test_land_quarantine_and_enrich_commands(spark, sf0001):
    import json
    out = tempfile.mkdtemp(prefix="cli-more-")
    cli.main(["land", "--input", sf0001, "--output", f"{out}/landed", "--max-items", "50"])
    files = [os.path.join(d, f) for d, _, fs in os.walk(f"{out}/landed") for f in fs if f.endswith(".json")]
    assert files and all(1 <= len(json.load(open(p))["items"]) <= 50 for p in files)
    cli.main(["quarantine", "--input", sf0001, "--output", f"{out}/quarantine"])
    assert os.path.isdir(f"{out}/quarantine/questions")
    result = cli.main(["enrich", "--input", sf0001, "--store", f"{out}/store"])
    written = [os.path.join(d, f) for d, _, fs in os.walk(f"{out}/store") for f in fs]
    assert result["files"] == len(written)


def test_refresh_and_enrich_store_commands(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-refresh-")
    first = cli.main(["refresh", "--input", sf0001, "--store", out, "--tags", "all", "--user", "cli"])
    assert first == {"source": clean.clean_tag_documents(spark, sf0001, user="cli").count()}
    # A built-in that can't serve as a client: every document fails on its own, and none gets an output.
    assert cli.main(["enrich-store", "--store", out, "--client", "builtins:object"]) == {"failed": first["source"]}
