"""Crawling a small made-up site and cleaning what was landed."""

import json
import tempfile
from pathlib import Path

import pyarrow as pa
from qacorpus.plans.enrich_live import RetryPolicy
from qacorpus.plans.site_crawl import fetch_pages


def made_up_site():
    class Site:
        """Ten questions a tag on pages of four, two answers each; tag 'closed' refuses everything."""

        def __init__(self):
            self.asked = set()

        def page(self, request, items, page):
            if request not in self.asked or "closed" in request:
                self.asked.add(request)
                return '{"error_id": 502}'
            return json.dumps({"items": items[4 * page - 4: 4 * page], "has_more": 4 * page < len(items), "quota_max": 9})

        def questions(self, tag, page):
            return self.page((tag, page), [{"question_id": i, "title": f"{tag} {i}", "body": "é"} for i in range(10)], page)

        def answers(self, question_ids, page):
            items = [{"answer_id": 10 * i + k, "question_id": i, "body": f"answer {k}"} for i in question_ids for k in (1, 2)]
            return self.page((*question_ids, page), items, page)
    return Site


def no_wait():
    return RetryPolicy(sleep=lambda seconds: None)


def test_refused_pages_are_asked_for_again_after_the_wait_the_site_wants():
    waits, answers = [], iter(['{"error_id": 1, "backoff": 7}', '{"items": [], "has_more": true}', '{"error_id": 2}', '{"error_id": 3}'])
    retry = RetryPolicy(attempts=2, min_wait=1.0, max_wait=1.0, sleep=waits.append)
    assert list(fetch_pages(lambda page: next(answers), retry)) == ['{"items": [], "has_more": true}', '{"error_id": 3}']
    assert waits == [7, 1.0, 1.0]
