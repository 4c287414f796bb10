"""Shared pieces of the check SQL (DuckDB dialect) that tests compare the jobs with.

Each job module keeps its own SQL constant beside its code; these fragments are
the common sub-queries: flattened items and latest copies.
"""

# Question items of envelopes without error_id, with their 0-based position.
QUESTION_ITEMS = """
SELECT page_id, tag, fetched_at, position, it.*
FROM (SELECT page_id, tag, fetched_at, generate_subscripts(items, 1) - 1 AS position,
             unnest(items) AS it
      FROM question_pages WHERE error_id IS NULL)
"""

# Answer items of envelopes without error_id, with their 0-based position.
ANSWER_ITEMS = """
SELECT page_id, tag, fetched_at, position, it.*
FROM (SELECT page_id, tag, fetched_at, generate_subscripts(items, 1) - 1 AS position,
             unnest(items) AS it
      FROM answer_pages WHERE error_id IS NULL)
"""

# Tags of the 'all' selection.
ALL_TAGS = "SELECT tag FROM topic_tags WHERE in_all"

# Tags with an error envelope or null items in either crawl.
FAILED_TAGS = """
SELECT tag FROM question_pages WHERE error_id IS NOT NULL OR items IS NULL
UNION SELECT tag FROM answer_pages WHERE error_id IS NOT NULL OR items IS NULL
"""


def latest(items_sql: str, keys: str, cols: str, where: str = "TRUE") -> str:
    """Latest copy (fetched_at, then page_id) per ``keys`` of ``items_sql`` rows."""
    return f"""
SELECT {keys}, {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY fetched_at DESC, page_id DESC) AS _rn
  FROM ({items_sql}) WHERE {where}) WHERE _rn = 1
"""


def clean_docs(user: str, tags_sql: str = ALL_TAGS) -> str:
    """Per tag and answered question: latest question copy and the highest-id answer."""
    return f"""
WITH qi AS (SELECT * FROM ({QUESTION_ITEMS}) WHERE tag IN ({tags_sql}) AND tag NOT IN ({FAILED_TAGS})),
ai AS (SELECT * FROM ({ANSWER_ITEMS}) WHERE tag IN ({tags_sql}) AND tag NOT IN ({FAILED_TAGS})),
q AS ({latest("SELECT * FROM qi", "tag, question_id", "title, link, body AS question_body",
              "question_id IS NOT NULL")}),
a AS (SELECT tag, question_id, answer_id, body AS answer_body FROM (
  SELECT *, row_number() OVER (PARTITION BY tag, question_id
                               ORDER BY answer_id DESC, fetched_at DESC, page_id DESC) AS _rn
  FROM ai WHERE answer_id IS NOT NULL AND question_id IS NOT NULL) WHERE _rn = 1)
SELECT q.tag, q.question_id,
       'cleaned/{user}/' || q.tag || '/qa_pair_' || CAST(q.question_id AS VARCHAR) || '.json' AS key,
       q.title, q.link, q.question_body, a.answer_id, a.answer_body
FROM q JOIN a USING (tag, question_id)
"""


def clean_pairs(tags_sql: str = ALL_TAGS) -> str:
    """Every distinct (tag, question_id, answer_id) pair with latest copies."""
    return f"""
WITH qi AS (SELECT * FROM ({QUESTION_ITEMS}) WHERE tag IN ({tags_sql}) AND tag NOT IN ({FAILED_TAGS})),
ai AS (SELECT * FROM ({ANSWER_ITEMS}) WHERE tag IN ({tags_sql}) AND tag NOT IN ({FAILED_TAGS})),
q AS ({latest("SELECT * FROM qi", "tag, question_id", "title, body AS question_body",
              "question_id IS NOT NULL")}),
a AS ({latest("SELECT * FROM ai", "tag, question_id, answer_id", "body AS answer_body",
              "answer_id IS NOT NULL AND question_id IS NOT NULL")})
SELECT q.tag, q.question_id, a.answer_id, q.title, q.question_body, a.answer_body
FROM q JOIN a USING (tag, question_id)
"""
