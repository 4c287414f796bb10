"""qacorpus: turn crawled question-and-answer envelopes into LLM-ready documents on Spark.

The package is organised as plain DataFrame functions:

* ``sources``   read the crawl tables, JSON envelope files and the document store.
* ``functions`` column expressions (keys, JSON checks, HTML features, chat messages).
* ``operators`` reusable DataFrame -> DataFrame steps (flattening, latest copies,
                question/answer pairing, skew-safe numbering, call-log reduction).
* ``plans``     the jobs and reports, one function per query.
* ``sinks``     one-file-per-document writers and partitioned table writers.
* ``streaming`` Structured Streaming versions of the landing, clean and call-log jobs.
"""

__version__ = "0.1.0"
