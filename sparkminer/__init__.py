"""sparkminer: text, search, itemset, graph, pipeline and streaming analytics as Spark DataFrame jobs.

Layout:
  sources/    readers and writers (files, JDBC tables, message topics)
  functions/  column-expression helpers (tokenizers, cleaners)
  operators/  DataFrame -> DataFrame building blocks
  streaming/  Structured Streaming jobs over the visit topic
  plans/      end-to-end jobs: read the tables of a folder, run operators, write outputs
"""

__version__ = "0.1.0"
