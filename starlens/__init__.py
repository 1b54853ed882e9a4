"""starlens: repository recommendation and README analytics on Spark.

The package turns landed API responses and topic messages into clean README
corpora, learns repository labels with MLlib, keeps a catalog of the latest
labelled record per repository, and ranks suggestions for users by shared
label and popularity or by collaborative filtering.

Layout:
    sources    readers and writers for tables, files, topics and the catalog
    functions  column expressions (text cleaning, URLs, JSON, base64)
    operators  DataFrame -> DataFrame jobs (crawl parsing, recommendation,
               text mining, features, labelling, collaborative filtering)
    streaming  Structured Streaming jobs over topics and posts
    plans      end-to-end jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
