"""Streaming jobs over landed topic messages and posts, and the end-to-end product.

Each job starts a Structured Streaming query over the landed table, runs it
until every landed file is processed, and returns the result its sink holds.
Sinks and checkpoints live in a fresh folder below the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml.recommendation import ALSModel

from starlens.operators import collaborative as cf
from starlens.operators import recommend as rec
from starlens.operators.embeddings import fit_word2vec, nearest_words, sentences
from starlens.operators.labelling import Labeller, fit_labeller, valid_repos
from starlens.operators.messages import REPO_TOPICS, valid_records
from starlens.plans.collaborative import fit_experiment, ratings
from starlens.plans import ingest
from starlens.plans.labelling import load_labeller, message_catalog_state, union_corpus_with_stream, valid_corpus, valid_messages
from starlens.session import run_folder
from starlens.sources.files import pack_small_files
from starlens.sources.tables import read_table
from starlens.sources.topics import DERIVED_MESSAGE
from starlens.sources.versions import list_version, new_version
from starlens.streaming import jobs
from starlens.streaming.catalog import read_current_catalog
from starlens.streaming.generations import extend_catalog, generation_labeller, start_generation
from starlens.streaming.implicit import read_implicit_ratings, start_rating_stream
from starlens.streaming.sinks import batch_writer, run_to_completion
from starlens.streaming.sources import stream_table, stream_topics

REPO_TOPIC_PATTERN = ".*-repos"
INFER_INTERVAL = "5 seconds"
#: Messages from crawled pages: the one of the latest response counts, and of its elements the last.
RESPONSE_ORDER = ["seq", "pos"]


def subscribe_repo_topics(
    spark: SparkSession, base_dir: str, pattern: str = REPO_TOPIC_PATTERN, start: str = "earliest"
) -> DataFrame:
    """All messages of the topics whose whole name matches ``pattern``, merged into one stream.

    Returns what the stream delivered: one row per distinct seq.
    """
    folder = run_folder(spark, "subscribe")
    stream = stream_topics(spark, base_dir, pattern=pattern, start=start)
    query = (
        stream.writeStream.foreachBatch(batch_writer(f"{folder}/out", dedupe_on=["seq"]))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    schema = "seq bigint, topic string, kafka_partition int, ts timestamp, value string"
    out = spark.read.schema(schema).parquet(f"{folder}/out")
    return out.dropDuplicates(["seq"]).select("seq", "topic", "kafka_partition", "ts", "value")


def build_streamed_catalog(spark: SparkSession, base_dir: str, preview_rows: int = 20, refit: bool = False, catalog: str | None = None) -> str:
    """Run the labelling stream over the repository topics into a new catalog, or go on with ``catalog``; returns its generation's folder."""
    catalog = catalog or f"{run_folder(spark, 'catalog')}/catalog"
    messages = stream_topics(spark, base_dir, topics=REPO_TOPICS)
    return extend_catalog(messages, catalog, lambda: load_labeller(spark, base_dir, refit), preview_rows=preview_rows)


def stream_classify_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label repository messages on a stream and upsert a catalog keyed by url (highest seq wins)."""
    catalog = build_streamed_catalog(spark, base_dir)
    return read_current_catalog(spark, catalog).select("url", "owner", "stars", "label")


def content_recommendations(spark: SparkSession, base_dir: str, k: int = rec.DEFAULT_K) -> DataFrame:
    """The whole product: learn labels, stream and upsert repositories, then store and return the suggestion lists.

    The catalog is committed by the stream before any suggestion is computed;
    it holds streamed repositories only, never the training corpus.
    """
    catalog = read_current_catalog(spark, build_streamed_catalog(spark, base_dir, refit=True))
    users = rec.requesting_users(read_table(spark, base_dir, "star_requests").select("user_name"))
    folder = f"{run_folder(spark, 'suggestions')}/lists"
    rec.suggestion_list(rec.recommend_per_label(catalog, users, k=k)).write.parquet(folder)
    return spark.read.parquet(folder)


def crawl_to_suggestions(spark: SparkSession, base_dir: str, place: str | None = None, k: int = rec.DEFAULT_K) -> DataFrame:
    """From landed crawls to stored suggestion lists, each stage reading what the one before it wrote.

    All stages meet at ``place``, a new folder by default: `corpus` (replaced), `topics` (appended to),
    `catalog` and `lists`. A later run with the same place keeps the labeller, labels only the
    messages that are new, and replaces the lists. The message of the latest response wins a url.
    """
    place = place or run_folder(spark, "crawl-to-suggestions")
    corpus = valid_repos(ingest.ingest_training_corpus(spark, base_dir, place=f"{place}/corpus"))
    ingest.ingest_daily_trending(spark, base_dir, topics=f"{place}/topics")
    starred = ingest.publish_user_stars(spark, base_dir, topics=f"{place}/topics")
    messages = spark.readStream.schema(DERIVED_MESSAGE).parquet(f"{place}/topics").withColumnRenamed("source_id", "seq")
    folder = extend_catalog(messages, f"{place}/catalog", lambda: fit_labeller(corpus), order=RESPONSE_ORDER)
    catalog = read_current_catalog(spark, folder, RESPONSE_ORDER)
    lists = rec.suggestion_list(rec.recommend_per_label(catalog, rec.requesting_users(starred.select("user_name")), k=k))
    version = new_version(f"{place}/lists")
    lists.write.parquet(version)
    list_version(spark, f"{place}/lists", version)
    return spark.read.parquet(version)


def relabel_catalog(spark: SparkSession, base_dir: str, catalog: str | None = None) -> DataFrame:
    """Fit a new labeller on the corpus and all streamed repositories, and label the whole streamed catalog with it.

    ``catalog`` is a catalog of ``build_streamed_catalog``, by default a new one. Returns its rows with the labels of both labellers.
    """
    catalog = catalog or f"{run_folder(spark, 'catalog')}/catalog"
    old = generation_labeller(build_streamed_catalog(spark, base_dir, catalog=catalog))
    new = fit_labeller(valid_repos(union_corpus_with_stream(spark, base_dir).select("url", "owner", "readme")))
    records = message_catalog_state(spark, base_dir).select("seq", "url", "owner", "stars", "readme")
    labelled = new.label(old.label(records).withColumnRenamed("label", "old_label"))
    folder = f"{run_folder(spark, 'relabelled')}/rows"
    labelled.select("seq", "url", "owner", "stars", "old_label", "label").write.parquet(folder)
    rows = spark.read.parquet(folder)
    start_generation(spark, catalog, new, rows.drop("old_label"))
    return rows.select("url", "owner", "stars", "old_label", "label")


def stream_infer_json(spark: SparkSession, base_dir: str, interval: str = INFER_INTERVAL) -> DataFrame:
    """Every ``interval``, parse new ``daily-repos`` messages as JSON without a declared schema, and print some."""
    folder = run_folder(spark, "infer-json")
    messages = stream_topics(spark, base_dir, topics=["daily-repos"])
    query = (
        jobs.infer_json_records(messages)
        .writeStream.foreachBatch(batch_writer(f"{folder}/out", dedupe_on=["seq"], preview_rows=20))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(processingTime=interval)
        .start()
    )
    run_to_completion(query)
    schema = "seq bigint, keys array<string>, url string, owner string, readme string, stars bigint"
    out = spark.read.schema(schema).parquet(f"{folder}/out").dropDuplicates(["seq"])
    return out.select("seq", "keys", "url", "owner", "readme", "stars")


def stream_archive_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every arriving post's raw text in folders named by its 10-minute arrival bucket."""
    folder = run_folder(spark, "post-archive")
    posts = stream_table(spark, base_dir, "posts")
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    query = (
        jobs.spread_buckets(jobs.archive_buckets(posts, tz))
        .writeStream.foreachBatch(batch_writer(f"{folder}/archive", partition_by=jobs.ARCHIVE_PARTITIONS))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    archived = spark.read.schema("post_id bigint, text string, day string, hhmm string, ss string").parquet(
        f"{folder}/archive"
    )
    return pack_small_files(archived).select("post_id", jobs.bucket_path().alias("bucket"), "text")


def stream_keyword_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forward each post mentioning a tracked hashtag (whole token, any case) to the hashtag's topic.

    Every micro-batch's matches are written under its own batch folder,
    partitioned by topic; a post delivered twice is counted once per topic.
    """
    folder = run_folder(spark, "keyword-relay")
    posts = stream_table(spark, base_dir, "posts").select("post_id", "text")
    keywords = read_table(spark, base_dir, "tracked_keywords").select("keyword", "topic")
    query = (
        jobs.match_keywords(posts, keywords)
        .writeStream.foreachBatch(
            batch_writer(f"{folder}/topics", dedupe_on=["post_id", "topic"], partition_by=["topic"])
        )
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    relayed = spark.read.schema("post_id bigint, text string, topic string").parquet(f"{folder}/topics")
    return relayed.dropDuplicates(["post_id", "topic"]).select("post_id", "topic", "text")


def stream_implicit_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many posts of each user link to each repository, counted on a stream that can be stopped and resumed."""
    folder = run_folder(spark, "implicit-ratings")
    run_to_completion(start_rating_stream(stream_table(spark, base_dir, "posts"), folder, f"{folder}/checkpoint"))
    return read_implicit_ratings(spark, folder)


def word2vec_synonyms(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """3-dimensional embeddings of corpus README words and the ``n`` nearest words of every word."""
    texts = read_table(spark, base_dir, "corpus_repos").select("readme")
    model = fit_word2vec(sentences(texts), size=3, min_count=0)
    model.write().overwrite().save(f"{run_folder(spark, 'word2vec')}/model")
    return nearest_words(model.getVectors(), n)


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save the labeller and the factor model, reload both, and count differing predictions.

    Each reloaded copy scores the same rows as the fitted model, which is still in memory; both
    predictions sit on the same row, so the comparison needs no join.
    """
    folder = run_folder(spark, "roundtrip")
    labeller = fit_labeller(valid_corpus(spark, base_dir))
    labeller.save(f"{folder}/labeller")
    reloaded = Labeller.load(f"{folder}/labeller")
    records = valid_records(valid_messages(spark, base_dir)).select("seq", "url", "readme")
    first = labeller.label(records).select("seq", "readme", F.col("label").alias("label_a"))
    both = reloaded.label(first).select("label_a", "label")
    labeller_row = both.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(~F.equal_null(F.col("label_a"), F.col("label"))).alias("n_diff"),
    ).select(F.lit("labeller").alias("model"), "n_scored", "n_diff")

    als = fit_experiment(spark, base_dir)
    als.write().overwrite().save(f"{folder}/als")
    als_reloaded = ALSModel.load(f"{folder}/als")
    pairs = ratings(spark, base_dir).select("user_id", "item_id")
    scored = cf.score_pairs(als, pairs).withColumnRenamed("prediction", "prediction_a")
    rescored = cf.score_pairs(als_reloaded, scored)
    als_row = rescored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(~F.equal_null(F.col("prediction_a"), F.col("prediction"))).alias("n_diff"),
    ).select(F.lit("als").alias("model"), "n_scored", "n_diff")
    return labeller_row.unionByName(als_row)



# Reference SQL (DuckDB) over the landed tables, registered as views by name.

SUBSCRIBE_REPO_TOPICS_SQL = """
SELECT DISTINCT ON (seq) seq, topic, kafka_partition, ts, value FROM repo_messages
WHERE regexp_full_match(topic, '.*-repos')
"""

STREAM_INFER_JSON_SQL = """
WITH msgs AS (SELECT DISTINCT ON (seq) seq, value FROM repo_messages WHERE topic = 'daily-repos'),
objects AS (SELECT * FROM msgs WHERE (CASE WHEN json_valid(value) THEN json_type(value) END) = 'OBJECT')
SELECT seq, list_sort(list_distinct(json_keys(value))) AS keys,
       CASE WHEN json_type(value, '$.url') = 'VARCHAR' THEN json_extract_string(value, '$.url') END AS url,
       CASE WHEN json_type(value, '$.owner') = 'VARCHAR' THEN json_extract_string(value, '$.owner') END AS owner,
       CASE WHEN json_type(value, '$.readme') = 'VARCHAR' THEN json_extract_string(value, '$.readme') END AS readme,
       CASE WHEN json_type(value, '$.stars') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(value, '$.stars') AS BIGINT) END AS stars
FROM objects
"""

STREAM_ARCHIVE_POSTS_SQL = """
SELECT post_id,
       strftime(time_bucket(INTERVAL '10 minutes', timezone('UTC', arrived_at)), '%y-%m-%d/%H%M/%S') AS bucket,
       text
FROM posts
"""

STREAM_KEYWORD_RELAY_SQL = r"""
WITH posts_once AS (SELECT DISTINCT ON (post_id) post_id, text FROM posts),
tokens AS (
  SELECT DISTINCT post_id, lower(unnest(regexp_split_to_array(text,
         '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))) AS token
  FROM posts_once
),
keywords AS (SELECT DISTINCT lower(keyword) AS token, topic FROM tracked_keywords)
SELECT DISTINCT t.post_id, k.topic, p.text
FROM tokens t JOIN keywords k ON t.token = k.token JOIN posts_once p ON p.post_id = t.post_id
"""

STREAM_IMPLICIT_RATINGS_SQL = r"""
WITH posts_once AS (SELECT DISTINCT ON (post_id) * FROM posts),
links AS (
  SELECT DISTINCT post_id, lower(trim(user_name)) AS user_name, created_at,
         unnest(regexp_extract_all(text, 'https://gitforge\.example/[A-Za-z0-9_.-]+/[A-Za-z0-9_.-]*[A-Za-z0-9_-]')) AS url
  FROM posts_once
)
SELECT user_name, url, count(*) AS n_posts, max(created_at) AS last_at FROM links WHERE user_name <> '' GROUP BY ALL
"""
